"""Cell ids of the worldwide H3 hexagon index, as built-in expressions.

H3 projects the earth onto an icosahedron and lays a hexagon lattice on each face. Here a lattice
point is the number ``a + b * w``, with ``w`` a third of a full turn. The next finer resolution
multiplies it by ``2 - w`` or ``3 + w`` in turn, so a cell's digits are the remainders of dividing
by those, and what is left at the end is its base cell.
"""

import cmath
import json
import math
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import codegen_barrier
from hextrail.functions.grid import DEFAULT_RESOLUTION, Point

# H3's published orientation of the icosahedron. For faces 0 to 19, in radians: the latitude and
# longitude of the centre, and the azimuth of the first lattice axis.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# The face along whose axes H3 gives the digits of each base cell, for base cells 0 to 121.
_HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3 0 4 5 0 7 11 7 10 12 6
    7 4 3 3 4 6 11 8 5 14 5 12 10 4 12 7 11 10 13 10 11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15
    16 14 13 5 8 14 9 14 17 12 16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19
    18 18 19 19 18 19 18
"""

# H3's digit for each direction, in sixths of a turn from the first axis. A pentagon has no digit 1:
# anticlockwise from its home face, its five faces lie in these directions.
DIGITS = (4, 6, 2, 3, 1, 5)
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

OMEGA = cmath.rect(1, math.tau / 3)
UNIT_VECTORS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
_CENTRE = len(UNIT_VECTORS)
# The corners of a face, as lattice points.
PENTAGON_COORDS = ((2, 0), (0, 2), (-2, -2))
BASE_SPACING = (3 - math.sqrt(5)) / 2
MAX_RESOLUTION = 15


@cache
def face_frames() -> np.ndarray:
    """Per face, three unit vectors: its centre, its first axis, and a quarter turn on from that."""
    frames = []
    for lat, lon, azimuth in _FACES:
        centre = np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        east = np.array([-math.sin(lon), math.cos(lon), 0.0])
        axis = np.cross(centre, east) * math.cos(azimuth) + east * math.sin(azimuth)
        frames.append([centre, axis, np.cross(centre, axis)])
    return np.array(frames)


def is_on_face(a: int, b: int) -> bool:
    return min(2 * a - b, 2 * b - a, -a - b) >= -2


def resolution_scale(resolution: int) -> complex:
    """What a point's coordinates among the base cells are multiplied by at this resolution."""
    return 7 ** (resolution // 2) * (2 - OMEGA if resolution % 2 else 1)


def digit_shift(level: int) -> int:
    return 3 * (MAX_RESOLUTION - level)


def _angle_in_turns(start: np.ndarray, end: np.ndarray, around: np.ndarray) -> float:
    """The anticlockwise turn from one vector to another, seen from above ``around``, in full turns."""
    return (
        math.atan2(
            np.cross(start, end) @ around,
            start @ end - (start @ around) * (end @ around),
        )
        / math.tau
    )


@cache
def base_cells() -> list[dict | None]:
    """For each face and ``a``, ``b`` from -2 to 2: the base cell, and by how many sixths of a turn
    digits must be turned to its home face, for each direction of the first off-centre digit.
    """
    frames = face_frames()
    home_faces = [int(face) for face in _HOME_FACES.split()]
    places = list(product(range(len(_FACES)), range(-2, 3), range(-2, 3)))

    def on_sphere(face: int, a: int, b: int) -> np.ndarray:
        flat = (a + b * OMEGA) * BASE_SPACING
        point = np.array([1.0, flat.real, flat.imag]) @ frames[face]
        return point / np.linalg.norm(point)

    # The lattice points on the faces, edges included, are the base cells, numbered from north to south.
    on_faces = [on_sphere(face, a, b) for face, a, b in places if is_on_face(a, b)]
    by_height = {round(point[2], 7): point for point in on_faces}
    centres = np.array(
        [by_height[height] for height in sorted(by_height, reverse=True)]
    )

    def describe(face: int, a: int, b: int) -> dict:
        number = int(np.argmax(centres @ on_sphere(face, a, b)))
        own = frames[face]
        home = frames[home_faces[number]]
        centre = centres[number]
        if (a, b) not in PENTAGON_COORDS:
            return {
                "number": number,
                "turns": [round(6 * _angle_in_turns(home[1], own[1], centre)) % 6] * 6,
            }
        faces_from_home = round(5 * _angle_in_turns(home[0], own[0], centre))
        inwards = UNIT_VECTORS.index((-a // 2, -b // 2))
        branches = (
            faces_from_home + (leading - inwards + 3) % 6 - 3 for leading in range(6)
        )
        turns = [
            (_PENTAGON_DIRECTIONS[branch % 5] - leading) % 6
            for leading, branch in enumerate(branches)
        ]
        return {"number": number, "turns": turns}

    return [describe(face, a, b) if abs(a - b) <= 2 else None for face, a, b in places]


def array_literal_sql(values: list, element_type: str) -> str:
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"


def steps_to_sql_structs(steps: list[dict[str, str]]) -> list[str]:
    return [
        f"struct({', '.join(f'{formula} AS {field}' for field, formula in step.items())})"
        for step in steps
    ]


def _dot_product_sql(vector: np.ndarray) -> str:
    return " + ".join(
        f"s.{axis} * {weight!r}D"
        for axis, weight in zip("xyz", vector.tolist(), strict=True)
    )


@dataclass(frozen=True)
class WorldGrid:
    """H3 cells at one resolution, named by their index in hexadecimal."""

    resolution: int = DEFAULT_RESOLUTION

    def __post_init__(self) -> None:
        if self.resolution not in range(MAX_RESOLUTION + 1):
            raise ValueError(
                f"Resolution must be 0 to {MAX_RESOLUTION}, not {self.resolution!r}"
            )

    def with_cell(self, rows: DataFrame, point: Point, name: str) -> DataFrame:
        """Add the cell of one point per row. This form is compiled, and so is the faster of the two."""
        state = rows.withColumn("s", F.struct(*point.aliased()))
        for step in self._steps():
            state = state.select(
                codegen_barrier(*rows.columns, F.expr(step).alias("s"))
            )
        return state.select(*rows.columns, F.col("s.cell").alias(name))

    def cells_of(self, points: str) -> Column:
        """The cell of each point of an array, in order."""
        states = points
        for step in self._steps():
            states = f"transform({states}, s -> {step})"
        return F.expr(states)["cell"]

    def _steps(self) -> list[str]:
        """The calculation in steps, each a SQL struct of formulas over the struct ``s`` before it."""
        to_base_cell = map(self._to_parent, range(self.resolution, 0, -1))
        return steps_to_sql_structs(
            [*self._to_lattice(), *to_base_cell, *self._to_index()]
        )

    def _to_lattice(self) -> list[dict[str, str]]:
        """From ``lon`` and ``lat`` to the nearest ``face``, and to the nearest lattice point on it."""
        frames = face_frames()
        zoom = resolution_scale(self.resolution) / BASE_SPACING
        plane = (frames[:, 1] + 1j * frames[:, 2]) * zoom

        def on_face(vectors: np.ndarray) -> str:
            columns = (
                array_literal_sql(weights, "double") for weights in vectors.T.tolist()
            )
            return " + ".join(
                f"s.{axis} * {column}[s.face]"
                for axis, column in zip("xyz", columns, strict=True)
            )

        position = {axis: f"s.{axis}" for axis in "xyz"}
        return [
            {
                "x": "cos(radians(s.lat)) * cos(radians(s.lon))",
                "y": "cos(radians(s.lat)) * sin(radians(s.lon))",
                "z": "sin(radians(s.lat))",
            },
            {
                **position,
                "nearness": f"array({', '.join(map(_dot_product_sql, frames[:, 0]))})",
            },
            {
                **position,
                "face": "int(array_position(s.nearness, array_max(s.nearness))) - 1",
                "height": "array_max(s.nearness)",
            },
            {
                "face": "s.face",
                "across": f"({on_face(plane.real)}) / s.height",
                "up": f"({on_face(plane.imag * math.sqrt(3))}) / s.height",
            },
            {
                "face": "s.face",
                "a": "floor((floor(2 * s.across) + floor(s.up + s.across) + 2) / 3D)",
                "b": "floor((floor(s.up + s.across) + floor(s.up - s.across) + 2) / 3D)",
                "path": "0L",
            },
        ]

    def _to_parent(self, level: int) -> dict[str, str]:
        """Go up one resolution, noting in three bits of ``path`` which child the cell was."""
        if level % 2:
            seven_a, seven_b, w_remainder = "3 * s.a - s.b", "s.a + 2 * s.b", 2
        else:
            seven_a, seven_b, w_remainder = "2 * s.a + s.b", "3 * s.b - s.a", 4
        by_remainder = {
            (a + w_remainder * b) % 7: direction
            for direction, (a, b) in enumerate(UNIT_VECTORS)
        }
        noted = [
            by_remainder.get(remainder, _CENTRE) << digit_shift(level)
            for remainder in range(7)
        ]
        return {
            "face": "s.face",
            "a": f"floor(({seven_a} + 3) / 7D)",
            "b": f"floor(({seven_b} + 3) / 7D)",
            "path": f"s.path + {array_literal_sql(noted, 'bigint')}[pmod(s.a + {w_remainder} * s.b, 7)]",
        }

    def _to_index(self) -> list[dict[str, str]]:
        """Look the base cell up, turn the path to its home face, and set the index's bits."""
        shifts = [digit_shift(level) for level in range(1, self.resolution + 1)]
        directions = [f"(shiftright(s.path, {shift}) & 7)" for shift in shifts]
        leading = f"coalesce({''.join(f'nullif({direction}, {_CENTRE}), ' for direction in directions)}0)"
        bases = array_literal_sql(
            base_cells(), "struct<number: bigint, turns: array<int>>"
        )
        base = f"{bases}[s.face * 25 + (s.a + 2) * 5 + (s.b + 2)]"
        turned = [
            digit for turn in range(6) for digit in (*DIGITS[turn:], *DIGITS[:turn], 0)
        ]
        digits = "".join(
            f" | shiftleft({array_literal_sql(turned, 'bigint')}[s.turn * 7 + {direction}], {shift})"
            for direction, shift in zip(directions, shifts, strict=True)
        )
        # The cell mode and the resolution, and ones in place of the digits of finer resolutions.
        header = (
            1 << 59 | self.resolution << 52 | (1 << digit_shift(self.resolution)) - 1
        )
        return [
            {
                "path": "s.path",
                "base": f"{base}.number",
                "turn": f"{base}.turns[{leading}]",
            },
            {"cell": f"lower(hex({header}L | shiftleft(s.base, 45){digits}))"},
        ]
