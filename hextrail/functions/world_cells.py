"""From a worldwide cell id back to the map: its centre, its ancestors and its neighbours, as built-in expressions.

A cell's digits spell out its offset from its base cell, on the plane of a face that holds that base cell.
An offset that leads over the face's edge is folded onto the next face. A neighbour is the cell at the point
one step further, so faces, pentagons and the antimeridian need no cases of their own.
"""

import cmath
import math
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from hextrail.functions.world_grid import (
    BASE_SPACING,
    DIGITS,
    MAX_RESOLUTION,
    PENTAGON_COORDS,
    UNIT_VECTORS,
    OMEGA,
    WorldGrid,
    steps_to_sql_structs,
    base_cells,
    array_literal_sql,
    digit_shift,
    face_frames,
    is_on_face,
    resolution_scale,
)

_RESOLUTION_SHIFT, _BASE_CELL_SHIFT = 52, 45
_N_BASE_CELLS = 122


def cell_to_index(cell: Column | str) -> Column:
    """The number that a worldwide cell's name stands for; null for a text of any other form."""
    return F.when(
        F.regexp_like(cell, F.lit(r"\A8[0-9a-f]{14}\z")),
        F.conv(cell, 16, 10).cast("bigint"),
    )


def get_ancestor_index(index: Column, levels: int) -> Column:
    """The index of the cell's ancestor so many resolutions up, or of its base cell if there are fewer."""
    resolution = F.greatest(
        F.shiftright(index, _RESOLUTION_SHIFT).bitwiseAND(15) - levels, F.lit(0)
    )
    unused_bits = (3 * (MAX_RESOLUTION - resolution)).cast("int")
    unused_digits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), unused_bits) - 1
    )
    header = index.bitwiseAND(~(15 << _RESOLUTION_SHIFT)).bitwiseOR(
        F.shiftleft(resolution, _RESOLUTION_SHIFT)
    )
    return header.bitwiseOR(unused_digits)


def cell_to_parent(cell: Column | str, levels: int = 1) -> Column:
    """The name of the cell's ancestor so many resolutions up."""
    return F.lower(F.hex(get_ancestor_index(cell_to_index(cell), levels)))


def get_cell_centres(cells: str, grid: WorldGrid) -> Column:
    """The ``lon`` and ``lat`` of the centre of each of an array of the grid's cells."""
    return F.expr(
        _offset_points_sql(
            f"transform({cells}, name -> struct(name AS name, 0 AS step))", grid
        )
    )


def get_cell_centre(cell: str, grid: WorldGrid) -> Column:
    return get_cell_centres(f"array({cell})", grid)[0]


def get_cell_neighbours(cell: str, grid: WorldGrid) -> Column:
    """The cells that share an edge with one of the grid's cells, in text order: six, or five around a pentagon."""
    around = _offset_points_sql(
        f"transform(sequence(1, 6), step -> struct({cell} AS name, step AS step))", grid
    )
    return F.sort_array(
        grid.cells_of(f"filter({around}, point -> point.lat IS NOT NULL)")
    )


@cache
def _build_face_lookup() -> list[dict | None]:
    """Per base cell and first off-centre digit: a face, the base cell's place on it, and the turn from home to there.

    A pentagon's digit leads straight into that face. It has no digit 1.
    """
    anchors = [None] * (_N_BASE_CELLS * 7)
    places = product(range(len(face_frames())), range(-2, 3), range(-2, 3))
    for ((face, a, b), base), direction in product(
        zip(places, base_cells(), strict=True), range(len(UNIT_VECTORS))
    ):
        if is_on_face(a, b) and (
            (a, b) not in PENTAGON_COORDS
            or UNIT_VECTORS[direction] == (-a // 2, -b // 2)
        ):
            place = a + b * OMEGA
            turns = base["turns"][direction]
            turn = cmath.rect(1, -turns * math.tau / 6)
            anchor = {
                "face": face,
                "x": place.real,
                "y": place.imag,
                "cos": turn.real,
                "sin": turn.imag,
            }
            anchors[7 * base["number"]] = anchors[
                7 * base["number"] + DIGITS[(direction + turns) % 6]
            ] = anchor
    return anchors


def _offset_points_sql(starts: str, grid: WorldGrid) -> str:
    """SQL for the points one ``step``, a digit, away from the centres of an array of cells given by ``name``."""
    for step in steps_to_sql_structs(
        [*_cell_to_plane_steps(grid.resolution), *_plane_to_sphere_steps()]
    ):
        starts = f"transform({starts}, s -> {step})"
    return starts


def _cell_to_plane_steps(resolution: int) -> list[dict[str, str]]:
    """From a name and a step to a ``face``, and ``x`` and ``y`` on its plane in units of the base cells' spacing."""
    levels = range(1, resolution + 1)
    digits = {
        f"(shiftright(s.index, {digit_shift(level)}) & 7)": level for level in levels
    } | {"s.step": resolution}
    moves = [
        0,
        *(cmath.rect(1, DIGITS.index(digit) * math.tau / 6) for digit in range(1, 7)),
    ]

    def offset(part: str) -> str:
        sizes = {
            digit: [getattr(move / resolution_scale(level), part) for move in moves]
            for digit, level in digits.items()
        }
        return " + ".join(
            f"{array_literal_sql(size, 'double')}[{digit}]"
            for digit, size in sizes.items()
        )

    leading = f"coalesce({''.join(f'nullif({digit}, 0), ' for digit in digits)}0)"
    anchors = array_literal_sql(
        _build_face_lookup(),
        "struct<face: int, x: double, y: double, cos: double, sin: double>",
    )
    anchor = f"get({anchors}, int(7 * (shiftright(s.index, {_BASE_CELL_SHIFT}) & 127) + {leading}))"
    return [
        {"index": "bigint(conv(s.name, 16, 10))", "step": "s.step"},
        {"anchor": anchor, "x": offset("real"), "y": offset("imag")},
        {
            "face": "s.anchor.face",
            "x": "s.anchor.x + s.x * s.anchor.cos - s.y * s.anchor.sin",
            "y": "s.anchor.y + s.x * s.anchor.sin + s.y * s.anchor.cos",
        },
    ]


def _plane_to_sphere_steps() -> list[dict[str, str]]:
    """From a face's plane to ``lon`` and ``lat``.

    Beyond an edge, the barycentric weight of the opposite corner is negative. Folding the plane down onto the
    next face lowers the point, and draws it back towards that corner, in proportion to that weight.
    """
    corners = [OMEGA**corner_no for corner_no in range(3)]
    folds = {
        f"fold_{no}": f"least(1 + s.x * {corner.real!r}D + s.y * {corner.imag!r}D, 0) * {2 * BASE_SPACING / 3!r}D"
        for no, corner in enumerate(corners)
    }

    def drawn_back(axis: str, part: str) -> str:
        shifts = (
            f" - s.{fold} * {getattr(corner, part)!r}D"
            for fold, corner in zip(folds, corners, strict=True)
        )
        return f"(s.{axis}{''.join(shifts)}) * {BASE_SPACING!r}D"

    def in_space(axis_no: int) -> str:
        frame = zip(
            ("height", "x", "y"), face_frames()[:, :, axis_no].T.tolist(), strict=True
        )
        return " + ".join(
            f"s.{name} * {array_literal_sql(weights, 'double')}[s.face]"
            for name, weights in frame
        )

    height = f"1 + {' + '.join(f's.{fold}' for fold in folds)}"
    return [
        {"face": "s.face", "x": "s.x", "y": "s.y", **folds},
        {
            "face": "s.face",
            "height": height,
            "x": drawn_back("x", "real"),
            "y": drawn_back("y", "imag"),
        },
        {axis: in_space(axis_no) for axis_no, axis in enumerate("xyz")},
        {
            "lon": "degrees(atan2(s.y, s.x))",
            "lat": "degrees(atan2(s.z, hypot(s.x, s.y)))",
        },
    ]
