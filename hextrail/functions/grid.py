"""A planar hexagon grid, and distances on its plane, as built-in expressions.

A cell is named ``<resolution>_<q>_<r>`` after its axial coordinates. Group and join on the two
integers, and build names afterwards: that is several times cheaper than a string per point.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111320.0
DEFAULT_RESOLUTION = 9

# Edge of a hexagon by resolution. Each resolution divides a cell's area by seven.
EDGE_METRES = tuple(201.0 * 7 ** ((9 - resolution) / 2) for resolution in range(16))
# Shifting by this keeps the borders of large tiles away from the earth's own axes.
_TILE_OFFSET = 0x55555555


class Point(NamedTuple):
    """A position in degrees."""

    lon: Column
    lat: Column

    @classmethod
    def of(cls, struct: Column | str) -> "Point":
        """The point held by a struct with the fields ``lon`` and ``lat``."""
        struct = F.col(struct) if isinstance(struct, str) else struct
        return cls(struct["lon"], struct["lat"])

    @classmethod
    def columns(cls, prefix: str = "") -> "Point":
        """The point held by the columns ``<prefix>lon`` and ``<prefix>lat``."""
        return cls(F.col(f"{prefix}lon"), F.col(f"{prefix}lat"))

    def aliased(self, prefix: str = "") -> tuple[Column, Column]:
        return self.lon.alias(f"{prefix}lon"), self.lat.alias(f"{prefix}lat")

    def towards(self, other: "Point", share: Column) -> "Point":
        """The point that lies ``share`` of the straight way to ``other``."""
        return Point(
            self.lon + share * (other.lon - self.lon),
            self.lat + share * (other.lat - self.lat),
        )


class Hex(NamedTuple):
    """A cell in axial coordinates."""

    q: Column
    r: Column

    @classmethod
    def columns(cls, prefix: str = "") -> "Hex":
        """The cell held by the columns ``<prefix>q`` and ``<prefix>r``."""
        return cls(F.col(f"{prefix}q"), F.col(f"{prefix}r"))

    @classmethod
    def named(cls, name: Column | str) -> "Hex":
        """The cell that a name stands for; null coordinates for any other text."""
        parts = F.split(name, "_")
        return cls(
            F.get(parts, 1).try_cast("bigint"), F.get(parts, 2).try_cast("bigint")
        )

    def aliased(self, prefix: str = "") -> tuple[Column, Column]:
        return self.q.alias(f"{prefix}q"), self.r.alias(f"{prefix}r")

    def tile(self, bits: int) -> Column:
        """The number of the tile, ``2 ** bits`` cells wide, that holds the cell; 0 for null coordinates."""
        along_q, along_r = (F.shiftright(axis + _TILE_OFFSET, bits) for axis in self)
        return F.coalesce(F.shiftleft(along_q, 32) + along_r, F.lit(0))

    def steps_to(self, other: "Hex") -> Column:
        """How many moves between neighbouring cells lead to ``other``."""
        along_q = other.q - self.q
        along_r = other.r - self.r
        return F.greatest(
            F.abs(along_q), F.abs(along_r), F.abs(along_q + along_r)
        ).cast("int")


@dataclass(frozen=True, eq=False)
class HexGrid:
    """Pointy-top hexagons on the plane ``x = lon * 111320 * lon_scale``, ``y = lat * 111320``.

    ``lon_scale`` is the cosine of the region's latitude. ``resolution`` may be a column, so that
    one pass over the points serves several resolutions.
    """

    resolution: int | Column = DEFAULT_RESOLUTION
    lon_scale: float = 0.753

    def __post_init__(self) -> None:
        if not isinstance(self.resolution, Column) and self.resolution not in range(
            len(EDGE_METRES)
        ):
            raise ValueError(
                f"Resolution must be 0 to {len(EDGE_METRES) - 1}, not {self.resolution!r}"
            )

    @property
    def _edge(self) -> Column:
        if isinstance(self.resolution, Column):
            return F.get(F.lit(list(EDGE_METRES)), self.resolution)
        return F.lit(EDGE_METRES[self.resolution])

    @property
    def _metres_per_lon(self) -> float:
        return METRES_PER_DEGREE * self.lon_scale

    def at(self, resolution: int | Column) -> "HexGrid":
        """The grid on the same plane at another resolution."""
        return HexGrid(resolution, self.lon_scale)

    def locate(self, point: Point) -> Hex:
        """The cell whose centre is nearest to the point.

        Three families of parallel lines cut the plane into triangles, six to a hexagon. The three
        strips that hold the point therefore fix its cell, without comparing any distances.
        """
        edge = self._edge
        across = point.lon * (self._metres_per_lon / math.sqrt(3) / edge)
        up = point.lat * (METRES_PER_DEGREE / edge)
        upright = F.floor(across * 2.0)
        falling = F.floor(up + across)
        rising = F.floor(up - across)
        return Hex(
            F.floor((upright - rising + 1) / 3.0), F.floor((falling + rising + 2) / 3.0)
        )

    def name(self, cell: Hex) -> Column:
        return F.concat(F.lit(self.resolution), F.lit("_"), cell.q, F.lit("_"), cell.r)

    def cell_of(self, point: Point) -> Column:
        """The name of the cell that holds the point."""
        return self.name(self.locate(point))

    def cells_of(self, points: Column | str) -> Column:
        """The cell name of each point of an array, in order."""
        return F.transform(points, lambda point: self.cell_of(Point.of(point)))

    def is_cell_name(self, text: str) -> Column:
        """Whether the text is exactly the name of a cell of this grid."""
        return F.coalesce(self.name(Hex.named(text)) == F.col(text), F.lit(False))

    def centre(self, cell: Hex) -> Point:
        edge = self._edge
        return Point(
            edge * math.sqrt(3) * (cell.q + cell.r / 2.0) / self._metres_per_lon,
            edge * 1.5 * cell.r / METRES_PER_DEGREE,
        )

    def distance(self, start: Point, end: Point) -> Column:
        """The straight line between two points, in metres."""
        east = end.lon * self._metres_per_lon - start.lon * self._metres_per_lon
        north = end.lat * METRES_PER_DEGREE - start.lat * METRES_PER_DEGREE
        return F.sqrt(F.pow(east, 2.0) + F.pow(north, 2.0))

    def centre_distance(self, start: Hex, end: Hex) -> Column:
        """The metres between two cells' centres. Equally distant pairs give exactly equal values."""
        along_q = end.q - start.q
        along_r = end.r - start.r
        return self._edge * F.sqrt(
            (along_q * along_q + along_q * along_r + along_r * along_r) * 3.0
        )


DEFAULT_GRID = HexGrid()
