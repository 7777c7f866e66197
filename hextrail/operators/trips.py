"""Parse raw trips into points, cells and cell sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import (
    projection_barrier,
    explode_with_position,
    element_at_offset,
)
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.polylines import INVALID, parse_polyline, polyline_status
from hextrail.functions.tokens import join_tokens
from hextrail.functions.world_grid import WorldGrid
from hextrail.operators.ranking import number_duplicates


def parse_trips(
    trips: DataFrame, axis_order: str = "lonlat", strict: bool = False
) -> DataFrame:
    """Add ``points`` (null unless the polyline is valid) and ``status``.

    With ``strict``, an invalid polyline fails the job instead of being flagged.
    """
    polyline = F.col("polyline")
    parsed = trips.withColumn(
        "points", projection_barrier(parse_polyline(polyline, axis_order))
    )
    parsed = parsed.withColumn("status", polyline_status(polyline, F.col("points")))
    if strict:
        error_message = F.concat(
            F.lit("Invalid polyline: "), F.coalesce(polyline, F.lit("null"))
        )
        parsed = parsed.filter(
            F.assert_true(F.col("status") != INVALID, error_message).isNull()
        )
    return parsed


def valid_trips(trips: DataFrame, axis_order: str = "lonlat") -> DataFrame:
    """Return the trips that have at least one point, replacing ``polyline`` with ``points``."""
    return (
        parse_trips(trips, axis_order)
        .filter(F.col("points").isNotNull())
        .drop("polyline", "status")
    )


def row_hash(df: DataFrame) -> Column:
    """Return an MD5 hash of all columns in the row."""
    return F.md5(F.to_json(F.struct(*df.columns)))


def with_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique surrogate key, independent of row order, to rows without a reliable id.

    The key is a string made of the row hash and the row's number among its duplicates.
    """
    key = F.concat_ws("-", row_hash(df), "copy_no")
    return number_duplicates(df).select(key.alias(key_col), *df.columns)


def explode_trip_points(trips: DataFrame, **offsets: int) -> DataFrame:
    """Explode valid trips into one row per ``point``, with its index in ``pos``.

    Each keyword argument adds a column with the point at that offset, e.g. ``next_point=1``. These
    are read from the trip's own array, so no window or shuffle is needed.
    """
    points = trips.select("*", explode_with_position("points", "point"))
    return points.withColumns(
        {name: element_at_offset("points", offset) for name, offset in offsets.items()}
    ).drop("points")


def cell_visits(trips: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Return one row per point of each valid trip, with its ``pos`` and ``cell``."""
    return (
        explode_trip_points(trips)
        .withColumn("cell", grid.cell_of(Point.of("point")))
        .drop("point")
    )


def with_sequence(
    trips: DataFrame, grid: HexGrid | WorldGrid = DEFAULT_GRID
) -> DataFrame:
    """Add ``trajectory_sequence``: the cell of every point in order, or null if there are no points."""
    return trips.withColumn("trajectory_sequence", join_tokens(grid.cells_of("points")))


def count_cells(
    trips: DataFrame, *keys: str, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Count the points of valid trips as ``n_points``, grouped by ``cell`` and any additional ``keys``."""
    point_cells = explode_trip_points(trips).select(
        *keys, *grid.locate(Point.of("point")).aliased()
    )
    counts = point_cells.groupBy(*keys, "q", "r").agg(F.count("*").alias("n_points"))
    return counts.select(*keys, grid.name(Hex.columns()).alias("cell"), "n_points")
