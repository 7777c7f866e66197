"""Per-trip metrics, spike, jump and stop detection, and origin-destination flows.

All operators take valid trips with ``points``. Only the flow aggregation requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier, codegen_barrier
from hextrail.functions.clock import SECONDS_PER_POINT, seconds_interval
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.tokens import MASK_TOKEN, join_tokens
from hextrail.operators.ranking import percentiles_from_counts
from hextrail.operators.trips import explode_trip_points
from hextrail.scratch import checkpoint

# 750 metres between consecutive points corresponds to 180 km/h.
SPIKE_METRES = 750.0
# 13 points in one cell span three minutes.
STOP_POINTS = 13
DISTRICT_GRID = DEFAULT_GRID.at(8)


def hop_lengths(points_col: str, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Return the distances in metres between consecutive points, or an empty array for a single point."""
    n_hops = F.size(points_col) - 1
    return F.zip_with(
        F.slice(points_col, 1, n_hops),
        F.slice(points_col, 2, n_hops),
        lambda start, end: grid.distance(Point.of(start), Point.of(end)),
    )


def total_length(hops_col: str) -> Column:
    return F.aggregate(hops_col, F.lit(0.0), lambda total, hop: total + hop)


def timestamp_at(position_col: str) -> Column:
    """Return the timestamp of the point indexed by ``position_col``, for a trip starting at ``start_ts``."""
    return F.col("start_ts") + seconds_interval(F.col(position_col) * SECONDS_PER_POINT)


def _endpoints() -> tuple[Point, Point]:
    return Point.of(F.element_at("points", 1)), Point.of(F.element_at("points", -1))


def _duration() -> Column:
    return (F.size("points") - 1) * SECONDS_PER_POINT


def measure_trips(trips: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Compute each trip's duration, path length, longest hop, straight-line distance and detour ratio."""
    metrics = trips.withColumn("hops", hop_lengths("points", grid)).select(
        "trip_id",
        _duration().alias("duration_s"),
        total_length("hops").alias("length_m"),
        F.coalesce(F.array_max("hops"), F.lit(0.0)).alias("max_hop_m"),
        grid.distance(*_endpoints()).alias("direct_m"),
    )
    return metrics.withColumn("detour_ratio", F.try_divide("length_m", "direct_m"))


def mask_spikes(
    trips: DataFrame,
    threshold_m: float = SPIKE_METRES,
    grid: HexGrid = DEFAULT_GRID,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build each trip's sequence, masking points more than ``threshold_m`` from all their neighbours.

    Columns listed in ``keep`` are passed through.
    """

    def is_spike(_: Column, pos: Column) -> Column:
        min_distance = F.least(F.get("hops", pos - 1), F.get("hops", pos))
        return F.coalesce(min_distance > threshold_m, F.lit(False))

    def to_token(point: Column, spike: Column) -> Column:
        return F.when(spike, MASK_TOKEN).otherwise(grid.cell_of(Point.of(point)))

    return (
        trips.withColumn("hops", projection_barrier(hop_lengths("points", grid)))
        .withColumn("spikes", F.transform("points", is_spike))
        .select(
            "trip_id",
            F.size(F.array_remove("spikes", False)).alias("n_spikes"),
            join_tokens(F.zip_with("points", "spikes", to_token)).alias(
                "masked_sequence"
            ),
            *keep,
        )
    )


def find_jumps(trips: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Return pairs of consecutive points at least two grid steps apart, with the earlier point's ``pos``."""
    start = Point.of("point")
    end = Point.of("next_point")
    passthrough_cols = [*trips.drop("points").columns, "pos"]
    endpoint_cols = [
        *grid.locate(start).aliased("from_"),
        *grid.locate(end).aliased("to_"),
    ]
    hops = explode_trip_points(trips, next_point=1).select(
        codegen_barrier(
            *passthrough_cols,
            *endpoint_cols,
            grid.distance(start, end).alias("distance_m"),
        )
    )
    source = Hex.columns("from_")
    target = Hex.columns("to_")
    return hops.select(
        *passthrough_cols,
        grid.name(source).alias("from_cell"),
        grid.name(target).alias("to_cell"),
        source.steps_to(target).alias("n_steps"),
        "distance_m",
    ).filter(F.col("n_steps") >= 2)


def find_stops(
    trips: DataFrame, min_points: int = STOP_POINTS, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return one row per run of at least ``min_points`` consecutive points in the same cell."""
    cells = F.transform(
        "points", lambda point: F.struct(*grid.locate(Point.of(point)).aliased())
    )
    run_starts = F.array_compact(
        F.transform(
            "cells",
            lambda cell, pos: F.when(~cell.eqNullSafe(F.get("cells", pos - 1)), pos),
        )
    )
    run_end = F.coalesce(F.get("run_starts", F.col("run_no") + 1), F.size("cells"))
    cell = F.get("cells", "start_pos")
    return (
        trips.withColumn("cells", projection_barrier(cells))
        .withColumn("run_starts", projection_barrier(run_starts))
        .select("*", F.posexplode("run_starts").alias("run_no", "start_pos"))
        .select(
            "trip_id",
            "start_pos",
            grid.name(Hex(cell["q"], cell["r"])).alias("cell"),
            (run_end - F.col("start_pos")).alias("n_points"),
            timestamp_at("start_pos").alias("stop_ts"),
        )
        .filter(F.col("n_points") >= min_points)
    )


def count_flows(trips: DataFrame, grid: HexGrid = DISTRICT_GRID) -> DataFrame:
    """Compute the trip count, distinct taxi count and median duration per origin-destination cell pair.

    Duplicate trips are counted once. Taxis and durations are aggregated separately, each in two
    stages, to avoid skew from high-volume pairs.
    """
    flow_keys = ["origin_cell", "destination_cell"]
    origin, destination = _endpoints()
    flow_trips = trips.filter(F.size("points") >= 2).select(
        "trip_id",
        "taxi_id",
        grid.cell_of(origin).alias("origin_cell"),
        grid.cell_of(destination).alias("destination_cell"),
        _duration().alias("duration_s"),
    )
    flow_trips = checkpoint(flow_trips.distinct().drop("trip_id"))
    duration_counts = flow_trips.groupBy(*flow_keys, "duration_s").agg(
        F.count("*").alias("n")
    )
    medians = percentiles_from_counts(
        duration_counts,
        flow_keys,
        "duration_s",
        {"median_seconds": 50},
        F.sum("n").alias("n_trips"),
    )
    taxi_counts = flow_trips.groupBy(*flow_keys).agg(
        F.countDistinct("taxi_id").alias("n_taxis")
    )
    return medians.join(taxi_counts, flow_keys).select(
        *flow_keys, "n_trips", "n_taxis", "median_seconds"
    )
