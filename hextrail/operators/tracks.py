"""Build tracks, hops and gaps from the unordered position feed.

Each track is sorted within hourly buckets that are merged afterwards. This avoids skew from a trip
id that is never closed, whose pings would otherwise all go to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import collect_in_order
from hextrail.functions.clock import (
    SECONDS_PER_POINT,
    seconds_interval,
    seconds_between,
    floor_timestamp,
)
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.polylines import is_on_earth, format_point
from hextrail.functions.tokens import join_tokens
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.ranking import percentiles_from_counts
from hextrail.scratch import checkpoint

# More than 30 seconds between pings is a gap; gaps longer than ten minutes are not filled.
GAP_SECONDS = 30
MAX_FILLED_SECONDS = 600
MAX_METRES_PER_SECOND = 50.0

_TIME_BUCKET_SECONDS = 3600


def has_valid_position() -> Column:
    """Return whether a ping has a valid longitude and latitude."""
    return is_on_earth(*Point.columns())


def filter_track_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that have a trip id and a valid position."""
    return pings.filter(F.col("trip_id").isNotNull() & has_valid_position())


def deduplicate_track_points(pings: DataFrame) -> DataFrame:
    """Deduplicate valid pings by trip and ``ts``, keeping the one with the lowest ``ping_id``."""
    return (
        filter_track_pings(pings)
        .groupBy("trip_id", "ts")
        .agg(
            *(
                F.min_by(name, "ping_id").alias(name)
                for name in ("taxi_id", "lon", "lat")
            )
        )
    )


def _with_time_bucket(points: DataFrame) -> DataFrame:
    return points.withColumn("piece", floor_timestamp("ts", _TIME_BUCKET_SECONDS))


def track_hops(points: DataFrame) -> DataFrame:
    """Add ``next_ts``, ``next_lon``, ``next_lat`` and ``duration_s``, dropping each track's last point."""
    next_fields = F.struct(
        F.col("ts").alias("next_ts"), *Point.columns().aliased("next_")
    )
    bucket_window = Window.partitionBy("trip_id", "piece").orderBy("ts")
    bucket_hops = _with_time_bucket(points).withColumns(
        {
            "next": F.lead(next_fields).over(bucket_window),
            "opens_piece": F.lag("ts").over(bucket_window).isNull(),
        }
    )
    has_no_next = F.col("next").isNull()
    cross_bucket_hops = bucket_hops.filter(
        F.col("opens_piece") | has_no_next
    ).withColumn(
        "next",
        F.when(
            has_no_next,
            F.lead(next_fields).over(Window.partitionBy("trip_id").orderBy("ts")),
        ),
    )
    return (
        bucket_hops.unionByName(cross_bucket_hops)
        .filter(~has_no_next)
        .select(*points.columns, "next.*")
        .withColumn("duration_s", seconds_between(F.col("ts"), F.col("next_ts")))
    )


def assemble_tracks(points: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Aggregate points into one row per track, with its time range, ``polyline`` and ``trajectory_sequence``."""
    formatted_points = F.transform(
        "points", lambda point: format_point(*Point.of(point))
    )
    buckets = (
        _with_time_bucket(points)
        .repartition("trip_id", "piece")
        .groupBy("trip_id", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "taxi_id", "lon", "lat"))).alias(
                "points"
            )
        )
        .select(
            "trip_id",
            "piece",
            F.element_at("points", 1).alias("first"),
            F.element_at("points", -1).alias("last"),
            F.size("points").alias("n_points"),
            F.struct(
                join_tokens(grid.cells_of("points")).alias("cells"),
                F.array_join(formatted_points, ",").alias("pairs"),
            ).alias("texts"),
        )
    )
    tracks = buckets.groupBy("trip_id").agg(
        F.min_by("first.taxi_id", "piece").alias("taxi_id"),
        F.min("first.ts").alias("start_ts"),
        F.max("last.ts").alias("end_ts"),
        F.sum("n_points").cast("int").alias("n_points"),
        collect_in_order("texts", "piece").alias("texts"),
    )
    return tracks.withColumns(
        {
            "trajectory_sequence": join_tokens("texts.cells"),
            "polyline": F.concat(
                F.lit("["), F.array_join("texts.pairs", ","), F.lit("]")
            ),
        }
    ).drop("texts")


def find_fillable_gaps(hops: DataFrame) -> DataFrame:
    """Return gaps short enough to fill. ``n_missing`` counts the points expected strictly between the two pings."""
    duration = F.col("duration_s")
    return hops.filter(
        (duration > GAP_SECONDS) & (duration <= MAX_FILLED_SECONDS)
    ).select(
        "trip_id",
        F.col("ts").alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        "duration_s",
        (F.ceil(duration / SECONDS_PER_POINT) - 1).cast("int").alias("n_missing"),
        *Point.columns().aliased("from_"),
        *Point.columns("next_").aliased("to_"),
    )


def timestamp_in_gap(step: Column) -> Column:
    """Return the timestamp ``step`` sampling intervals after ``gap_start``."""
    return F.col("gap_start") + seconds_interval(step * SECONDS_PER_POINT)


def interpolate_gaps(gaps: DataFrame) -> DataFrame:
    """Generate each gap's missing points by linear interpolation between its two pings."""
    step = F.col("step")
    point = Point.columns("from_").towards(
        Point.columns("to_"), step * SECONDS_PER_POINT / F.col("duration_s")
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "n_missing"))).select(
        "trip_id",
        timestamp_in_gap(step).alias("ts"),
        "gap_start",
        "gap_end",
        *point.aliased(),
    )


def find_signal_loss_cells(hops: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Return the start cells of hops that last more than twice their track's median hop duration."""
    counts = checkpoint(
        hops.groupBy(
            "trip_id", "taxi_id", "duration_s", *grid.locate(Point.columns()).aliased()
        ).agg(F.count("*").alias("n"))
    )
    duration_counts = counts.groupBy("trip_id", "duration_s").agg(F.sum("n").alias("n"))
    median_durations = percentiles_from_counts(
        duration_counts, ["trip_id"], "duration_s", {"usual_s": 50}
    )
    is_loss = F.col("duration_s") > F.col("usual_s") * 2
    cell_stats = (
        counts.join(prepare_lookup_table(median_durations), "trip_id")
        .groupBy("q", "r")
        .agg(
            F.sum("n").alias("n_hops"),
            F.sum(F.when(is_loss, F.col("n"))).alias("n_losses"),
            F.sum(F.when(is_loss, F.col("n") * F.col("duration_s"))).alias(
                "lost_seconds"
            ),
            F.countDistinct(F.when(is_loss, F.col("taxi_id"))).alias("n_taxis"),
        )
    )
    return cell_stats.filter(F.col("n_losses") > 0).select(
        grid.name(Hex.columns()).alias("cell"),
        "n_hops",
        "n_losses",
        (F.col("n_losses") / F.col("n_hops")).alias("loss_share"),
        "lost_seconds",
        "n_taxis",
    )


def speed_by_hour(hops: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Compute the mean speed per cell and hour of day, excluding gaps and speed outliers."""
    start = Point.columns()
    return (
        hops.withColumn("distance_m", grid.distance(start, Point.columns("next_")))
        .filter(F.col("duration_s") <= GAP_SECONDS)
        .filter(F.col("distance_m") / F.col("duration_s") <= MAX_METRES_PER_SECOND)
        .groupBy(*grid.locate(start).aliased(), F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_hops"),
            F.countDistinct("trip_id").alias("n_trips"),
            (F.sum("distance_m") * 3.6 / F.sum("duration_s")).alias("speed_kmh"),
        )
        .select(
            grid.name(Hex.columns()).alias("cell"),
            "hour_of_day",
            "n_hops",
            "n_trips",
            "speed_kmh",
        )
    )
