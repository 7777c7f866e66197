"""Trip export reports: summary statistics, grid resolution metrics, vocabulary coverage and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier, codegen_barrier
from hextrail.functions.grid import DEFAULT_GRID, Hex, HexGrid, Point
from hextrail.functions.numbers import divide_or_zero, sum_or_zero
from hextrail.functions.polylines import EMPTY, INVALID
from hextrail.functions.tokens import SPECIAL_TOKENS, UNKNOWN_ID
from hextrail.operators.joins import (
    explode_settings,
    fill_missing_settings,
    with_group_total,
)
from hextrail.operators.trips import count_cells, explode_trip_points
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

SWEPT_RESOLUTIONS = (7, 8, 9, 10, 11)


def trip_counts(status: Column) -> list[Column]:
    """Return aggregate expressions counting total, empty and invalid trips. Null statuses are ignored."""
    return [
        F.count(status).alias("n_trips"),
        F.count_if(status == EMPTY).alias("n_empty"),
        F.count_if(status == INVALID).alias("n_invalid"),
    ]


def length_summary(length: Column) -> list[Column]:
    """Return aggregate expressions for the mean, minimum and maximum of the non-null lengths."""
    return [
        F.avg(length).alias("mean_len"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
    ]


def _once_per_trip(value: Column) -> Column:
    """Return ``value`` on each trip's first row after an outer explode, and null on the others.

    This allows trip-level and point-level aggregates in a single scan.
    """
    return F.when(F.coalesce("pos", F.lit(0)) == 0, value)


def summarise_export(
    parsed_trips: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return one row of trip, point and cell counts and trip length statistics, using a single scan."""
    points = parsed_trips.select(
        "status",
        F.array_size("points").alias("length"),
        F.posexplode_outer("points").alias("pos", "point"),
    )
    n_cells = F.countDistinct("q", "r")
    return points.select("*", *grid.locate(Point.of("point")).aliased()).agg(
        *trip_counts(_once_per_trip(F.col("status"))),
        F.count("pos").alias("n_points"),
        n_cells.alias("n_cells"),
        (n_cells + len(SPECIAL_TOKENS)).alias("vocab_size"),
        *length_summary(_once_per_trip(F.col("length"))),
    )


def sweep_resolutions(
    trips: DataFrame,
    resolutions: Sequence[int] = SWEPT_RESOLUTIONS,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Report cell counts, stay and jump rates, and mean quantisation error for each resolution."""
    grid = grid.at(F.col("resolution"))
    point, cell = Point.of("point"), Hex.columns()
    point_cells = explode_settings(
        explode_trip_points(trips, next_point=1), "resolution", resolutions
    ).select(
        "resolution",
        "point",
        *grid.locate(point).aliased(),
        *grid.locate(Point.of("next_point")).aliased("next_"),
    )
    cell_stats = (
        point_cells.withColumn("steps", cell.steps_to(Hex.columns("next_")))
        .groupBy("resolution", "q", "r")
        .agg(
            F.count("*").alias("n_points"),
            F.count("steps").alias("n_pairs"),
            F.count_if(F.col("steps") == 0).alias("n_stays"),
            F.count_if(F.col("steps") >= 2).alias("n_jumps"),
            F.sum(grid.distance(point, grid.centre(cell))).alias("offset_m"),
        )
    )
    report = cell_stats.groupBy("resolution").agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.col("n_points") == 1).alias("n_single_cells"),
        F.try_divide(F.sum("n_stays"), F.sum("n_pairs")).alias("stay_share"),
        F.try_divide(F.sum("n_jumps"), F.sum("n_pairs")).alias("jump_share"),
        (F.sum("offset_m") / F.sum("n_points")).alias("mean_offset_m"),
    )
    return fill_missing_settings(report, "resolution", resolutions)


def coverage_by_day(
    trips: DataFrame, vocabulary: Vocabulary, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Count out-of-vocabulary points and cells, and the trips containing them, per start date."""
    dated_trips = trips.select(
        F.to_date("start_ts").alias("trip_date"), grid.cells_of("points").alias("cells")
    )
    oov_cells = F.array_compact(
        F.zip_with(
            "cells", "ids", lambda cell, cell_id: F.when(cell_id == UNKNOWN_ID, cell)
        )
    )
    exploded_cells = (
        vocabulary.encode_arrays(dated_trips, "cells")
        .select(
            "trip_date",
            F.size("cells").alias("length"),
            projection_barrier(oov_cells).alias("unknown"),
        )
        .select(
            "trip_date", "length", F.posexplode_outer("unknown").alias("pos", "cell")
        )
    )
    report = exploded_cells.groupBy("trip_date").agg(
        F.count(_once_per_trip(F.col("length"))).alias("n_trips"),
        F.sum(_once_per_trip(F.col("length"))).alias("n_points"),
        F.count("pos").alias("n_unknown_points"),
        F.countDistinct("cell").alias("n_unknown_cells"),
        F.count_if(F.col("pos") == 0).alias("n_affected_trips"),
    )
    return report.withColumn(
        "unknown_share", F.col("n_unknown_points") / F.col("n_points")
    )


def find_swapped_axes(
    trips: DataFrame, vocabulary: Vocabulary, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the valid trips that have more points in known cells when longitude and latitude are swapped."""
    swapped_cells = F.transform(
        "points", lambda point: grid.cell_of(Point(point["lat"], point["lon"]))
    )
    combined_cells = F.concat(grid.cells_of("points"), swapped_cells).alias("cells")
    n_points = F.col("n_points")

    def count_known(start: Column) -> Column:
        return F.size(F.array_remove(F.slice("ids", start, n_points), UNKNOWN_ID))

    counts = codegen_barrier(
        "trip_id",
        n_points,
        count_known(F.lit(1)).alias("n_known"),
        count_known(n_points + 1).alias("n_known_if_swapped"),
    )
    trip_cells = trips.select(
        "trip_id", F.size("points").alias("n_points"), combined_cells
    )
    return (
        vocabulary.encode_arrays(trip_cells, "cells")
        .select(counts)
        .filter("n_known_if_swapped > n_known")
    )


def drift_by_week(
    trips: DataFrame, token_counts: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the total variation distance between each week's cell distribution and the corpus token distribution.

    The distance is one minus the overlap of the two distributions, so tokens that do not occur in
    a week need no row for that week.
    """
    dated_trips = trips.filter(F.col("start_ts").isNotNull()).withColumn(
        "week_start", F.trunc(F.to_date("start_ts"), "week")
    )
    weekly_counts = checkpoint(count_cells(dated_trips, "week_start", grid=grid))
    corpus_counts = checkpoint(token_counts).withColumnRenamed("token", "cell")
    week_share = F.col("n_points") / F.col("week_points")
    corpus_share = divide_or_zero(
        "n_tokens", corpus_counts.agg(sum_or_zero("n_tokens")).scalar()
    )
    return (
        with_group_total(weekly_counts, ["week_start"], "n_points", "week_points")
        .join(corpus_counts, "cell", "left")
        .withColumn("common_share", F.least(week_share, corpus_share))
        .groupBy("week_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count_if(F.col("n_tokens").isNull()).alias("n_unseen_cells"),
            F.greatest(1.0 - F.sum("common_share"), F.lit(0.0)).alias("drift"),
        )
    )
