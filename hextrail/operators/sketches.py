"""Single-pass, fixed-memory approximate aggregations using Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier, element_at_offset
from hextrail.functions.grid import DEFAULT_GRID, HexGrid, Point
from hextrail.operators.corpus import explode_tokens
from hextrail.operators.joins import explode_settings
from hextrail.operators.trip_shapes import hop_lengths, total_length
from hextrail.operators.trips import explode_trip_points

GROWTH_RESOLUTIONS = (9, 11, 13)
QUANTILES_PER_MILLE = (100, 500, 900, 990, 999)
DAILY_SKETCH_SCHEMA = "resolution int, trip_date date, sketch binary"

# 2^14 registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of about 0.01%.
_QUANTILE_SKETCH_SIZE = 32_768


def _merge_group(df: DataFrame) -> Column:
    """Return the grouping key for a two-stage merge, so no task merges sketches from every input partition."""
    n_groups = math.isqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (F.spark_partition_id() % n_groups).alias("group")


def daily_cell_sketches(
    trips: DataFrame,
    resolutions: Sequence[int] = GROWTH_RESOLUTIONS,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the cells visited by valid trips, per resolution and start date."""
    dated_trips = trips.filter(F.col("start_ts").isNotNull()).select(
        F.to_date("start_ts").alias("trip_date"), "points"
    )
    cell = grid.at(F.col("resolution")).locate(Point.of("point"))
    return (
        explode_settings(explode_trip_points(dated_trips), "resolution", resolutions)
        .select(
            "resolution",
            "trip_date",
            projection_barrier(F.shiftleft(cell.q, 32) + cell.r).alias("cell_key"),
        )
        .groupBy("resolution", "trip_date")
        .agg(F.hll_sketch_agg("cell_key", _REGISTER_BITS).alias("sketch"))
    )


def cell_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct cell counts. Multiple sketches for the same day are merged."""
    daily_sketches = sketches.groupBy("resolution", "trip_date").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("resolution").orderBy("trip_date")
    )
    return daily_sketches.select(
        "resolution",
        "trip_date",
        F.hll_sketch_estimate("sketch").alias("n_cells_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_cells_so_far"),
    )


def trip_quantiles(
    trips: DataFrame,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Estimate quantiles of hop distance, trip length and point count, with a rank error of about 0.01%."""
    measures = F.create_map(
        F.lit("hop_m"),
        F.col("hops"),
        F.lit("length_m"),
        F.array(total_length("hops")),
        F.lit("n_points"),
        F.array(F.size("hops") + 1.0),
    )
    probabilities = F.lit([mille / 1000 for mille in per_mille])
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    return (
        trips.select(hop_lengths("points", grid).alias("hops"))
        .select(F.explode(measures).alias("measure_name", "values"))
        .select("measure_name", _merge_group(trips), F.explode("values").alias("value"))
        .groupBy("measure_name", "group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("measure_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.map_from_arrays(F.lit(list(per_mille)), estimates).alias("estimates"),
        )
        .select(
            "measure_name",
            "n_values",
            F.explode("estimates").alias("per_mille", "estimate"),
        )
        .select("measure_name", "per_mille", "n_values", "estimate")
    )


def find_frequent_triples(
    sequences: DataFrame, support_divisor: int = 1000
) -> DataFrame:
    """Return token trigrams with a relative frequency of at least ``1 / support_divisor``, with estimated counts.

    A frequent-items sketch of ``10 * support_divisor`` counters never underestimates, and overestimates by
    less than half of the threshold.
    """
    n_counters = 10 * support_divisor
    triples = (
        explode_tokens(sequences)
        .filter(F.col("pos") >= 2)
        .select(
            _merge_group(sequences),
            F.concat_ws(
                " ",
                element_at_offset("tokens", -2),
                element_at_offset("tokens", -1),
                "token",
            ).alias("triple"),
        )
    )
    partial_sketches = triples.groupBy("group").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(triple, {n_counters})").alias("sketch"),
    )
    # Group by a constant so that an empty corpus, which has no sketch to estimate from, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_triples"),
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
    )
    tokens = F.split("item", " ")
    return (
        merged_sketch.select(
            "n_triples",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * support_divisor})")),
        )
        .filter(F.col("count") * support_divisor >= F.col("n_triples"))
        .select(
            tokens[0].alias("left_token"),
            tokens[1].alias("middle_token"),
            tokens[2].alias("right_token"),
            F.col("count").alias("n_estimate"),
            "n_triples",
        )
    )
