"""Streaming jobs over GPS pings: cell counts, taxi sessions, track gaps and unknown cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.clock import seconds_interval, floor_timestamp
from hextrail.functions.grid import DEFAULT_GRID, HexGrid, Point
from hextrail.operators.intervals import to_intervals, merge_intervals
from hextrail.operators.ranking import top_per_group
from hextrail.operators.tracks import (
    GAP_SECONDS,
    has_valid_position,
    filter_track_pings,
)
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint
from hextrail.sources.stored_table import StoredTable
from hextrail.streaming.runtime import StreamJob, deduplicate_stream

SESSION_GAP_SECONDS = 300
MIN_TAXIS_FOR_ALERT = 3

_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, cell string, n_pings bigint, n_vacant bigint"
)
_SESSIONS_SCHEMA = "taxi_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_pings bigint, n_unusable bigint"
_ENDPOINT_TYPE = (
    "struct<ts: timestamp_ntz, precedence: bigint, lon: double, lat: double>"
)
_SEGMENTS_SCHEMA = f"trip_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, first {_ENDPOINT_TYPE}, last {_ENDPOINT_TYPE}"
_GAPS_SCHEMA = "trip_id bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, from_cell string, to_cell string"
_OBSERVATIONS_SCHEMA = (
    "cell string, taxi_id bigint, first_ts timestamp_ntz, n_pings bigint"
)
_ALERTS_SCHEMA = "cell string, first_ts timestamp_ntz, confirmed_ts timestamp_ntz, n_pings bigint, n_taxis bigint"


def cell_counts_job(
    pings: DataFrame, folder: str, grid: HexGrid = DEFAULT_GRID
) -> StreamJob:
    """Maintain hourly counts per cell of valid pings and of the subset sent by vacant taxis."""
    counts_df = (
        deduplicate_stream(pings.filter(has_valid_position()), "gps_pings")
        .groupBy(
            floor_timestamp("ts", 3600).alias("hour_start"),
            grid.cell_of(Point.columns()).alias("cell"),
        )
        .agg(
            F.count("*").alias("n_pings"),
            F.count_if(F.col("trip_id").isNull()).alias("n_vacant"),
        )
    )
    table = StoredTable(
        pings.sparkSession,
        f"{folder}/cell_counts",
        _COUNTS_SCHEMA,
        ["hour_start", "cell"],
    )
    return StreamJob(counts_df, folder, table, output_mode="update")


def sessions_job(
    pings: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Sessionize each taxi's pings. A late ping may extend a session or merge two."""
    table = StoredTable(
        pings.sparkSession,
        f"{folder}/sessions",
        _SESSIONS_SCHEMA,
        ["taxi_id", "end_ts"],
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("n_pings", "n_unusable")]

    def process_batch(batch_df: DataFrame, version: int) -> None:
        counts_df = batch_df.withColumns(
            {
                "n_pings": F.lit(1),
                "n_unusable": F.when(has_valid_position(), 0).otherwise(1),
            }
        )
        incoming_df = checkpoint(
            to_intervals(counts_df, "taxi_id", gap_seconds, *agg_exprs)
        )
        cutoffs_df = incoming_df.groupBy("taxi_id").agg(
            (F.min("start_ts") - seconds_interval(gap_seconds)).alias("earliest_end")
        )
        recent_df = table.read().filter(
            F.col("end_ts") >= cutoffs_df.agg(F.min("earliest_end")).scalar()
        )
        existing_df = checkpoint(
            recent_df.join(cutoffs_df, "taxi_id")
            .filter("end_ts >= earliest_end")
            .drop("earliest_end")
        )
        merged_df = merge_intervals(
            existing_df.unionByName(incoming_df), "taxi_id", gap_seconds, *agg_exprs
        )
        table.commit(version, merged_df, deleted_keys=existing_df)

    return StreamJob(
        deduplicate_stream(pings, "gps_pings"), folder, table, process_batch
    )


def track_gaps_job(
    pings: DataFrame,
    folder: str,
    gap_seconds: int = GAP_SECONDS,
    grid: HexGrid = DEFAULT_GRID,
) -> StreamJob:
    """Maintain the gaps in each track, deleting those that late pings close.

    Only a track's contiguous segments are stored, each with its first and last ping. Merging
    segments is idempotent, so duplicate pings need no deduplication state.
    """
    spark = pings.sparkSession
    segments_table = StoredTable(
        spark, f"{folder}/stretches", _SEGMENTS_SCHEMA, ["trip_id", "end_ts"]
    )
    gaps_table = StoredTable(
        spark, f"{folder}/gaps", _GAPS_SCHEMA, ["trip_id", "gap_start"]
    )
    agg_exprs = [F.min("first").alias("first"), F.max("last").alias("last")]
    # At both segment endpoints, break timestamp ties by the lowest ping id.
    endpoint_cols = {
        name: F.struct("ts", precedence.alias("precedence"), "lon", "lat")
        for name, precedence in (
            ("first", F.col("ping_id")),
            ("last", F.bitwise_not("ping_id")),
        )
    }

    def process_batch(batch_df: DataFrame, version: int) -> None:
        incoming_df = to_intervals(
            batch_df.withColumns(endpoint_cols), "trip_id", gap_seconds, *agg_exprs
        )
        existing_df = checkpoint(
            segments_table.matching(batch_df, ["trip_id"], version - 1)
        )
        merged_df = checkpoint(
            merge_intervals(
                existing_df.unionByName(incoming_df), "trip_id", gap_seconds, *agg_exprs
            )
        )
        segments_table.commit(version, merged_df, deleted_keys=existing_df)

        next_ping = F.lead("first").over(
            Window.partitionBy("trip_id").orderBy("start_ts")
        )
        gaps_df = merged_df.withColumn("resumed", next_ping).filter(
            F.col("resumed").isNotNull()
        )
        gaps_table.commit(
            version,
            gaps_df.select(
                "trip_id",
                F.col("end_ts").alias("gap_start"),
                F.col("resumed.ts").alias("gap_end"),
                grid.cell_of(Point.of("last")).alias("from_cell"),
                grid.cell_of(Point.of("resumed")).alias("to_cell"),
            ),
            deleted_keys=existing_df.withColumnRenamed("end_ts", "gap_start"),
        )

    return StreamJob(filter_track_pings(pings), folder, gaps_table, process_batch)


def unknown_cells_job(
    pings: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    min_taxis: int = MIN_TAXIS_FOR_ALERT,
    grid: HexGrid = DEFAULT_GRID,
) -> StreamJob:
    """Maintain an alert for each out-of-vocabulary cell once ``min_taxis`` distinct taxis have visited it."""
    spark = pings.sparkSession
    observations_table = StoredTable(
        spark,
        f"{folder}/sightings",
        _OBSERVATIONS_SCHEMA,
        ["cell", "taxi_id"],
        bucket_by=["cell"],
    )
    alerts_table = StoredTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["cell"])
    agg_exprs = [F.min("first_ts").alias("first_ts"), F.sum("n_pings").alias("n_pings")]

    def process_batch(batch_df: DataFrame, version: int) -> None:
        counts_df = batch_df.withColumns({"first_ts": F.col("ts"), "n_pings": F.lit(1)})
        incoming_df = checkpoint(counts_df.groupBy("cell", "taxi_id").agg(*agg_exprs))
        existing_df = observations_table.matching(incoming_df, ["cell"], version - 1)
        merged_df = checkpoint(
            existing_df.unionByName(incoming_df)
            .groupBy("cell", "taxi_id")
            .agg(*agg_exprs)
        )
        observations_table.commit(version, merged_df)

        nth_taxi_df = top_per_group(
            merged_df, ["cell"], ["first_ts"], min_taxis
        ).filter(F.col("rank_no") == min_taxis)
        confirmed_df = nth_taxi_df.select(
            "cell", F.col("first_ts").alias("confirmed_ts")
        )
        alerts_table.commit(
            version,
            merged_df.groupBy("cell")
            .agg(*agg_exprs, F.count("*").alias("n_taxis"))
            .join(confirmed_df, "cell"),
        )

    ping_cells_df = pings.filter(has_valid_position()).withColumn(
        "cell", grid.cell_of(Point.columns())
    )
    unknown_df = ping_cells_df.join(
        vocabulary.table, F.col("cell") == F.col("token"), "left_anti"
    )
    return StreamJob(
        deduplicate_stream(unknown_df, "gps_pings"), folder, alerts_table, process_batch
    )
