"""Gap-based merging of time intervals (sessionization).

The result does not depend on the order or batching of the intervals, so a streaming job can merge
late-arriving pings into stored intervals without retaining the raw pings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.clock import seconds_interval, floor_timestamp


def to_intervals(
    events: DataFrame, key: str, max_gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate events by ``ts`` into one interval from ``start_ts`` to ``end_ts`` per key and time bucket.

    A bucket is no longer than the maximum gap, so its events belong to the same interval. This is a plain
    aggregation that reduces even a hot key to one row per bucket.
    """
    buckets = events.groupBy(key, floor_timestamp("ts", max_gap_seconds).alias("slot"))
    return buckets.agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggregates
    ).drop("slot")


def merge_intervals(
    intervals: DataFrame, key: str, max_gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """For each key, merge intervals that overlap or are at most ``max_gap_seconds`` apart."""
    window = Window.partitionBy(key).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens_chain",
            F.col("start_ts") > prev_max_end + seconds_interval(max_gap_seconds),
        )
        .withColumn("chain_no", F.count_if("opens_chain").over(window))
        .groupBy(key, "chain_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *aggregates
        )
        .drop("chain_no")
    )
