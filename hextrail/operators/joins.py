"""Join strategies for data with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from hextrail.broadcasts import get_max_broadcast_bytes, estimate_size_in_bytes
from hextrail.scratch import checkpoint
from hextrail.session import get_shuffle_partitions

# Up to this size, building a broadcast hash table takes less time than a shuffle join would.
_BROADCAST_JOIN_BYTES = 32 << 20
_SALT_BUCKETS = 1024


def prepare_lookup_table(df: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Prepare a narrow, derived table for a join with a fact table whose keys may be skewed.

    If its estimated size is small, it is broadcast to avoid shuffling the fact table. Otherwise it uses
    a sort-merge join, where adaptive query execution splits skewed partitions. Spark does that only if
    neither side is aggregated in the same stage as the join, which the checkpoint ensures.

    ``max_bytes`` is a guaranteed upper bound on the table size. If it is small enough, size estimation is skipped.
    """
    if max_bytes > _broadcast_join_threshold(df):
        df = checkpoint(df)
        max_bytes = estimate_size_in_bytes(df)
    return (
        F.broadcast(df)
        if max_bytes <= _broadcast_join_threshold(df)
        else df.hint("merge")
    )


def _broadcast_join_threshold(df: DataFrame) -> int:
    return min(get_max_broadcast_bytes(df.sparkSession), _BROADCAST_JOIN_BYTES)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a table of any size with few rows per key, salting the keys to spread them across tasks.

    The salt is a hash of ``salt_columns``. Each row of ``table`` is replicated only for the salt values
    that occur with its key, so rare keys add no overhead. ``facts`` is read twice.
    """
    salted = facts.withColumn("join_salt", F.pmod(F.hash(*salt_columns), _SALT_BUCKETS))
    salted_keys = salted.select(*keys, "join_salt").distinct()
    return salted.join(
        salted_keys.join(table, list(keys)), [*keys, "join_salt"], how
    ).drop("join_salt")


class LookupTable:
    """A lookup table with few rows per key that uses a broadcast join if small and a salted join otherwise.

    Its size is estimated once, unless ``max_bytes``, a guaranteed upper bound, is already small enough to broadcast.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_bytes: float = math.inf
    ):
        if max_bytes > _broadcast_join_threshold(table):
            table = checkpoint(table)
            max_bytes = estimate_size_in_bytes(table)
        self._table = table
        self._keys = list(keys)
        self._small = max_bytes <= _broadcast_join_threshold(table)

    def join(
        self, facts: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self._small:
            return facts.join(F.broadcast(self._table), self._keys, how)
        return salted_join(facts, self._table, self._keys, salt_columns, how)


def cogroup_in_lots(
    jobs: DataFrame, table: DataFrame, key: Sequence[str], lot_size: int
) -> PandasCogroupedOps:
    """Cogroup batches of about ``lot_size`` jobs with the ``table`` rows whose ``tile`` is in the jobs' ``tiles``.

    All jobs in a batch need the same tiles. Jobs on hot tiles are split into multiple batches by hashing ``key``.
    """
    jobs = checkpoint(jobs.withColumn("tiles", F.sort_array("tiles")))
    counts = checkpoint(
        jobs.groupBy("tiles").agg(F.ceil(F.count("*") / lot_size).alias("n_lots"))
    )
    n_batches = counts.agg(F.sum("n_lots")).first()[0] or 1
    batched_jobs = (
        LookupTable(counts, ["tiles"])
        .join(jobs, key)
        .withColumn("lot", F.pmod(F.xxhash64(*key), "n_lots"))
    )
    batches = counts.select(
        "tiles", F.explode(F.sequence(F.lit(0), F.col("n_lots") - 1)).alias("lot")
    )
    replicas = batches.select(
        F.col("tiles").alias("tiles"), "lot", F.explode("tiles").alias("tile")
    ).join(table, "tile")
    # Batches are small but compute-heavy, so their partitions must not be coalesced by size.
    n_tasks = min(n_batches, get_shuffle_partitions(jobs.sparkSession))
    left, right = (
        df.repartition(n_tasks, "tiles", "lot").groupBy("tiles", "lot")
        for df in (batched_jobs, replicas)
    )
    return left.cogroup(right)


def asked_for(
    facts: DataFrame,
    questions: DataFrame,
    keys: Sequence[str],
    max_bytes: float = math.inf,
) -> DataFrame:
    """Semi-join aggregated ``facts`` to the distinct keys in ``questions``.

    ``max_bytes`` is an upper bound on the size of those keys. If they are small enough to broadcast,
    Catalyst pushes the semi-join below the aggregation.
    """
    return facts.join(
        prepare_lookup_table(questions.select(*keys).distinct(), max_bytes),
        list(keys),
        "left_semi",
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add each group's sum of ``value_col`` as ``total_col``. Unlike a window, no task has to hold a whole group."""
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(total_col))
    return LookupTable(totals, keys).join(df, df.columns)


def explode_settings(
    df: DataFrame, setting_col: str, values: Sequence[int]
) -> DataFrame:
    """Replicate each row for a small list of setting values, so that all are evaluated in a single pass."""
    return df.withColumn(setting_col, F.explode(F.lit(list(values))))


def fill_missing_settings(
    report: DataFrame, setting_col: str, values: Sequence[int]
) -> DataFrame:
    """Ensure the report has a row for every setting value, filling missing counts with 0."""
    settings = explode_settings(
        report.sparkSession.range(1, numPartitions=1), setting_col, values
    ).select(setting_col)
    count_columns = [column for column, dtype in report.dtypes if dtype == "bigint"]
    return settings.join(report, setting_col, "left").fillna(0, count_columns)
