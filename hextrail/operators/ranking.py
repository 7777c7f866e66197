"""Exact ranks and order statistics that never sort a whole table, or a skewed group, in one task."""

import json
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hextrail.operators.joins import prepare_lookup_table
from hextrail.scratch import checkpoint
from hextrail.session import get_shuffle_partitions

# ``monotonically_increasing_id`` stores a row's offset within its partition in the lowest 33 bits.
_ROW_OFFSET_BITS = 33
_BUCKETS_PER_PARTITION = 16
_COPIES_PER_TASK = 100_000
_BINS_PER_LOG_UNIT = 4096


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies the limit on the map side, so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(rows, keys, order_by, 1).drop("rank_no")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add contiguous row numbers in ascending ``order_by`` order. Tied rows get consecutive numbers.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    """
    sorted_rows = _range_sort_with_ids(rows, order_by, output_col)
    partition_id = extract_partition_id(output_col)
    row_offset = F.col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_rows.withColumn(
        output_col,
        literal_array_element(_bucket_offsets(sorted_rows, partition_id), partition_id)
        + row_offset
        + start,
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value_col`` over all preceding rows in ``order_by`` order."""
    sorted_rows = _range_sort_with_ids(rows, order_by, output_col)
    partition_id = extract_partition_id(output_col)
    local_sum = F.sum(value_col).over(
        Window.partitionBy(partition_id).orderBy(output_col)
    ) - F.col(value_col)
    return sorted_rows.withColumn(
        output_col,
        literal_array_element(
            _bucket_offsets(sorted_rows, partition_id, F.sum(value_col)), partition_id
        )
        + local_sum,
    )


def extract_partition_id(id_col: str) -> Column:
    """Extract the partition ID from a ``monotonically_increasing_id`` column."""
    return F.shiftright(id_col, _ROW_OFFSET_BITS).cast("int")


def _range_sort_with_ids(
    rows: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(sorted_rows.withColumn(id_col, F.monotonically_increasing_id()))


class RandomOrder:
    """Exact row ordering by a uniform 64-bit hash, with a key to break ties. Rows sharing a key must be duplicates.

    The leading hash bits split the ordering into equal-width buckets, several per shuffle partition.
    Only the bucket sizes are collected. The number of buckets does not affect the ordering.
    """

    def __init__(self, rows: DataFrame, sort_hash: Column, key: str):
        self._bits = (
            get_shuffle_partitions(rows.sparkSession) * _BUCKETS_PER_PARTITION
        ).bit_length()
        self._drawn, self._key = sort_hash, key
        self._draws = rows.select(sort_hash.alias("drawn"), F.col(key).alias("key"))
        self._starts = _bucket_offsets(self._draws, self._bucket(F.col("drawn")))

    @property
    def size(self) -> int:
        return self._starts[-1]

    def rank(self) -> Column:
        """Return each row's 0-based rank. Selecting this column requires a shuffle."""
        bucket = self._bucket(self._drawn)
        row_offset = (
            F.row_number().over(
                Window.partitionBy(bucket).orderBy(self._drawn, self._key)
            )
            - 1
        )
        return literal_array_element(self._starts, bucket) + row_offset

    def cut(
        self, rows: DataFrame, output_col: str, upper_bounds: Mapping[str, int]
    ) -> DataFrame:
        """Assign each row the first label whose upper bound exceeds its rank. The last bound must cover all rows.

        Only the key at each boundary is looked up, so the rows are not shuffled. If a boundary falls within
        a set of duplicates, only those rows are numbered.
        """
        *inner_bounds, (last_label, _) = (
            (label, end)
            for label, end in upper_bounds.items()
            if end > 0 or self.size == 0
        )
        last_ranks = [end - 1 for _, end in inner_bounds if end > 0]
        bucket = self._bucket(F.col("drawn"))
        bucket_running_count = F.sum("count").over(
            Window.partitionBy(bucket).orderBy("drawn", "key")
        )
        running_count = (
            literal_array_element(self._starts, bucket) + bucket_running_count
        )
        boundaries = (
            self._draws.filter(
                bucket.isin(
                    [bisect_right(self._starts, rank) - 1 for rank in last_ranks]
                )
            )
            .groupBy("drawn", "key")
            .count()
            .select(
                "drawn",
                "key",
                (running_count - F.col("count")).alias("first"),
                running_count.alias("end"),
            )
            .filter(
                reduce(
                    or_,
                    (
                        (F.col("first") <= rank) & (F.col("end") > rank)
                        for rank in last_ranks
                    ),
                    F.lit(False),
                )
            )
            .collect()
        )
        label_by_key = F.lit(last_label)
        label_by_rank = F.lit(last_label)
        split_key_ranks = {}
        for label, end in reversed(inner_bounds):
            for boundary in (
                boundary
                for boundary in boundaries
                if boundary.first < end <= boundary.end
            ):
                tie_condition = (self._drawn == boundary.drawn) & (
                    F.col(self._key) <= boundary.key
                )
                label_by_key = F.when(
                    (self._drawn < boundary.drawn) | tie_condition, label
                ).otherwise(label_by_key)
                label_by_rank = F.when(F.col("copy_no") < end, label).otherwise(
                    label_by_rank
                )
                if end < boundary.end:
                    split_key_ranks[boundary.key] = boundary.first

        labelled = rows.filter(
            ~F.col(self._key).isin(list(split_key_ranks))
        ).withColumn(output_col, label_by_key)
        for key, first_rank in split_key_ranks.items():
            duplicates = number_duplicates(
                rows.filter(F.col(self._key) == key)
            ).withColumn("copy_no", F.col("copy_no") + first_rank)
            labelled = labelled.unionByName(
                duplicates.withColumn(output_col, label_by_rank).drop("copy_no")
            )
        return labelled

    def _bucket(self, sort_hash: Column) -> Column:
        return (
            F.shiftright(sort_hash, 64 - self._bits) + (1 << (self._bits - 1))
        ).cast("int")


def _bucket_offsets(
    rows: DataFrame, bucket: Column, size_agg: Column | None = None
) -> list[int]:
    """Return each bucket's starting offset, followed by the total size. Sizes default to row counts."""
    sizes = dict(
        rows.groupBy(bucket)
        .agg(F.count("*") if size_agg is None else size_agg)
        .collect()
    )
    return list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )


def literal_array_element(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]`` as a column. Parsing from JSON keeps a long list to one literal in the query plan."""
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<bigint>"), index)


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a 0-based ``copy_no`` to distinguish identical rows.

    Duplicates are counted before the shuffle and expanded after it. A heavily duplicated row
    is expanded across multiple tasks.
    """
    return explode_duplicates(count_duplicates(rows))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return each distinct row with ``last_copy``, its occurrence count minus one."""
    return rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("last_copy"))


def explode_duplicates(counts: DataFrame) -> DataFrame:
    """Repeat each row once for every ``copy_no`` from 0 to its ``last_copy``, inclusive."""
    columns = counts.drop("last_copy").columns
    regular_rows = counts.filter(F.col("last_copy") < _COPIES_PER_TASK).withColumn(
        "first_copy", F.lit(0)
    )
    skewed_rows = (
        counts.filter(F.col("last_copy") >= _COPIES_PER_TASK)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), "last_copy", F.lit(_COPIES_PER_TASK))),
        )
        .repartition(
            counts.sparkSession.sparkContext.defaultParallelism, "first_copy", *columns
        )
    )
    chunk_end = F.least("last_copy", F.col("first_copy") + (_COPIES_PER_TASK - 1))
    copy_no = F.explode(F.sequence("first_copy", chunk_end)).alias("copy_no")
    return regular_rows.unionByName(skewed_rows).select(*columns, copy_no)


def percentiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles (rank ``ceil(percent * n / 100)``) and any extra aggregates per group.

    ``counts`` holds the row count ``n`` per group and value, so each group has only one row per
    distinct value. Null values are excluded from the ranking.
    """
    window = Window.partitionBy(*keys)
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("n"))
    running_counts = counts.withColumns(
        {
            "n_up_to": F.sum(non_null_count).over(window.orderBy(value_col)),
            "n_ranked": F.sum(non_null_count).over(window),
        }
    )
    percentiles = [
        F.min(
            F.when(
                F.col("n_up_to") * 100 >= F.col("n_ranked") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
    return running_counts.groupBy(*keys).agg(*percentiles, *aggregates)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the lower median (rank ``ceil(n / 2)``) of a continuous, non-negative measure per group.

    A fine-grained histogram locates the bin containing that rank, and only that bin is sorted. ``rows`` is
    scanned twice.
    """
    binned = rows.select(
        *keys, value_col, F.floor(F.log1p(value_col) * _BINS_PER_LOG_UNIT).alias("bin")
    )
    window = Window.partitionBy(*keys)
    bin_offset = F.sum("count").over(window.orderBy("bin")) - F.col("count")
    median_bins = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn("rank_in_bin", F.ceil(F.sum("count").over(window) / 2) - bin_offset)
        .filter(F.col("rank_in_bin").between(1, F.col("count")))
        .drop("count")
    )
    return (
        binned.join(prepare_lookup_table(median_bins), [*keys, "bin"])
        .groupBy(*keys, "rank_in_bin", value_col)
        .count()
        .withColumn("n_up_to", F.sum("count").over(window.orderBy(value_col)))
        .filter(F.col("n_up_to") >= F.col("rank_in_bin"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )
