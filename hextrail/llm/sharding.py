"""Shard rows along a Hilbert curve over several metadata columns, using only built-in DataFrame operations.

Rows that are close on the curve are close in every dimension, so each file covers a narrow range of
each column. A filter on any of those columns can then skip most files using min/max statistics.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import codegen_barrier
from hextrail.functions.columns import get_quoted_columns, make_unique_column_name
from hextrail.operators.ranking import with_global_row_number, with_exclusive_prefix_sum
from hextrail.scratch import stored


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (a consecutive row number within the shard).

    Shard sizes differ by at most one row. Each dimension is split into ``2 ** bits`` buckets by exact
    quantiles, with nulls in the first bucket. Rows in the same grid cell are ordered by ``tie_breakers``
    regardless of cell size, and may span shards. Duplicate rows get adjacent slots.

    Text is passed through unchanged. Existing columns with the three output names are replaced.
    Some shards are empty if there are fewer rows than shards, and empty input produces empty output.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard, and between 1 and 63 bits in all dimensions together"
        )
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    tie_cols = [f"tie_{i}" for i in range(len(tie_breakers))]
    payload = F.struct(
        *get_quoted_columns(df.drop("curve_index", "shard", "slot"))
    ).alias("row")
    keys = [
        F.col(column).alias(name)
        for column, name in zip(
            [*dimensions, *tie_breakers], value_cols + tie_cols, strict=True
        )
    ]
    df = stored(
        df.select(payload, *keys, F.monotonically_increasing_id().alias("row_no"))
    )
    n_rows = df.count()

    indexed_df = with_hilbert_index(
        _bucket_by_quantile(df, value_cols, bits), value_cols, bits
    )
    sort_cols = ["curve_index", *tie_cols, "row_no"]
    return (
        with_global_row_number(indexed_df.select("row", *sort_cols), sort_cols, "rank")
        .withColumn("shard", F.expr(f"rank * {n_shards} div {max(n_rows, 1)}"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
        )
        .select("row.*", "curve_index", F.col("shard").cast("int"), "slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file covers a contiguous range of the curve. All columns are written unchanged regardless of name,
    and nulls and duplicates are preserved. Empty input produces a directory with no data files.
    """
    file_id_col = make_unique_column_name(sharded_df, "run")
    partitioned_df = sharded_df.withColumn(
        file_id_col, F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", file_id_col)
    sorted_df = partitioned_df.drop(file_id_col).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``bits``-bit integer coordinates with their Hilbert ``curve_index`` (Skilling, 2004)."""
    first_axis = axes[0]
    # Without this barrier, Catalyst would inline constant coordinates into every rotation, doubling the plan each time.
    df = df.select(*get_quoted_columns(df.drop(*axes)), codegen_barrier(*axes))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this bit is set, invert the first axis's low bits; otherwise swap them with this axis's low bits.
            is_set = f"getbit({axis}, {level}) = 1"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {axis: F.expr(f"{axis} ^ if({is_set}, 0, {diff_bits})")}
            df = df.withColumns(
                updates
                | {
                    first_axis: F.expr(
                        f"{first_axis} ^ if({is_set}, {low_mask}, {diff_bits})"
                    )
                }
            )

    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {level})), {level * len(axes) + offset})"
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", F.expr(interleaved)).drop(*axes)
    # The interleaved bits are the Gray code of the index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return df


def _bucket_by_quantile(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Replace each value with its bucket id: the number of its column's quantiles below it, found by binary search."""
    for column, quantiles in zip(
        columns, _compute_quantiles(df, columns, 1 << bits), strict=True
    ):
        df = df.withColumn("cell", F.lit(0))
        for step in (1 << level for level in reversed(range(bits))):
            exceeds_quantile = F.get(quantiles, F.col("cell") + (step - 1)) < F.col(
                column
            )
            df = df.withColumn(
                "cell", F.col("cell") + F.when(exceeds_quantile, step).otherwise(0)
            )
        df = df.withColumn(column, F.col("cell"))
    return df


def _compute_quantiles(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> list[Column]:
    """Return one array literal per column with the upper bounds of its ``n_buckets`` equal-frequency buckets.

    Values are aggregated into counts before sorting, and a single sort on (axis, value) covers all columns.
    """
    axis_structs = [
        F.struct(
            F.lit(axis).alias("axis"),
            *(
                F.when(F.lit(other == column), F.col(other)).alias(other)
                for other in columns
            ),
        )
        for axis, column in enumerate(columns)
    ]
    has_value = reduce(Column.__or__, (F.col(column).isNotNull() for column in columns))
    counts_df = (
        df.select(F.inline(F.array(*axis_structs)))
        .filter(has_value)
        .groupBy("axis", *columns)
        .count()
    )
    totals = list(df.agg(*map(F.count, columns)).first())
    axis_total, axis_offset = (
        F.lit(values).cast("array<bigint>")[F.col("axis")]
        for values in (totals, [sum(totals[:axis]) for axis in range(len(totals))])
    )
    ranked_df = with_exclusive_prefix_sum(
        counts_df, ["axis", *columns], "count", "before"
    ).withColumns({"total": axis_total, "before": F.col("before") - axis_offset})
    n_boundaries = F.expr(
        f"(before + count) * {n_buckets} div total - before * {n_buckets} div total"
    )
    boundary_rows = sorted(
        ranked_df.withColumn("n_ends", n_boundaries).filter("n_ends > 0").collect(),
        key=lambda row: row.before,
    )
    return [
        F.lit(
            [
                row[column]
                for row in boundary_rows
                if row.axis == axis
                for _ in range(row.n_ends)
            ]
        ).cast(f"array<{dtype}>")
        for axis, (column, dtype) in enumerate(df.select(*columns).dtypes)
    ]
