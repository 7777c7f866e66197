"""Seeded splits and batches of exact sizes, deterministic regardless of row order or file layout."""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hextrail.functions.arrays import pad_right
from hextrail.functions.draws import DEFAULT_SEED, seeded_hash
from hextrail.functions.numbers import integer_divide
from hextrail.operators.ranking import RandomOrder, count_duplicates, explode_duplicates
from hextrail.operators.trips import row_hash
from hextrail.scratch import checkpoint, stored

TRAIN, EVAL, TEST = "train", "eval", "test"

# Hold out 5% of the rows and use 20% of those for testing, giving a 95/4/1 train/eval/test split.
HOLDOUT_FRACTION = Fraction(5, 100)
TEST_FRACTION = Fraction(20, 100)
BATCH_SIZE = 32


class SplitSizes(NamedTuple):
    n_train: int
    n_eval: int
    n_test: int


def with_sampling_keys(df: DataFrame, key: str = "seq_id") -> DataFrame:
    """Add a surrogate sampling ``key`` to rows without an ID, built from the row hash and its duplicate index.

    Each duplicate is then hashed separately. ``assign_splits`` samples without replacement by taking the lowest
    hashes, so duplicates follow a hypergeometric distribution across splits, just as distinct rows would.

    Only the distinct rows and their counts are materialised. Scanning just the keys does not read the text.
    """
    counts = stored(count_duplicates(df).withColumn(key, row_hash(df)))
    return (
        explode_duplicates(counts)
        .withColumn(key, F.concat_ws("-", key, "copy_no"))
        .drop("copy_no")
    )


def assign_splits(
    df: DataFrame,
    key: str = "seq_id",
    seed: int = DEFAULT_SEED,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
    test_fraction: Fraction = TEST_FRACTION,
) -> tuple[DataFrame, SplitSizes]:
    """Add ``split_name`` based on a seeded hash of ``key``. Holdout sizes are rounded up.

    The two split boundaries are computed from the keys alone; the full rows are not shuffled. Rows sharing
    a key must be duplicates. They go to the same split unless exact split sizes require separating them.
    """
    order = RandomOrder(
        checkpoint(df.select(key)), seeded_hash(seed, "split", key), key
    )
    n_holdout = math.ceil(order.size * holdout_fraction)
    n_test = math.ceil(n_holdout * test_fraction)
    labelled = order.cut(
        df, "split_name", {TEST: n_test, EVAL: n_holdout, TRAIN: order.size}
    )
    return labelled, SplitSizes(order.size - n_holdout, n_holdout - n_test, n_test)


def assign_batches(
    df: DataFrame,
    key: str = "seq_id",
    seed: int = DEFAULT_SEED,
    batch_size: int = BATCH_SIZE,
    epoch: int = 0,
) -> DataFrame:
    """Add a 0-based ``batch_id``. Only the last batch may be partial, and each epoch uses a new random order."""
    order = RandomOrder(df, seeded_hash(seed, f"batch:{epoch}", key), key)
    return df.withColumn("batch_id", integer_divide(order.rank(), batch_size))


def pad_to_batch_width(df: DataFrame, pad_values: Mapping[str, int]) -> DataFrame:
    """Right-pad arrays of length ``n_ids`` to the maximum length in their batch, and add ``attention_mask``.

    ``pad_values`` maps each array column to its padding value.
    """
    width = F.col("batch_width")
    padded_cols = {
        name: pad_right(name, width, F.lit(pad_value).cast("bigint"))
        for name, pad_value in pad_values.items()
    }
    padded_cols["attention_mask"] = pad_right(
        F.array_repeat(F.lit(1), "n_ids"), width, F.lit(0)
    )
    df_with_width = df.withColumn(
        "batch_width", F.max("n_ids").over(Window.partitionBy("batch_id"))
    )
    return df_with_width.withColumns(padded_cols).drop("batch_width")
