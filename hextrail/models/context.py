"""Count-based model that predicts a cell from its neighbours, backing off to smaller contexts.

Fitting is two aggregations and predicting is one join, so neither the corpus nor the vocabulary
has to fit on a single machine.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, element_at_offset
from hextrail.functions.numbers import sum_or_zero
from hextrail.functions.tokens import END_ID, START_ID
from hextrail.models.backoff import (
    CONTEXT_KEY,
    count_contexts,
    top_k_per_context,
    with_candidates,
    explode_backoff_contexts,
)
from hextrail.models.base import get_passthrough_columns
from hextrail.operators.joins import prepare_lookup_table, with_group_total
from hextrail.scratch import checkpoint
from hextrail.sources.buckets import (
    BucketedTable,
    compute_bucket_id,
    get_buckets_for_keys,
    write_buckets,
)

NEIGHBOUR_OFFSETS = {"far_left_id": -2, "left_id": -1, "right_id": 1, "far_right_id": 2}

# The neighbour columns that form the context at each backoff level, starting at level 0.
LEVELS = (
    ("far_left_id", "left_id", "right_id", "far_right_id"),
    ("left_id", "right_id"),
    ("left_id",),
    ("right_id",),
    (),
)

_COUNTS_SCHEMA = "backoff_level int, context string, token_id bigint, n bigint"


def _neighbour_ids(position_col: str) -> list[Column]:
    """Return the ids around ``position_col`` in ``ids``, padded with the start and end tokens when out of bounds."""
    return [
        F.coalesce(
            element_at_offset("ids", offset, position_col),
            F.lit(START_ID if offset < 0 else END_ID),
        ).alias(name)
        for name, offset in NEIGHBOUR_OFFSETS.items()
    ]


def extract_context_windows(examples: DataFrame) -> DataFrame:
    """Return one row per position in ``ids``, with its ``token_id`` and neighbour ids."""
    return (
        examples.select("*", explode_with_position("ids", "token_id"))
        .select("*", *_neighbour_ids("pos"))
        .drop("ids")
    )


def extract_mask_context_windows(masked: DataFrame) -> DataFrame:
    """Return one row per ``mask_pos`` in ``mask_positions``, with its neighbour ids."""
    masks = masked.withColumn("mask_pos", F.explode("mask_positions"))
    return masks.select(
        *get_passthrough_columns(masked), "mask_pos", *_neighbour_ids("mask_pos")
    )


def count_context_windows(examples: DataFrame, *keys: Column) -> DataFrame:
    """Count positions as ``n`` by token id, neighbour ids and ``keys``. Every level can be rolled up from this."""
    return (
        extract_context_windows(examples)
        .groupBy(*keys, *NEIGHBOUR_OFFSETS, "token_id")
        .agg(F.count("*").alias("n"))
    )


class ContextModel:
    """Backoff model that stores a count ``n`` per ``backoff_level``, ``context`` and ``token_id``.

    A mask is predicted from the lowest level, starting at ``first_level``, whose context was seen at
    least ``min_total`` times. The last level has no context and always qualifies.

    Saved counts are bucketed by context, and a loaded model reads only the buckets that the input masks need.
    """

    kind = "context"
    max_len = None

    def __init__(
        self,
        counts: DataFrame | BucketedTable,
        first_level: int = 0,
        min_total: int = 1,
    ):
        self._saved = counts if isinstance(counts, BucketedTable) else None
        self.counts = self._saved.read() if self._saved else counts
        self.first_level = first_level
        self.min_total = min_total

    @classmethod
    def fit(cls, examples: DataFrame) -> "ContextModel":
        """Count every position of ``ids`` that holds a cell id. Any id may be a neighbour."""
        return cls(count_contexts(count_context_windows(examples), LEVELS))

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, settings: dict[str, Any]
    ) -> "ContextModel":
        return cls(BucketedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA), **settings)

    def write(self, folder: str) -> dict[str, Any]:
        write_buckets(self.counts, f"{folder}/counts", CONTEXT_KEY)
        return {"first_level": self.first_level, "min_total": self.min_total}

    @property
    def n_buckets(self) -> int:
        return self._saved.n_buckets if self._saved else 1

    def counts_with_totals(self) -> DataFrame:
        """Return all counts, each with its context's ``n_total``."""
        return with_group_total(self.counts, CONTEXT_KEY, "n", "n_total")

    def best_guesses(self) -> DataFrame:
        """Return the most frequent id for each eligible context."""
        return top_k_per_context(
            self._in_use(self.counts),
            1,
            min_total=self.min_total if self.min_total > 1 else None,
        )

    def rank(self, masked: DataFrame, k: int) -> DataFrame:
        """See ``MaskModel``. ``score`` is the id's relative frequency in its context at ``backoff_level``."""
        return self.rank_neighbourhoods(extract_mask_context_windows(masked), k).drop(
            *NEIGHBOUR_OFFSETS, "n"
        )

    def rank_neighbourhoods(self, windows: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ids per row, each at its lowest backoff level, or a null id if there are no counts."""
        unique_candidates = F.filter(
            "candidates",
            lambda entry, pos: F.array_position(
                "candidates.token_id", entry["token_id"]
            )
            == pos + 1,
        )
        counts = self.counts
        if self.n_buckets > 1:
            windows = checkpoint(windows)
            counts = self._saved.read(
                get_buckets_for_keys(
                    explode_backoff_contexts(windows, LEVELS),
                    CONTEXT_KEY,
                    self.n_buckets,
                )
            )
        candidates = with_candidates(
            windows, self._in_use(counts), LEVELS, k, min_total=self.min_total
        )
        return candidates.select(
            *windows.columns,
            explode_with_position(F.slice(unique_candidates, 1, k), "best", "place"),
        ).select(
            *windows.columns,
            (F.col("place") + 1).alias("rank_no"),
            "best.token_id",
            "best.backoff_level",
            "best.n",
            (F.col("best.n") / F.col("best.n_total")).alias("score"),
        )

    def reads_for(self, masked: DataFrame, batch_col: str) -> DataFrame:
        """Count the masks per ``batch_col`` value, and the buckets and count rows that ranking them would read."""
        bucket = compute_bucket_id(CONTEXT_KEY, self.n_buckets).alias("bucket")
        bucket_sizes = self.counts.groupBy(bucket).agg(F.count("*").alias("size"))
        queries = explode_backoff_contexts(extract_mask_context_windows(masked), LEVELS)
        return (
            queries.groupBy(batch_col, bucket)
            .agg(F.count_if(F.col("backoff_level") == 0).alias("n_masks"))
            .join(
                prepare_lookup_table(bucket_sizes, max_bytes=16 * self.n_buckets),
                "bucket",
                "left",
            )
            .groupBy(batch_col)
            .agg(
                F.sum("n_masks").alias("n_masks"),
                F.count("size").alias("n_buckets_read"),
                sum_or_zero("size").alias("n_counts_read"),
            )
        )

    def _in_use(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("backoff_level") >= self.first_level)
