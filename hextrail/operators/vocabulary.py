"""Token-to-id vocabulary table, with lookups for encoding and decoding."""

import json
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hextrail.broadcasts import get_max_broadcast_bytes
from hextrail.functions.arrays import projection_barrier, truncate_array
from hextrail.functions.tokens import (
    SPECIAL_TOKENS,
    UNKNOWN_ID,
    UNKNOWN_TOKEN,
    has_tokens,
    is_cell_id,
    tokens_of,
)
from hextrail.operators.dictionary import SharedDictionary, entry_bytes
from hextrail.operators.joins import salted_join
from hextrail.operators.ranking import with_global_row_number, with_exclusive_prefix_sum
from hextrail.scratch import checkpoint, stored

# A vocabulary of up to this many tokens is inlined into the query plan as a literal.
_MAX_INLINE_TOKENS = 100_000


class Vocabulary:
    """Wraps a lookup table in which ``token`` and ``token_id`` are each unique."""

    def __init__(self, table: DataFrame):
        self.table = table.select("token", "token_id")

    @classmethod
    def of_specials(cls, spark: SparkSession) -> "Vocabulary":
        special_tokens = F.posexplode(F.lit(list(SPECIAL_TOKENS))).alias(
            "token_id", "token"
        )
        table = spark.range(1, numPartitions=1).select(special_tokens)
        return cls(table.withColumn("token_id", F.col("token_id").cast("bigint")))

    @classmethod
    def build(cls, cells: DataFrame) -> "Vocabulary":
        """Assign contiguous ids to the special tokens, then to the unique ``cell`` column in lexicographic order."""
        return cls.of_specials(cells.sparkSession)._followed_by(
            cells, len(SPECIAL_TOKENS)
        )

    def extend(self, cells: DataFrame) -> "Vocabulary":
        """Append new values of the unique ``cell`` column after the highest id, preserving existing ids."""
        new_cells = cells.join(self.table, F.col("cell") == F.col("token"), "left_anti")
        return self._followed_by(new_cells, self.id_limit)

    def _followed_by(self, cells: DataFrame, first_id: int) -> "Vocabulary":
        tokens = cells.select(F.col("cell").alias("token"))
        return Vocabulary(
            self.table.unionByName(
                with_global_row_number(tokens, ["token"], "token_id", first_id)
            )
        )

    def validated(self) -> "Vocabulary":
        """Return ``self``, or raise ``ValueError`` on duplicates, nulls, negative ids or wrong special token ids."""
        expected_id = F.array_position(F.lit(list(SPECIAL_TOKENS)), F.col("token")) - 1
        counts = self.table.agg(
            F.count("*").alias("rows"),
            F.countDistinct("token").alias("tokens"),
            F.countDistinct(F.when(F.col("token_id") >= 0, F.col("token_id"))).alias(
                "ids"
            ),
            F.count_if((expected_id >= 0) & (F.col("token_id") == expected_id)).alias(
                "specials"
            ),
        ).first()
        if not counts.rows == counts.tokens == counts.ids:
            raise ValueError(
                "Every token of a vocabulary must come once and have its own id, from 0"
            )
        if counts.specials != len(SPECIAL_TOKENS):
            raise ValueError(
                f"A vocabulary must give ids 0 to 4 to {', '.join(SPECIAL_TOKENS)}"
            )
        return self

    @property
    def cells(self) -> DataFrame:
        """The rows for known cells, excluding special tokens."""
        return self.table.filter(is_cell_id("token_id"))

    @cached_property
    def size(self) -> int:
        return (
            self.table.count() if self._inline_rows is None else len(self._inline_rows)
        )

    @cached_property
    def id_limit(self) -> int:
        """The highest id plus one. Equals ``size`` if the ids are contiguous."""
        if self._inline_rows is None:
            return self.table.agg(F.max("token_id")).first()[0] + 1
        return max(row.token_id for row in self._inline_rows) + 1

    def entries(self) -> Iterator[tuple[str, int]]:
        """Iterate over ``(token, token_id)`` pairs in id order, fetching a large table one partition at a time."""
        if self._inline_rows is None:
            rows = self.table.orderBy("token_id").toLocalIterator()
        else:
            rows = sorted(self._inline_rows, key=lambda row: row.token_id)
        return ((row.token, row.token_id) for row in rows)

    def encode(self, df: DataFrame, token_col: str, id_col: str) -> DataFrame:
        """Encode ``token_col`` into ``id_col``. Out-of-vocabulary tokens map to ``UNKNOWN_ID`` (1)."""
        if self._inline_rows is None and self._dictionary is not None:
            return df.withColumn(
                id_col, self._dictionary.ids_of(F.array(token_col), UNKNOWN_ID)[0]
            )
        lookup = self.table.select(
            F.col("token").alias(token_col), F.col("token_id").alias(id_col)
        )
        joined = self._join(df, lookup, token_col)
        return joined.select(
            *df.columns, F.coalesce(id_col, F.lit(UNKNOWN_ID)).alias(id_col)
        )

    def decode(self, df: DataFrame, id_col: str, token_col: str) -> DataFrame:
        """Decode ``id_col`` into ``token_col``. Unknown ids map to ``[UNK]`` and nulls stay null."""
        lookup = self.table.select(
            F.col("token").alias(token_col), F.col("token_id").alias(id_col)
        )
        fallback = F.when(F.col(id_col).isNotNull(), UNKNOWN_TOKEN)
        return self._join(df, lookup, id_col).select(
            *df.columns, F.coalesce(token_col, fallback).alias(token_col)
        )

    def _join(self, df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
        """Left join ``lookup``, using a broadcast or salted join to avoid skew from hot keys."""
        if self._inline_rows is not None:
            return df.join(F.broadcast(lookup), join_key, "left")
        return salted_join(checkpoint(df), lookup, [join_key], df.columns, "left")

    def keep_known(self, df: DataFrame, *token_cols: str) -> DataFrame:
        """Return the rows in which every column in ``token_cols`` holds a known cell.

        Uses inner joins because Catalyst would push a semi join below the aggregation that produces ``df``.
        """
        filtered = df
        for token_col in token_cols:
            filtered = filtered.join(
                self.cells.select(F.col("token").alias(token_col)), token_col
            )
        return filtered.select(*df.columns)

    def encode_texts(
        self,
        df: DataFrame,
        text_col: str = "trajectory_sequence",
        max_len: int | None = None,
    ) -> DataFrame:
        """Add the full token count ``n_tokens`` and ``ids`` truncated to ``max_len``, dropping rows without tokens."""
        tokenised = df.filter(has_tokens(text_col)).withColumn(
            "tokens", projection_barrier(tokens_of(text_col))
        )
        truncated = tokenised.withColumns(
            {"n_tokens": F.size("tokens"), "tokens": truncate_array("tokens", max_len)}
        )
        return self.encode_arrays(truncated, "tokens").drop("tokens")

    def encode_arrays(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``ids``, the id of each element of the non-empty array in ``tokens_col``.

        Ids are looked up per row, without a shuffle, using a plan literal for a small vocabulary or a compact
        dictionary for up to a few million tokens. If the vocabulary exceeds the broadcast size limit, the
        dictionary holds the most frequent tokens in ``df``, and only the rest are resolved with a join.
        """
        if self._inline_rows is not None:
            return df.withColumn("ids", F.transform(tokens_col, self._inline_id))
        if self._dictionary is not None:
            return df.withColumn("ids", self._dictionary.ids_of(tokens_col, UNKNOWN_ID))
        ids = self._commonest(
            df.select(F.explode_outer(tokens_col).alias("token"))
        ).ids_of(tokens_col)
        partially_encoded = stored(
            df.withColumns({"ids": ids, "row_no": F.monotonically_increasing_id()})
        )
        return self._with_rare_ids(partially_encoded, tokens_col)

    def _commonest(self, tokens: DataFrame) -> SharedDictionary:
        """Build a dictionary of the most frequent tokens, including unknown ones, up to the broadcast size limit."""
        counts = (
            tokens.groupBy("token")
            .agg((-F.count("*")).alias("rarity"))
            .withColumn("size", entry_bytes())
        )
        offsets = with_exclusive_prefix_sum(
            counts, ["rarity", "token"], "size", "before"
        )
        top_tokens = offsets.filter(
            F.col("before") + F.col("size")
            <= get_max_broadcast_bytes(tokens.sparkSession)
        )
        return SharedDictionary(
            top_tokens.join(self.table, "token", "left").fillna(
                UNKNOWN_ID, ["token_id"]
            )
        )

    def _with_rare_ids(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Fill the nulls in ``ids`` with a join. Fully encoded rows are not shuffled."""
        has_null_ids = F.exists("ids", F.isnull)
        missing = df.select("row_no", tokens_col, F.posexplode("ids")).filter(
            "col IS NULL"
        )
        rare_ids = self.encode(
            missing.select("row_no", "pos", F.get(tokens_col, "pos").alias("token")),
            "token",
            "token_id",
        )
        patches = rare_ids.groupBy("row_no").agg(
            F.collect_list(F.struct("pos", "token_id")).alias("patches")
        )
        indexed_ids = F.transform(
            "ids",
            lambda token_id, pos: F.struct(
                pos.alias("pos"), token_id.alias("token_id")
            ),
        )
        patched = df.filter(has_null_ids).join(patches.hint("merge"), "row_no")
        patched = patched.withColumn(
            "ids",
            F.array_compact(F.sort_array(F.concat(indexed_ids, "patches"))["token_id"]),
        )
        return (
            df.filter(~has_null_ids).unionByName(patched.drop("patches")).drop("row_no")
        )

    @cached_property
    def _dictionary(self) -> SharedDictionary | None:
        """A dictionary of all tokens, or ``None`` if it would exceed the broadcast size limit."""
        n_bytes = self.table.agg(F.sum(entry_bytes())).first()[0]
        return (
            SharedDictionary(self.table)
            if n_bytes <= get_max_broadcast_bytes(self.table.sparkSession)
            else None
        )

    @cached_property
    def _inline_rows(self) -> list[Row] | None:
        """All rows with their token hashes, or ``None`` if the vocabulary is too large to inline."""
        rows = self.table.withColumn("token_hash", F.hash("token")).take(
            _MAX_INLINE_TOKENS + 1
        )
        fits = sum(
            len(row.token.encode()) + 16 for row in rows
        ) <= get_max_broadcast_bytes(self.table.sparkSession)
        return rows if fits and len(rows) <= _MAX_INLINE_TOKENS else None

    @cached_property
    def _inline_buckets(self) -> Column:
        """A literal array of small maps, bucketed by token hash because Spark's map lookup is a linear scan."""
        buckets: list[dict[str, int]] = [{} for _ in range(self.size + 1)]
        for token, token_id, token_hash in self._inline_rows:
            buckets[token_hash % len(buckets)][token] = token_id
        return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, bigint>>")

    def _inline_id(self, token: Column) -> Column:
        bucket = F.get(
            self._inline_buckets, F.pmod(F.hash(token), F.lit(self.size + 1))
        )
        return F.coalesce(bucket[token], F.lit(UNKNOWN_ID))
