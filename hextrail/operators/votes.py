"""Count the cells that historical trips visited at each offset between two tokens, without building span strings.

A pattern is a ``(from_cell, span_len, to_cell)`` tuple. With many patterns, nearly every corpus position starts
a match. To limit shuffle size, matches are integer-encoded and shuffled once, in compressed blocks grouped by
pattern bucket. They are expanded into individual votes only inside the task that aggregates that bucket.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.broadcasts import (
    get_max_broadcast_bytes,
    broadcast_with_worker_cache,
    estimate_size_in_bytes,
)
from hextrail.functions.tokens import has_tokens
from hextrail.operators.vocabulary import Vocabulary
from hextrail.scratch import checkpoint

_PATTERN_BYTES = 12
_PLACES_PER_BUCKET = 1 << 14
_VOTES_AT_ONCE = 1 << 21
_BLOCKS_SCHEMA = "bucket bigint, n_bytes bigint, matches binary"
_VOTES_SCHEMA = (
    "from_cell string, span_len int, to_cell string, place int, cell string, n bigint"
)


class VoteCounter:
    """Counts votes for distinct patterns. The encoded patterns are broadcast, so check ``fits_broadcast`` first."""

    def __init__(self, patterns: DataFrame, vocabulary: Vocabulary):
        self._patterns = checkpoint(patterns.dropna().where("span_len > 0"))
        endpoints = self._patterns.select(
            F.explode(F.array("from_cell", "to_cell")), F.lit(False)
        )
        tokens = vocabulary.cells.select("token", F.lit(True).alias("known")).union(
            endpoints
        )
        self._tokens = checkpoint(
            tokens.dropna().groupBy("token").agg(F.bool_or("known").alias("known"))
        )

    def fits_broadcast(self) -> bool:
        n_bytes = (
            estimate_size_in_bytes(self._tokens)
            + _PATTERN_BYTES * self._patterns.count()
        )
        return n_bytes <= get_max_broadcast_bytes(self._patterns.sparkSession)

    def count(self, sequences: DataFrame) -> DataFrame:
        """Count matches (``n``) per pattern, ``place`` and known ``cell``.

        A skewed pattern may produce several rows of partial counts for the same key.
        """
        spark = sequences.sparkSession
        tokens = self._tokens.toArrow().sort_by("token")
        tokens_bc = spark.sparkContext.broadcast(tokens)

        def encode_patterns(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = {
                    side: pc.index_in(batch[f"{side}_cell"], tokens_bc.value["token"])
                    for side in ("from", "to")
                }
                yield pa.record_batch(
                    {"span_len": batch["span_len"].cast(pa.int32()), **codes}
                )

        patterns = self._patterns.mapInArrow(
            encode_patterns, "span_len int, `from` int, `to` int"
        ).toArrow()
        get_index = broadcast_with_worker_cache(
            spark, (tokens, patterns), lambda tables: _PatternIndex(*tables)
        )

        def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if blocks := list(get_index().blocks(batch["trajectory_sequence"])):
                    yield pa.RecordBatch.from_pylist(blocks)

        def count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            for bucket, bucket_blocks in groupby(blocks, itemgetter("bucket")):
                yield from get_index().tally(bucket, bucket_blocks)

        texts = sequences.select("trajectory_sequence").where(
            has_tokens("trajectory_sequence")
        )
        # Rebalancing lets Spark split a skewed bucket across multiple tasks.
        rebalanced = texts.mapInArrow(find_matches, _BLOCKS_SCHEMA).hint(
            "rebalance", "bucket"
        )
        return rebalanced.sortWithinPartitions("bucket").mapInArrow(
            count_votes, _VOTES_SCHEMA
        )


class _PatternIndex:
    """In-memory index for matching integer-encoded patterns.

    A token's code is its row index in ``tokens``; all other tokens share the code ``len(tokens)``.
    Patterns are indexed in order of span length and endpoints. Each bucket holds patterns of a single length
    and is identified by the index of its first pattern.
    """

    def __init__(self, tokens: pa.Table, patterns: pa.Table):
        self._names = tokens["token"].combine_chunks()
        self._n_codes = len(tokens) + 1
        self._known = np.append(tokens["known"].to_numpy(), False)
        self._dtype = np.min_scalar_type(max(self._n_codes, _PLACES_PER_BUCKET))
        patterns = patterns.sort_by(
            [(name, "ascending") for name in patterns.column_names]
        )
        self._span_lens, self._from, self._to = (
            column.to_numpy() for column in patterns.columns
        )
        pair_keys = self._from.astype(np.int64) * self._n_codes + self._to
        self._ends_by_length = [
            (lo, pd.Index(pair_keys[lo:hi]))
            for lo, hi in _iter_run_bounds(self._span_lens)
        ]

    def blocks(self, texts: pa.Array) -> Iterator[dict]:
        """Yield all matches in ``texts`` as compressed blocks.

        Each match holds its pattern's offset within the bucket, followed by the token codes between its endpoints.
        """
        tokens = pc.split_pattern(texts, " ")
        codes = (
            pc.index_in(tokens.flatten(), self._names)
            .fill_null(len(self._names))
            .to_numpy()
            .astype(self._dtype)
        )
        lengths = pc.list_value_length(tokens).to_numpy()
        n_following = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes)) - 1
        for first_pattern, pair_keys in self._ends_by_length:
            span_len = int(self._span_lens[first_pattern])
            starts = np.flatnonzero(n_following > span_len)
            hits = pair_keys.get_indexer(
                codes[starts].astype(np.int64) * self._n_codes
                + codes[starts + span_len + 1]
            )
            hits, starts = np.divmod(
                np.sort((hits * len(codes) + starts)[hits >= 0]), len(codes)
            )
            offsets, block_size = hits % max(1, _PLACES_PER_BUCKET // span_len), max(
                1, _VOTES_AT_ONCE // span_len
            )
            buckets = first_pattern + hits - offsets
            for lo, hi in _iter_run_bounds(buckets):
                spans = sliding_window_view(codes[1:], span_len)
                for block_slice in (
                    slice(i, min(i + block_size, hi)) for i in range(lo, hi, block_size)
                ):
                    matches = np.column_stack(
                        [
                            offsets[block_slice].astype(self._dtype),
                            spans[starts[block_slice]],
                        ]
                    )
                    compressed = pa.compress(matches.tobytes(), "zstd", asbytes=True)
                    yield {
                        "bucket": int(buckets[lo]),
                        "n_bytes": matches.nbytes,
                        "matches": compressed,
                    }

    def tally(self, bucket: int, blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        """Count the votes in one bucket's blocks, flushing partial counts when too many keys accumulate."""
        keys = counts = empty = np.empty(0, np.int64)
        for votes in self._votes(blocks, int(self._span_lens[bucket])):
            batch_keys, batch_counts = np.unique(votes, return_counts=True)
            keys, inverse = np.unique(
                np.concatenate([keys, batch_keys]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch_counts])
            ).astype(np.int64)
            if len(keys) > _VOTES_AT_ONCE // 4:
                yield self._spelled_out(bucket, keys, counts)
                keys = counts = empty
        yield self._spelled_out(bucket, keys, counts)

    def _votes(self, blocks: Iterable[dict], span_len: int) -> Iterator[np.ndarray]:
        """Yield batches of votes, packing each vote's pattern, span offset and token code into one integer."""
        buffer, n_votes = [], 0
        for block in blocks:
            decompressed = pa.decompress(block["matches"], block["n_bytes"], "zstd")
            matches = np.frombuffer(decompressed, self._dtype).reshape(-1, span_len + 1)
            votes = matches[:, 1:] + np.arange(span_len) * self._n_codes
            votes += matches[:, :1].astype(np.int64) * (span_len * self._n_codes)
            buffer.append(votes.ravel())
            if (n_votes := n_votes + votes.size) >= _VOTES_AT_ONCE:
                yield np.concatenate(buffer)
                buffer, n_votes = [], 0
        if buffer:
            yield np.concatenate(buffer)

    def _spelled_out(
        self, bucket: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        is_known = self._known[keys % self._n_codes]
        slots, codes = np.divmod(keys[is_known], self._n_codes)
        pattern_offsets, span_offsets = np.divmod(slots, self._span_lens[bucket])
        pattern_ids = bucket + pattern_offsets
        return pa.record_batch(
            {
                "from_cell": self._names.take(self._from[pattern_ids]),
                "span_len": self._span_lens[pattern_ids],
                "to_cell": self._names.take(self._to[pattern_ids]),
                "place": span_offsets.astype(np.int32),
                "cell": self._names.take(codes),
                "n": counts[is_known],
            }
        )


def _iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``[start, end)`` bounds of each run of equal values. Values must be non-negative."""
    return pairwise(np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist())
