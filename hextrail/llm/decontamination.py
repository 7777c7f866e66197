"""Benchmark decontamination: find benchmark passages in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array per shard.
Every suffix of every benchmark item is then binary-searched in every shard, up to the window length, to find
the match positions. Full match lengths are derived from the longest common prefixes (LCP) of the matched
suffixes, in near-linear time regardless of how long or repetitive a match is.

The search never shuffles or copies the corpus. Each scan covers as much of the benchmark as fits the broadcast
limit, and builds each suffix array once. If more scans are needed, only their matches are materialized and joined.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.broadcasts import get_max_broadcast_bytes, broadcast_with_worker_cache
from hextrail.functions.arrays import projection_barrier
from hextrail.functions.columns import get_quoted_columns, make_unique_column_name
from hextrail.llm import buffers
from hextrail.llm.documents import row_key, text_bytes
from hextrail.llm.lcp import EnhancedSuffixArray, insert_sentinels
from hextrail.llm.suffixes import WordSuffixArray
from hextrail.operators.joins import prepare_lookup_table
from hextrail.operators.ranking import with_exclusive_prefix_sum
from hextrail.scratch import stored

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_OVERLAP_SCHEMA = (
    f"n_words bigint, longest_match bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
_SHARD_BYTES = 4 << 20
_BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD = 32
_WORD_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find spans that match ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Returns one row per input row with ``doc_id``, ``n_words``,
    the matched ``spans`` as maximal (start, end) word offsets, the ``longest_match`` in words (0 if there
    is no match), and the matched ``item_ids`` as sorted strings.

    Null or empty texts, on either side, have no words and never match. Long texts are searched in
    overlapping shards. Rows are processed independently, so null ids and duplicate rows are preserved. Item
    ids are deduplicated, and an item with a null id produces spans but is not listed. Other columns are
    ignored. An empty benchmark produces no matches, and empty ``documents`` produce an empty result.
    """
    overlap_cols = _iter_overlap_columns(benchmark, window)
    overlaps = documents.select(
        row_key().alias("key"), F.array(next(overlap_cols)).alias("found")
    )
    if (matches := _find_matches(documents, overlap_cols)) is not None:
        matches_by_key = matches.groupBy("key").agg(
            F.collect_list("hit").alias("later")
        )
        all_overlaps = F.concat("found", F.coalesce("later", F.array()))
        overlaps = overlaps.join(
            prepare_lookup_table(matches_by_key), "key", "left"
        ).withColumn("found", all_overlaps)
    return overlaps.select(
        "key.doc_id",
        F.col("found.n_words")[0].alias("n_words"),
        _merged(F.flatten("found.spans")).alias("spans"),
        F.array_max("found.longest_match").alias("longest_match"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten("found.item_ids")))
        ).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` finds a match, preserving all columns."""
    overlap_cols = _iter_overlap_columns(benchmark, window)
    clean_docs = documents.filter(next(overlap_cols)["longest_match"] == 0)
    if (matches := _find_matches(documents, overlap_cols)) is None:
        return clean_docs
    key_col = make_unique_column_name(documents, "key")
    contaminated_keys = prepare_lookup_table(
        matches.select(F.col("key").alias(key_col)).distinct()
    )
    return (
        clean_docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .select(*get_quoted_columns(documents))
    )


def _find_matches(
    documents: DataFrame, overlap_cols: Iterable[Column]
) -> DataFrame | None:
    """Return a (``key``, ``hit``) row per document and matching overlap column, or ``None`` if there are no columns.

    Each scan is materialized before the next is built, so only one extra benchmark chunk is in use at a time.
    """
    scans = (
        documents.select(
            row_key().alias("key"), projection_barrier(overlap).alias("hit")
        )
        for overlap in overlap_cols
    )
    matches = [
        stored(scan.filter("hit.longest_match > 0").distinct()) for scan in scans
    ]
    return reduce(DataFrame.union, matches) if matches else None


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, a start past the previous end marks a gap."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    end_start_pairs = F.arrays_zip(
        F.array_prepend(ends, F.lit(None).cast("long")).alias("end"),
        starts.alias("start"),
    )
    gaps = F.filter(
        end_start_pairs,
        lambda pair: F.coalesce(pair["end"] < pair["start"], F.lit(True)),
    )
    return F.arrays_zip(
        F.array_compact(gaps["start"]).alias("start"),
        F.array_compact(gaps["end"]).alias("end"),
    )


def _iter_overlap_columns(benchmark: DataFrame, window: int) -> Iterator[Column]:
    """Split the benchmark into one or more broadcast-sized chunks and yield an overlap column for each."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("bytes")
    )
    items = items.withColumn("size", F.octet_length("bytes") + _ITEM_OVERHEAD)
    chunk_bytes = max(get_max_broadcast_bytes(spark), _ITEM_OVERHEAD)
    n_chunks = math.ceil((items.agg(F.sum("size")).first()[0] or 1) / chunk_bytes)
    chunks = [items]
    if n_chunks > 1:
        with_offsets = with_exclusive_prefix_sum(
            items, ["item_id", "bytes"], "size", "before"
        )
        chunks = [
            with_offsets.filter(F.floor(F.col("before") / chunk_bytes) == chunk_idx)
            for chunk_idx in range(n_chunks)
        ]
    for chunk in chunks:
        yield _build_overlap_column(
            broadcast_with_worker_cache(
                spark, chunk.toArrow(), lambda table: _TestSuffixes(table, window)
            )
        )


def _build_overlap_column(get_suffixes: Callable[[], "_TestSuffixes"]) -> Column:
    @F.arrow_udf(_OVERLAP_SCHEMA)
    def compute_overlap(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_suffixes().search(texts[shard])
                for shard in buffers.slice_by_text_size(texts, _SHARD_BYTES)
            ]
        )

    return compute_overlap(text_bytes())


class _BenchmarkBlock:
    """A few megabytes of tokenized benchmark items, with the minimum match length for each suffix."""

    def __init__(self, texts: pa.Array, item_offset: int, window: int):
        words, word_counts = buffers.split_words(texts)
        self._vocabulary = words.dictionary
        self._words = np.insert(words.indices.to_numpy(), np.cumsum(word_counts), -1)
        self.item_at = np.repeat(
            np.arange(item_offset, item_offset + len(word_counts), dtype=np.int32),
            word_counts + 1,
        )
        self.needed = np.repeat(
            np.minimum(word_counts, window).astype(np.int32), word_counts + 1
        )
        self.longest_item = int(word_counts.max())

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Map the words to 1-based ids in a shard's vocabulary. Out-of-vocabulary words and item separators map to -1."""
        word_ids = (
            pc.index_in(self._vocabulary, value_set=vocabulary).fill_null(-2).to_numpy()
            + 1
        )
        return np.append(word_ids, -1)[self._words]


class _TestSuffixes:
    """The suffixes of a benchmark chunk, preprocessed once for searching across many shards."""

    def __init__(self, items: pa.Table, window: int):
        texts = items["bytes"].combine_chunks()
        self._item_ids = items["item_id"].combine_chunks()
        self._window = window
        self._blocks = [
            _BenchmarkBlock(texts[part], part.start, window)
            for part in buffers.slice_by_text_size(texts, _BLOCK_BYTES)
        ]
        self._longest_item = max([1, *(block.longest_item for block in self._blocks)])

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the overlap for each text in a shard, or for a single text that exceeds the shard size."""
        pieces, _ = buffers.split_long_texts(texts, _SHARD_BYTES, _WORD_SEPARATOR)
        if len(pieces) > len(texts):
            return self._search_in_turn(pieces)
        return self._search_shard(*buffers.split_words(texts))

    def _search_in_turn(self, pieces: pa.Array) -> pa.StructArray:
        """Search the pieces of one long text sequentially. The result may have overlapping spans and duplicate item ids.

        Consecutive shards overlap by the word count of the longest item, so no match is split at a boundary.
        """
        n_words = 0
        longest_match = 0
        spans = []
        item_ids = []
        carryover = []
        for piece in pieces:
            words, word_counts = buffers.split_words(
                pa.array([b" ".join([*carryover, piece.as_py()])])
            )
            overlap = self._search_shard(words, word_counts)
            result, offset = overlap[0].as_py(), n_words - len(carryover)
            spans += [
                (span["start"] + offset, span["end"] + offset)
                for span in result["spans"]
            ]
            item_ids += result["item_ids"]
            n_words = offset + len(words)
            longest_match = max(longest_match, result["longest_match"])
            carryover = words[-self._longest_item :].dictionary_decode().to_pylist()
        return pa.array([(n_words, longest_match, spans, item_ids)], overlap.type)

    def _search_shard(
        self, words: pa.DictionaryArray, word_counts: np.ndarray
    ) -> pa.StructArray:
        """Build a word-level suffix array for a shard of training texts and return each text's overlap."""
        index = WordSuffixArray(
            np.insert(words.indices.to_numpy() + 1, np.cumsum(word_counts), 0)
        )
        row_at = np.repeat(np.arange(len(word_counts)), word_counts + 1)

        match_lengths = np.zeros(len(row_at), np.int64)
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for block in self._blocks:
            patterns = block.numbered_by(words.dictionary)
            for depth, starts, low, high in islice(
                index.search(patterns, np.flatnonzero(patterns > 0)), self._window
            ):
                if not (is_match := block.needed[starts] == depth).any():
                    continue
                # Identical windows share a suffix array range, and distinct windows have disjoint ranges.
                low, first_idx, range_ids = np.unique(
                    low[is_match], return_index=True, return_inverse=True
                )
                starts = starts[is_match]
                range_sizes = high[is_match][first_idx] - low
                positions = index.positions[buffers.expand_ranges(low, range_sizes)]
                n_windows = _max_consecutive_windows(
                    positions,
                    np.repeat(np.arange(len(low)), range_sizes),
                    starts,
                    range_ids,
                )
                match_lengths[positions] = np.maximum(
                    match_lengths[positions], n_windows + depth - 1
                )
                row_item_pairs.append(
                    _distinct_row_item_pairs(
                        row_at[positions], range_sizes, range_ids, block.item_at[starts]
                    )
                )

        text_starts = buffers.lengths_to_offsets(word_counts + 1)[:-1]
        positions = np.flatnonzero(match_lengths)
        starts = positions - text_starts[row_at[positions]]
        rows, items = np.unique(np.concatenate(row_item_pairs), axis=0).T
        columns = {
            "n_words": word_counts,
            "longest_match": np.maximum.reduceat(match_lengths, text_starts),
            "spans": buffers.merge_spans(
                row_at[positions],
                starts,
                starts + match_lengths[positions],
                len(word_counts),
            ),
            "item_ids": buffers.list_array(
                self._item_ids.take(items), rows, len(word_counts)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _max_consecutive_windows(
    shard_positions: np.ndarray,
    shard_windows: np.ndarray,
    item_positions: np.ndarray,
    item_windows: np.ndarray,
) -> np.ndarray:
    """For each shard position, return the maximum number of consecutive windows shared with any one item position.

    ``shard_windows`` and ``item_windows`` hold the window ids at ``shard_positions`` and ``item_positions``.
    Runs of consecutive positions form sequences of these ids. In their generalized suffix array, a shard suffix
    has its longest common prefix with the nearest preceding or following item suffix.
    """
    positions = np.concatenate(
        [shard_positions, item_positions + shard_positions.max() + 2]
    )
    order = np.argsort(positions)
    run_lengths = np.unique(
        positions[order] - np.arange(len(positions)), return_counts=True
    )[1]
    windows = insert_sentinels(
        np.concatenate([shard_windows, item_windows])[order], run_lengths
    )
    index = EnhancedSuffixArray.of(windows)
    ranks = np.empty(len(positions), np.int64)
    ranks[order] = index.ranks[windows >= 0]
    is_item_suffix = np.bincount(ranks[len(shard_positions) :], minlength=len(windows))

    def lcp_with_previous_item(item_mask: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        segment_offsets = (np.cumsum(item_mask) - item_mask) * len(windows)
        return np.minimum.accumulate(lcp - segment_offsets) + segment_offsets

    next_item_lcp = lcp_with_previous_item(
        is_item_suffix[::-1], np.roll(index.lcp, -1)[::-1]
    )[::-1]
    return np.maximum(lcp_with_previous_item(is_item_suffix, index.lcp), next_item_lcp)[
        ranks[: len(shard_positions)]
    ]


def _distinct_row_item_pairs(
    rows: np.ndarray,
    range_sizes: np.ndarray,
    item_range_ids: np.ndarray,
    items: np.ndarray,
) -> np.ndarray:
    """Join ``rows``, grouped into ranges of ``range_sizes``, to ``items`` on range id and return distinct (row, item) pairs."""
    row_range_ids, rows = np.unique(
        np.stack([np.repeat(np.arange(len(range_sizes)), range_sizes), rows]), axis=1
    )
    item_range_ids, items = np.unique(np.stack([item_range_ids, items]), axis=1)
    range_starts = np.searchsorted(row_range_ids, item_range_ids)
    n_rows = np.bincount(row_range_ids)[item_range_ids]
    n_items = items.max() + 1
    pairs = np.empty(0, np.int64)
    for batch in buffers.slice_by_size(n_rows, 1 << 20):
        batch_pairs = rows[
            buffers.expand_ranges(range_starts[batch], n_rows[batch])
        ] * n_items + np.repeat(items[batch], n_rows[batch])
        pairs = np.union1d(pairs, batch_pairs)
    return np.stack(np.divmod(pairs, n_items), axis=1)
