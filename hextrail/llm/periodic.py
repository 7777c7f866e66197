"""Detect periodic runs (tandem repeats) in text, which are typical of spam, broken templates and looping models.

Every run ends in a branching square: two adjacent equal substrings, after which the period breaks. The suffixes
starting at its two halves have a common prefix of exactly one period, so they lie in different children of the LCP
interval of that depth (Stoye and Gusfield, 2002). At each child boundary, every suffix on the smaller side is
checked for a suffix on the other side that starts ``depth`` positions before or after it. This takes O(n log n)
steps on three flat arrays, without a suffix tree. Each square is then extended left while its period holds.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.llm import buffers
from hextrail.llm.documents import doc_id, text_bytes
from hextrail.llm.lcp import (
    EnhancedSuffixArray,
    insert_sentinels,
    match_lengths,
    find_next_smaller,
)

_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SCHEMA = f"doc_id bigint, n_words bigint, runs {_RUNS_TYPE}, collapsed binary"
_SLICE_BYTES = 1 << 20
_LOOKUP_BATCH_SIZE = 1 << 20


def find_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: float = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the periodic ``runs`` and the ``collapsed`` text for each input row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span, given as
    (start, length, period) in words with its smallest period. It must cover at least ``min_length`` words
    and ``min_exponent`` periods. Runs may overlap or nest, and are sorted by start and then by period.
    Collapsing drops the words that follow the first period within any run, and joins the rest with spaces.

    Null, empty or blank text has no words or runs, and collapses to an empty string. Long texts are indexed
    in full, at about 120 bytes per word. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input gives empty output. Other columns are ignored. No shuffle is required.
    """
    if min_exponent < 2:
        raise ValueError("min_exponent must be at least 2")

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in buffers.slice_by_text_size(batch["bytes"], _SLICE_BYTES):
                run_columns = _compute_runs(
                    batch["bytes"][chunk], min_length, min_exponent
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **run_columns})

    runs_df = documents.select(doc_id(), text_bytes().alias("bytes")).mapInArrow(
        process_batches, _SCHEMA
    )
    return runs_df.withColumn("collapsed", F.col("collapsed").cast("string"))


def _compute_runs(
    texts: pa.Array, min_length: int, min_exponent: float
) -> dict[str, pa.Array | np.ndarray]:
    """Compute runs for all texts with one suffix array. Word ids are per text, so duplicate texts add no overhead."""
    words, word_counts = buffers.split_whitespace_words(texts)
    rows = np.repeat(np.arange(len(texts)), word_counts)
    word_ids = insert_sentinels(
        rows * len(words.dictionary) + words.indices.to_numpy(), word_counts
    )

    runs = _merge_squares(
        word_ids, *_find_branching_squares(EnhancedSuffixArray.of(word_ids))
    )
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    is_long_enough = lengths >= np.maximum(min_length, min_exponent * periods)
    starts, lengths, periods = (
        starts[is_long_enough],
        lengths[is_long_enough],
        periods[is_long_enough],
    )

    text_starts = buffers.lengths_to_offsets(word_counts + 1) + 1
    run_rows = np.searchsorted(text_starts, starts, "right") - 1
    run_structs = pc.make_struct(
        starts - text_starts[run_rows],
        lengths,
        periods,
        field_names=["start", "length", "period"],
    )
    n_opened, n_closed = (
        np.bincount(starts + offset, minlength=len(word_ids))
        for offset in (periods, lengths)
    )
    keep_mask = (np.cumsum(n_opened - n_closed) == 0)[word_ids >= 0]
    kept_words = buffers.list_array(
        words.filter(keep_mask).dictionary_decode(), rows[keep_mask], len(texts)
    )
    return {
        "n_words": word_counts,
        "runs": buffers.list_array(run_structs, run_rows, len(texts)),
        "collapsed": pc.binary_join(kept_words, b" "),
    }


def _find_branching_squares(index: EnhancedSuffixArray) -> np.ndarray:
    """Return the end and period of every square whose period breaks at the next word."""
    positions, ranks, lcp = index
    boundaries = np.flatnonzero(lcp)
    last_rank = len(lcp) - 1
    depths = lcp[boundaries]
    # The left side of a boundary covers all earlier children of its LCP interval; the right side covers one child.
    lows = last_rank - find_next_smaller(lcp[::-1], last_rank - boundaries, depths)
    highs = find_next_smaller(lcp, boundaries, depths + 1)
    left_is_smaller = boundaries - lows <= highs - boundaries
    smaller_starts = np.where(left_is_smaller, lows, boundaries)
    larger_starts = np.where(left_is_smaller, boundaries, lows)
    n_smaller = np.minimum(boundaries - lows, highs - boundaries)
    n_larger = highs - lows - n_smaller

    squares = [np.empty((2, 0), np.int64)]
    for chunk in buffers.slice_by_size(n_smaller, _LOOKUP_BATCH_SIZE):
        suffixes = positions[
            buffers.expand_ranges(smaller_starts[chunk], n_smaller[chunk])
        ]
        depth, larger_start, larger_size = (
            np.repeat(values[chunk], n_smaller[chunk])
            for values in (depths, larger_starts, n_larger)
        )
        for candidates in (suffixes + depth, suffixes - depth):
            rank_offsets = ranks.take(candidates, mode="clip") - larger_start
            hits = np.flatnonzero((rank_offsets >= 0) & (rank_offsets < larger_size))
            squares.append(
                [
                    np.maximum(suffixes[hits], candidates[hits]) + depth[hits],
                    depth[hits],
                ]
            )
    return np.concatenate(squares, axis=1)


def _merge_squares(
    word_ids: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the start, length and smallest period of the runs that end in the given squares.

    Among squares with the same end, the shortest is extended first. Squares contained in its run have a multiple
    of its period and can be skipped. Only O(log n) runs can end at the same word.
    """
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    runs = [np.empty((3, 0), np.int64)]
    while len(ends):
        is_shortest = buffers.is_run_start(ends)
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + match_lengths(
            word_ids, end - 2 * period - 1, end - period - 1, step=-1
        )
        runs.append([end - length, length, period])
        exceeds_run = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    return np.concatenate(runs, axis=1)
