"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

A single edit changes a word's letter-count vector by a squared distance of at most two. Words of two adjacent
lengths form a block. The Gram matrix of a block's letter counts gives all pairwise distances in one matrix
multiplication, and only pairs within that bound are compared character by character.

Blocks too large for one multiplication are split by edit position. Pairs with an edit in the first half of the
range share a suffix and the rest share a prefix, so no pair is lost. The cost is then linear rather than quadratic
in the vocabulary size. Each pair belongs to exactly one block, which emits only neighbour counts and best matches.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.llm import buffers
from hextrail.llm.documents import doc_id, lower_ascii, text_or_empty
from hextrail.operators.joins import LookupTable, salted_join
from hextrail.scratch import checkpoint, stored
from hextrail.session import get_shuffle_partitions

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_EDIT_RANGE_COLUMNS = ["length", "low", "high"]
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"
_MAX_MATRIX_CELLS = 1 << 20


def find_words(
    documents: DataFrame, min_length: int = 6, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null or empty texts have no words, and long texts are not truncated. Null ids and duplicate rows are
    preserved, and empty input produces empty output. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words_df = documents.select(
        doc_id(), F.explode_outer(matches).alias("word")
    ).filter(F.col("word").isNotNull())
    return words_df.withColumn("word", lower_ascii(F.col("word")))


def group_variants(
    words_df: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    block_words: int = 2048,
) -> DataFrame:
    """Count each ``word`` and find the canonical spelling of those that meet ``min_length`` and ``min_count``.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that neighbour is at
    least ``ratio`` times as frequent. Its ``root`` is the end of that chain of forms, or the word itself if it
    has no form. The result also includes the word count ``n``, the number of neighbours ``n_near`` and the
    form's count ``form_n``. Both ``form`` and ``form_n`` are null if no neighbour qualifies.

    Null words are skipped, long words are not truncated, and duplicate rows are all counted. Empty input
    produces empty output, and other columns are ignored. Blocks larger than ``block_words`` are split;
    this threshold does not affect the result.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError("ratio must be above 1, and min_length at least 1")
    counts_df = (
        words_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    counts_df = stored(counts_df.filter(F.col("n") >= min_count))

    # Blocks are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing them by size.
    blocks_df = _in_blocks(counts_df, min_length, block_words).repartition(
        get_shuffle_partitions(words_df.sparkSession), "block"
    )
    neighbours_df = blocks_df.sortWithinPartitions(
        *_EDIT_RANGE_COLUMNS, "block"
    ).mapInArrow(partial(_search_blocks, block_words // 4), _NEIGHBOURS_SCHEMA)
    neighbour_sort_key = F.when(
        F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("rarity"), "best")
    )
    meets_ratio = -F.col("top.rarity") >= ratio * F.col("n")
    word_stats_df = stored(
        counts_df.unionByName(neighbours_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(neighbour_sort_key).alias("top"),
        )
        .withColumns(
            {
                "form": F.when(meets_ratio, F.col("top.best")),
                "form_n": F.when(meets_ratio, -F.col("top.rarity")),
            }
        )
        .drop("top")
    )
    resolved_df = word_stats_df.join(
        _resolve_roots(word_stats_df).hint("merge"), "word", "left"
    )
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _in_blocks(counts_df: DataFrame, min_length: int, block_words: int) -> DataFrame:
    """Return one row for each word and each ``block`` in which it may have a neighbour.

    A block covers the pairs whose shorter word has the given ``length`` and whose first mismatch is in
    ``[low, high)``. Its words share the prefix and suffix outside that range. A block covering a single
    position is never split, since its size is bounded by the alphabet size.
    """
    word = F.col("word")
    low = F.col("low")
    high = F.col("high")
    blocking_key = F.xxhash64(
        *_EDIT_RANGE_COLUMNS, F.left(word, low), F.right(word, F.col("length") - high)
    )
    mid = F.shiftright(low + high, 1)
    halves = F.array(
        *(
            F.struct(start.alias("low"), end.alias("high"))
            for start, end in pairwise([low, mid, high])
        )
    )
    members_df = (
        counts_df.withColumn(
            "length", F.explode(F.array(F.length(word), F.length(word) - 1))
        )
        .filter(F.col("length") >= min_length)
        .withColumns({"low": F.lit(0), "high": F.col("length") + 1})
        .withColumn("block", blocking_key)
    )
    completed_dfs = []
    while True:
        block_sizes_df = members_df.filter(high - low > 1).groupBy("block").count()
        oversized_df = checkpoint(
            block_sizes_df.filter(F.col("count") > block_words).select("block")
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members_df)
        oversized_lookup = LookupTable(oversized_df, ["block"])
        completed_dfs.append(oversized_lookup.join(members_df, ["word"], "left_anti"))
        split_df = oversized_lookup.join(members_df, ["word"], "left_semi").select(
            "word", "n", "length", F.inline(halves)
        )
        members_df = stored(split_df.withColumn("block", blocking_key))


def _resolve_roots(word_stats_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on each iteration."""
    pointers_df = word_stats_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = stored(
            salted_join(
                pointers_df,
                pointers_df.toDF("root", "further"),
                ["root"],
                ["word"],
                "left",
            )
        )
        pointers_df = joined_df.select(
            "word", F.coalesce("further", "root").alias("root")
        )
        if joined_df.filter(F.col("further").isNotNull()).isEmpty():
            return pointers_df


def _search_blocks(
    words_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find neighbours, batching small blocks with the same edit range into one matrix multiplication.

    This is safe because words from different blocks cannot match within that range.
    """
    for batch in buffers.rebatch_by_key(batches, "block"):
        is_range_start = np.any(
            [
                buffers.is_run_start(batch[name].to_numpy())
                for name in _EDIT_RANGE_COLUMNS
            ],
            axis=0,
        )
        for start, end in pairwise([*np.flatnonzero(is_range_start), len(batch)]):
            range_batch = batch[start:end]
            block_offsets = np.append(
                np.flatnonzero(buffers.is_run_start(range_batch["block"].to_numpy())),
                len(range_batch),
            )
            for chunk in buffers.slice_by_size(np.diff(block_offsets), words_at_once):
                yield _find_neighbours(
                    range_batch[block_offsets[chunk.start] : block_offsets[chunk.stop]]
                )


def _find_neighbours(block: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours in the block."""
    length, low, high = (block[name][0].as_py() for name in _EDIT_RANGE_COLUMNS)
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    words = block["word"].to_pylist()
    code_points = (
        np.array(words, f"U{length + 1}").view(np.int32).reshape(len(words), -1)
    )
    is_long = np.fromiter(map(len, words), np.int64) > length
    code_points[~is_long, -1] = -1

    n_neighbours = np.zeros(len(words), np.int64)
    best_idx = np.full(len(words), len(words))
    for left, right in _find_candidate_pairs(code_points, is_long):
        edit_pos = _find_edit_positions(
            code_points[left], code_points[right], is_long[right]
        )
        is_match = (low <= edit_pos) & (edit_pos < high)
        for word_idx, neighbour_idx in (
            (left[is_match], right[is_match]),
            (right[is_match], left[is_match]),
        ):
            n_neighbours += np.bincount(word_idx, minlength=len(words))
            np.minimum.at(best_idx, word_idx, neighbour_idx)
    matched_idx = np.flatnonzero(n_neighbours)
    best_neighbours = block.take(best_idx[matched_idx])
    columns = {
        "word": block["word"].take(matched_idx),
        "n_near": n_neighbours[matched_idx],
        "best": best_neighbours["word"],
    }
    return pa.record_batch(columns | {"best_n": best_neighbours["n"]})


def _find_candidate_pairs(
    code_points: np.ndarray, is_long: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique (short word, other word) index pairs whose letter counts are within a squared distance of 2."""
    rows, positions = np.nonzero(code_points >= 0)
    alphabet, columns = np.unique(code_points[rows, positions], return_inverse=True)
    counts = np.zeros((len(code_points), len(alphabet)))
    np.add.at(counts, (rows, columns), 1)
    squared_norms = np.square(counts).sum(axis=1)
    short_idx = np.flatnonzero(~is_long)
    for row_chunk in buffers.slice_by_size(
        np.full(len(short_idx), len(code_points)), _MAX_MATRIX_CELLS
    ):
        gram = counts[short_idx[row_chunk]] @ counts.T
        gram -= squared_norms / 2
        left, right = np.nonzero(
            gram >= squared_norms[short_idx[row_chunk], None] / 2 - 1
        )
        left = short_idx[row_chunk][left]
        unique_idx = np.flatnonzero(is_long[right] | (left < right))
        for pair_chunk in buffers.slice_by_size(
            np.full(len(unique_idx), code_points.shape[1]), _MAX_MATRIX_CELLS
        ):
            yield left[unique_idx[pair_chunk]], right[unique_idx[pair_chunk]]


def _find_edit_positions(
    short_words: np.ndarray, other_words: np.ndarray, is_long: np.ndarray
) -> np.ndarray:
    """Return the first mismatch position for each pair of distinct words, or -1 if their edit distance exceeds 1."""
    mismatch_pos = (short_words != other_words).argmax(axis=1)
    suffix_differs = short_words[:, :-1] != np.where(
        is_long[:, None], other_words[:, 1:], other_words[:, :-1]
    )
    suffix_differs &= (
        np.arange(short_words.shape[1] - 1)
        >= np.where(is_long, mismatch_pos, mismatch_pos + 1)[:, None]
    )
    return np.where(suffix_differs.any(axis=1), -1, mismatch_pos)
