"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard, and
an equi-join on these signatures produces the candidate pairs. Only distinct fingerprints are indexed.

Hot signatures are not joined directly. Their fingerprints are recursively re-indexed on the bits outside
the matched segment, which keeps every join group small without losing any edges.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import projection_barrier, explode_with_position
from hextrail.functions.tokens import split_on_whitespace
from hextrail.llm import buffers
from hextrail.llm.components import EDGES_SCHEMA, as_stars, with_connected_component
from hextrail.llm.documents import (
    select_retained_rows,
    lower_ascii,
    row_key,
    text_or_empty,
)
from hextrail.operators.joins import LookupTable, salted_join
from hextrail.operators.ranking import explode_duplicates
from hextrail.scratch import checkpoint, stored

_PIECE_LENGTH = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20
# A row's side is the value of its wildcard bit, and side 0 is joined with side 1. Identical segments share all
# their signatures, so they are joined only on the first one, whose rows all use this special side value.
_EITHER_SIDE = 2


def shingle_hashes(rows: DataFrame, n_words: int) -> DataFrame:
    """Explode rows into shingles of ``n_words`` words, replacing ``text`` with each shingle's XXH64 ``hash``.

    Text is split on ASCII whitespace, A-Z is lowercased, and a shingle's words are joined with spaces. A text with
    fewer words produces one shingle, and a text with none gets a null hash. ``is_first`` marks one row per text.
    """
    # Tokenize long texts in chunks. Each chunk overlaps the next by enough words to complete its last shingles.
    chunk_pattern = rf"\S.{{0,{_PIECE_LENGTH}}}+\S*+"
    overlapping_chunks = F.regexp_extract_all(
        text_or_empty(),
        F.lit(
            rf"(?s)(?=({chunk_pattern}(?:\s++\S++){{0,{n_words - 1}}}+)){chunk_pattern}"
        ),
    )
    chunks = F.when(
        F.octet_length(text_or_empty()) <= _PIECE_LENGTH, F.array(text_or_empty())
    ).otherwise(overlapping_chunks)
    is_first_chunk = F.zeroifnull("piece_no") == 0
    word_fields = [f"word_{i}" for i in range(n_words)]
    n_shingles = F.greatest(
        F.size("words") - n_words + 1,
        (is_first_chunk & (F.size("words") > 0)).cast("int"),
    )
    shingles = F.arrays_zip(
        *(
            F.slice("words", start, n_shingles).alias(name)
            for start, name in enumerate(word_fields, 1)
        )
    )
    shingle_text = F.concat_ws(" ", *(F.col("shingle")[name] for name in word_fields))
    other_cols = rows.drop("text").columns
    return (
        rows.select(*other_cols, explode_with_position(chunks, "piece", "piece_no"))
        .select(
            *other_cols,
            "piece_no",
            projection_barrier(split_on_whitespace(lower_ascii(F.col("piece")))).alias(
                "words"
            ),
        )
        .select(*other_cols, "piece_no", explode_with_position(shingles, "shingle"))
        .filter(is_first_chunk | F.col("pos").isNotNull())
        .withColumn("hash", F.when(F.col("pos").isNotNull(), F.xxhash64(shingle_text)))
        .select(
            *other_cols,
            "hash",
            (is_first_chunk & (F.zeroifnull("pos") == 0)).alias("is_first"),
        )
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``key`` and SimHash ``fingerprint`` of each input row.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Bit counts are partially
    aggregated before the shuffle. Duplicate rows are aggregated together, which does not change the majority.
    """
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(shiftright(hash, {bit}) & 1) > count(hash)), {bit})"
        for bit in range(64)
    )
    fingerprint = F.coalesce(F.expr(" | ".join(bit_exprs)), F.lit(0)).alias(
        "fingerprint"
    )
    fingerprints_df = (
        shingle_hashes(documents.select(row_key().alias("key"), "text"), shingle_words)
        .groupBy("key.doc_id", "key.text_hash")
        .agg(fingerprint, (F.count_if("is_first") - 1).alias("last_copy"))
    )
    return explode_duplicates(stored(fingerprints_df)).select(
        F.struct("doc_id", "text_hash").alias("key"), "fingerprint"
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a signed 64-bit integer), ``component_id``
    (the smallest id in the component), ``kept`` (whether the row has that id) and ``key``.

    Null, empty and blank texts get fingerprint 0 and are matched like any other. Long texts are not truncated,
    and duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. If
    different texts share the smallest id, only one is kept. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints_df = stored(compute_fingerprints(documents, shingle_words))
    candidate = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(candidate).alias("candidate"))
    )

    members_df = stored(
        with_connected_component(
            distinct_df,
            "fingerprint",
            find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance),
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("candidate")["key"].alias("keeper")
    )
    members_df = salted_join(
        members_df.drop("candidate"), representatives_df, ["component"], ["fingerprint"]
    ).drop("component")
    return salted_join(fingerprints_df, members_df, ["fingerprint"], ["key"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    return select_retained_rows(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, group_limit: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the full set of near-duplicate pairs.

    ``distinct_df`` holds the distinct fingerprints. Those in a segment shared by more than ``group_limit``
    fingerprints are re-indexed; the limit does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    n_segments, n_bits = max_distance // 2 + 1, 64
    members_df = distinct_df.select(
        "fingerprint", F.lit(0).alias("signature"), F.col("fingerprint").alias("rest")
    )
    completed_dfs = []
    while True:
        width = math.ceil(n_bits / n_segments)
        segments_df = members_df.select(
            "fingerprint",
            F.inline(F.array(*(_extract_segment(i, width) for i in range(n_segments)))),
        )
        members_df = _wildcard_variants(segments_df, width)
        prev_n_bits = n_bits
        n_bits = width * (n_segments - 1)
        if n_bits >= prev_n_bits or 1 << n_bits <= group_limit:
            break
        hot_segments_df = checkpoint(
            segments_df.groupBy("scope", "segment")
            .count()
            .filter(F.col("count") > group_limit)
        )
        if hot_segments_df.isEmpty():
            break
        hot_signatures = LookupTable(
            _wildcard_variants(hot_segments_df, width).select("signature").distinct(),
            ["signature"],
        )
        completed_dfs.append(
            hot_signatures.join(members_df, ["fingerprint"], "left_anti")
        )
        members_df = stored(
            hot_signatures.join(members_df, ["fingerprint"], "left_semi").repartition(
                "signature", "fingerprint"
            )
        )

    index_df = reduce(DataFrame.unionByName, completed_dfs, members_df).select(
        "signature", "side", "fingerprint"
    )
    # The spanning forest is not unique, so a total order is required to make task retries deterministic.
    sorted_df = index_df.repartition("signature").sortWithinPartitions(
        *index_df.columns
    )
    return sorted_df.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), EDGES_SCHEMA
    )


def _extract_segment(segment_idx: int, width: int) -> Column:
    """Return a struct with one segment of ``rest``, its comparison scope, and the remaining bits packed together."""
    low = segment_idx * width
    high = (segment_idx + 1) * width
    shifted = F.shiftrightunsigned("rest", low)
    low_bits = F.col("rest").bitwiseAND((1 << low) - 1)
    if high >= 64:
        segment, remaining_bits = shifted, low_bits
    else:
        segment = shifted.bitwiseAND((1 << width) - 1)
        remaining_bits = low_bits.bitwiseOR(
            F.shiftleft(F.shiftrightunsigned("rest", high), low)
        )
    return F.struct(
        F.xxhash64("signature", F.lit(segment_idx)).alias("scope"),
        segment.alias("segment"),
        remaining_bits.alias("rest"),
    )


def _wildcard_variants(segments_df: DataFrame, width: int) -> DataFrame:
    variants_df = segments_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    )
    signature = F.xxhash64("scope", "bit", F.expr("segment | shiftleft(1L, bit)"))
    side = (
        F.when(F.col("bit") == 0, _EITHER_SIDE)
        .otherwise(F.getbit("segment", "bit"))
        .cast("tinyint")
    )
    return variants_df.withColumns({"signature": signature, "side": side}).drop(
        "scope", "segment", "bit"
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Reduce the verified pairs within the task, emitting only the edges needed to preserve connectivity."""
    return as_stars(_find_verified_pairs(batches, max_distance))


def _find_verified_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Merge-join the sorted index with itself on signature, keeping pairs within Hamming distance ``max_distance``."""
    for batch in buffers.rebatch_by_key(batches, "signature"):
        side = batch["side"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        group_ids = np.cumsum(buffers.is_run_start(batch["signature"].to_numpy())) - 1
        group_ends = np.cumsum(np.bincount(group_ids))[group_ids]
        n_side_one = np.bincount(group_ids[side == 1], minlength=group_ids[-1] + 1)[
            group_ids
        ]
        n_candidates = np.select(
            [side == 0, side == _EITHER_SIDE],
            [n_side_one, group_ends - 1 - np.arange(len(batch))],
        )
        for chunk in buffers.slice_by_size(n_candidates, _PAIR_BATCH_SIZE):
            left = np.repeat(fingerprints[chunk], n_candidates[chunk])
            right = fingerprints[
                buffers.expand_ranges(
                    group_ends[chunk] - n_candidates[chunk], n_candidates[chunk]
                )
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch({"one": left[is_match], "other": right[is_match]})
