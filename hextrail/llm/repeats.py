"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit in memory, so suffixes are partitioned into independent blocks.
Equal windows have the same anchor (minimizer; see ``anchors``), and all segments of an anchor go to one block.

1. Count anchors without their text. An anchor that occurs only once needs no comparison.
2. Extract the remaining segments. Identical ones are aggregated into one row with a count before the shuffle.
3. Replace skewed anchors (those with too many distinct segments) with longer ones until all groups are small.
4. Sort each block's suffixes bucket by bucket with a difference cover, and compare adjacent suffixes.

Only the *unique* windows are joined back to the documents. Each belongs to exactly one document, which avoids
join fan-out on frequently repeated passages.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.llm import buffers
from hextrail.llm.anchors import WORD_BYTES, find_minimizer_segments
from hextrail.llm.documents import row_key, text_bytes
from hextrail.llm.suffixes import BlockwiseSorter, byte_strided_view
from hextrail.operators.joins import LookupTable
from hextrail.scratch import checkpoint, stored

_RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"
# A range of windows in one document, identified by their starting byte offsets.
_WINDOWS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_WINDOW_COLUMNS = ["doc_id", "text_hash", "start", "end"]
_SCAN_BYTES = 1 << 17
_BLOCK_BYTES = 1 << 21
_MINIMIZER_WINDOW_DIVISOR = 6


def remove_repeats(
    documents: DataFrame, window: int = 200, group_limit: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere in the corpus.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start, end) UTF-8
    byte offsets, and the ``kept`` bytes, which may end mid-character. All occurrences are removed, including
    overlapping ones within a document, and matches never cross document boundaries. ``group_limit`` caps the
    number of segments per anchor in a block; it does not affect the result.

    Null text is treated as empty, and texts shorter than a window are unchanged. Long texts are scanned in
    chunks. Duplicate rows count as repeats; null or duplicate ids are preserved. Other columns are ignored,
    and empty input gives empty output.
    """
    if window < WORD_BYTES:
        raise ValueError(f"window must be at least {WORD_BYTES} bytes")
    reach = min(window * 4 // 5, window - WORD_BYTES + 1)
    texts_df = documents.select(row_key().alias("key"), text_bytes().alias("bytes"))
    full_text_columns = [
        "key.*",
        F.lit(0).cast("long").alias("start"),
        F.lit(1).cast("long").alias("copies"),
        "bytes",
    ]

    anchors_df = _stretches(
        texts_df.select(*full_text_columns), window, reach, with_bytes=False
    )
    singletons_df = stored(
        _group_by_document(
            _count_segments_by_key(anchors_df, "anchor").filter("copies = 1")
        )
    )

    candidates_df = _stretches(
        texts_df.join(singletons_df, "key", "left").select(
            *full_text_columns, "unique"
        ),
        window,
        reach,
    )
    blocks_df = (
        _in_small_groups(candidates_df, window, reach, group_limit)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unmatched_df = stored(
        _group_by_document(
            blocks_df.mapInArrow(
                partial(_find_unique_windows, window=window), _WINDOWS_SCHEMA
            )
        )
    )

    unique_df = (
        singletons_df.union(unmatched_df)
        .groupBy("key")
        .agg(F.sort_array(F.flatten(F.collect_list("unique"))).alias("unique"))
    )
    return (
        texts_df.join(unique_df, "key", "left")
        .select("key.doc_id", "bytes", "unique")
        .mapInArrow(
            partial(_remove_repeated_ranges, window=window),
            f"doc_id bigint, n_bytes bigint, spans {_RANGES_TYPE}, kept binary",
        )
    )


def _stretches(
    texts_df: DataFrame, window: int, reach: int, with_bytes: bool = True
) -> DataFrame:
    """Split each text into minimizer segments, skipping windows listed in the optional ``unique`` column.

    ``copies`` counts occurrences of the segment. If ``with_bytes`` is false, it counts occurrences of the anchor
    instead, which can appear many times in periodic text.
    """
    if "unique" not in texts_df.columns:
        texts_df = texts_df.withColumn("unique", F.lit(None).cast(_RANGES_TYPE))
    schema = (
        f"{_WINDOWS_SCHEMA}, copies bigint, anchor bigint"
        + ", bytes binary" * with_bytes
    )
    return texts_df.mapInArrow(
        partial(_extract_segments, window=window, reach=reach, with_bytes=with_bytes),
        schema,
    )


def _count_segments_by_key(stretches: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The location columns are only meaningful when ``copies`` is 1."""
    location_aggs = [F.min(column).alias(column) for column in _WINDOW_COLUMNS]
    return stretches.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _in_small_groups(
    stretches: DataFrame, window: int, reach: int, group_limit: int
) -> DataFrame:
    """Deduplicate segments and split skewed groups by lengthening their anchors, up to the full window."""
    completed_dfs = []
    while True:
        stretches = stored(_count_segments_by_key(stretches, "anchor", "bytes"))
        skewed_df = checkpoint(
            stretches.groupBy("anchor")
            .count()
            .filter(F.col("count") > group_limit)
            .select("anchor")
        )
        if reach == 1 or skewed_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, stretches)
        lookup = LookupTable(skewed_df, ["anchor"])
        completed_dfs.append(lookup.join(stretches, _WINDOW_COLUMNS, "left_anti"))
        reach = max(1, reach // _MINIMIZER_WINDOW_DIVISOR)
        stretches = _stretches(
            lookup.join(stretches, _WINDOW_COLUMNS, "left_semi"), window, reach
        )


def _group_by_document(windows_df: DataFrame) -> DataFrame:
    ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("unique")
    grouped_df = windows_df.groupBy("doc_id", "text_hash").agg(ranges)
    return grouped_df.select(F.struct("doc_id", "text_hash").alias("key"), "unique")


def _find_repeated_windows(
    unique_ranges: pa.Array, n_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each window range not covered by the sorted ``unique_ranges``."""
    counts = pc.list_value_length(unique_ranges).fill_null(0).to_numpy()
    offsets = buffers.lengths_to_offsets(counts)
    ranges = unique_ranges.flatten()
    starts = np.insert(ranges.field("end").to_numpy(), offsets[:-1], 0)
    ends = np.insert(ranges.field("start").to_numpy(), offsets[1:], n_windows)
    is_nonempty = starts < ends
    return (
        np.repeat(np.arange(len(counts)), counts + 1)[is_nonempty],
        starts[is_nonempty],
        ends[is_nonempty],
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int, reach: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers.flatten_bytes(batch["bytes"])
        metadata = batch.select(["doc_id", "text_hash", "start", "copies"])
        rows, starts, ends = _find_repeated_windows(
            batch["unique"], np.diff(offsets) - window + 1
        )
        n_scans = -((starts - ends) // _SCAN_BYTES)
        scan_indices = buffers.expand_ranges(np.zeros_like(n_scans), n_scans)
        rows, starts, ends = (
            np.repeat(values, n_scans) for values in (rows, starts, ends)
        )
        starts += offsets[rows] + scan_indices * _SCAN_BYTES
        ends = np.minimum(offsets[rows] + ends, starts + _SCAN_BYTES) + window - 1

        for chunk in buffers.slice_by_size(ends - starts, _SCAN_BYTES):
            texts = [
                data[start:end]
                for start, end in zip(starts[chunk], ends[chunk], strict=True)
            ]
            segments = find_minimizer_segments(texts, window, reach)
            segment_rows = rows[chunk][segments.text_no]
            buffer_starts = starts[chunk][segments.text_no] + segments.first
            source = metadata.take(segment_rows)
            start = source["start"].to_numpy() + buffer_starts - offsets[segment_rows]
            columns = {
                "doc_id": source["doc_id"],
                "text_hash": source["text_hash"],
                "start": start,
            }
            columns |= {
                "end": start + segments.n_windows,
                "copies": segments.n_anchors,
                "anchor": segments.key,
            }
            if with_bytes:
                columns["copies"] = source["copies"]
                lengths = segments.n_windows + window - 1
                segment_bytes = data[buffers.expand_ranges(buffer_starts, lengths)]
                columns["bytes"] = buffers.binary_array(
                    segment_bytes, buffers.lengths_to_offsets(lengths)
                )
            yield pa.record_batch(columns)


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in buffers.rebatch_by_key(batches, "anchor"):
        group_offsets = np.append(
            np.flatnonzero(buffers.is_run_start(batch["anchor"].to_numpy())), len(batch)
        )
        for chunk in buffers.slice_by_size(
            np.diff(buffers.flatten_bytes(batch["bytes"])[1][group_offsets]),
            _BLOCK_BYTES,
        ):
            yield _find_unique_in_block(
                batch[group_offsets[chunk.start] : group_offsets[chunk.stop]], window
            )


def _find_unique_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of windows that have one copy and match neither neighbour in the block's suffix array."""
    text, offsets = buffers.flatten_bytes(block["bytes"])
    n_windows = np.diff(offsets) - window + 1
    positions = buffers.expand_ranges(offsets[:-1], n_windows)
    is_unique = np.zeros(len(text), bool)
    is_unique[positions] = np.repeat(block["copies"].to_numpy() == 1, n_windows)

    words = byte_strided_view(text, "<u8")
    windows = byte_strided_view(text, f"S{window}")
    for suffixes in BlockwiseSorter(text).buckets(positions):
        candidates = np.flatnonzero(
            ~buffers.is_run_start(words[suffixes + (window - WORD_BYTES)])
        )
        duplicates = candidates[
            windows[suffixes[candidates]] == windows[suffixes[candidates - 1]]
        ]
        is_unique[suffixes[duplicates]] = is_unique[suffixes[duplicates - 1]] = False

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    source = block.select(_WINDOW_COLUMNS).take(rows)
    shift = source["start"].to_numpy() - offsets[rows]
    return pa.record_batch(
        [source["doc_id"], source["text_hash"], starts + shift, ends + shift],
        _WINDOW_COLUMNS,
    )


def _remove_repeated_ranges(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in buffers.slice_by_text_size(input_batch["bytes"], _BLOCK_BYTES)
    ):
        data, offsets = buffers.flatten_bytes(batch["bytes"])
        n_bytes = np.diff(offsets)
        rows, starts, ends = _find_repeated_windows(
            batch["unique"], n_bytes - window + 1
        )
        spans = buffers.merge_spans(rows, starts, ends + window - 1, len(batch))
        keep_mask = np.ones(len(data), bool)
        n_kept = n_bytes.copy()
        for row, span in zip(
            spans.value_parent_indices().to_pylist(),
            spans.flatten().to_pylist(),
            strict=True,
        ):
            keep_mask[offsets[row] + span["start"] : offsets[row] + span["end"]] = False
            n_kept[row] -= span["end"] - span["start"]
        kept_bytes = buffers.binary_array(
            data[keep_mask], buffers.lengths_to_offsets(n_kept)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": spans,
                "kept": kept_bytes,
            }
        )
