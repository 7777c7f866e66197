"""Split CSV files into records in parallel across file blocks, with support for multiline records.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line is just a
transition on that quote state (inside or outside), and transitions compose. Each block is therefore summarised
for both start states, a prefix scan over the summaries resolves its actual start state, and the blocks are
split independently. Only fragments of records that cross a block or batch boundary are shuffled.

Most files have one record per line. If a pre-scan confirms this, the lines are used directly as records.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.functions.csv_fields import ends_in_quotes, split_records
from hextrail.operators.joins import LookupTable
from hextrail.scratch import checkpoint, stored
from hextrail.session import temporary_settings

CSV_GLOB_OPTIONS = {"pathGlobFilter": "*.csv"}
# Records above this size are assumed to contain an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

_BLOCK_SUMMARY_SCHEMA = (
    "file bigint, block bigint, ends_inside array<boolean>, n_records array<bigint>"
)
_FRAGMENT_SCHEMA = "file_path string, record_no bigint, block bigint, line_no bigint, text string, is_whole boolean"


class CsvRecords(NamedTuple):
    """The ``header`` and data records of each non-empty ``file_path``.

    ``rows`` has ``file_path`` and ``record``. If ``hold_headers`` is true, it also includes each header exactly once.
    """

    headers: DataFrame
    rows: DataFrame
    hold_headers: bool


def read_records(spark: SparkSession, path: str, may_be_header: Column) -> CsvRecords:
    """Read the records of the ``*.csv`` files at ``path``, skipping empty lines.

    ``may_be_header`` is a predicate on a line's ``value`` that should match headers and few other lines.
    A header that does not match may be returned as null.
    """
    lines = (
        spark.read.options(**CSV_GLOB_OPTIONS).text(path).filter(F.col("value") != "")
    )
    lines = lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    header_candidate = F.when(may_be_header, F.col("value")).alias("candidate")
    file_summaries = checkpoint(
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_path", "block", header_candidate)
        .agg(
            F.min("line_no").alias("line_no"),
            F.count("*").alias("n"),
            F.max(ends_in_quotes("value")).alias("open"),
        )
        .groupBy("file_path")
        .agg(
            F.min_by("candidate", F.struct("block", "line_no")).alias("header"),
            (
                F.max("open")
                | (F.sum(F.when(F.isnotnull("candidate"), F.col("n"))) > 1)
            ).alias("is_tangled"),
        )
    )
    if file_summaries.filter("is_tangled").isEmpty():
        return CsvRecords(
            file_summaries.drop("is_tangled"),
            lines.select("file_path", F.col("value").alias("record")),
            True,
        )

    records = _read_numbered_records(spark, path)
    first_record_lookup = LookupTable(
        records.groupBy("file_path").agg(F.min("record_no").alias("first")),
        ["file_path"],
    )
    records = first_record_lookup.join(records, ["record_no"])
    is_header = F.expr("record_no = first AND part_no = 0")
    headers = checkpoint(
        records.filter(is_header).select("file_path", F.col("record").alias("header"))
    )
    return CsvRecords(
        headers, records.filter(~is_header).select("file_path", "record"), False
    )


def _read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` with the ``record_no`` and ``part_no`` that give its order within the file."""
    fragments = _read_record_fragments(spark, path)
    key_cols = ["file_path", "record_no"]
    fragment_groups = fragments.filter("NOT is_whole").groupBy(*key_cols)
    if (
        oversized := fragment_groups.agg(F.sum(F.octet_length("text")).alias("n"))
        .filter(F.col("n") > MAX_RECORD_BYTES)
        .first()
    ):
        raise ValueError(
            f"A quote in {oversized.file_path} stays open for more than {MAX_RECORD_BYTES:,} bytes"
        )
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "line_no", "text")))[
        "text"
    ]
    record_texts = (
        fragments.filter("is_whole")
        .select(*key_cols, "text")
        .union(fragment_groups.agg(F.array_join(sorted_texts, "\n")))
    )
    return record_texts.select(
        *key_cols, F.posexplode(split_records("text")).alias("part_no", "record")
    )


def _read_record_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Concatenate lines into records within each block, leaving fragments where a record crosses a boundary."""
    lines = (
        spark.read.options(**CSV_GLOB_OPTIONS)
        .text(path, lineSep="\n")
        .select(
            "_metadata.file_path",
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_no"),
            ends_in_quotes("value").alias("from_outside"),
            ends_in_quotes(F.concat(F.lit('"'), "value")).alias("from_inside"),
            "value",
        )
    )
    # Both scans must use the same block boundaries, even if executors are added or removed between them.
    fixed_split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with temporary_settings(spark, fixed_split_settings):
        # Safe to collect: there is one summary per block, and Spark already lists all blocks to plan a scan.
        summaries = (
            lines.drop("file_path", "value")
            .mapInArrow(_summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
            .collect()
        )
        start_states = spark.sparkContext.broadcast(_prefix_scan(summaries))
        return stored(
            lines.mapInArrow(
                lambda batches: _split_into_fragments(batches, start_states.value),
                _FRAGMENT_SCHEMA,
            )
        )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Slice batches at block boundaries and yield each slice with its ``(file, block)`` key."""
    for batch in filter(len, batches):
        keys = np.stack([batch["file"], batch["block"]], axis=1)
        for start, end in pairwise(
            [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(batch)]
        ):
            yield tuple(keys[start].tolist()), batch[start:end]


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line resets the state if its end state is independent of its start state. Each result is the state after
    the last reset (or the initial state), flipped by the parity of the lines that have toggled it since.
    """
    from_outside, from_inside = (
        np.asarray(lines[name]) for name in ("from_outside", "from_inside")
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_idx >= 0,
            (from_outside ^ parity)[last_reset_idx],
            starts_in_quotes,
        )
        ^ parity
    )


def _summarise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's final quote state and completed record count for both start states (outside, inside)."""
    summaries = {}
    for block_key, lines in _group_by_block(batches):
        summary = summaries.setdefault(
            block_key, {"ends_inside": [False, True], "n_records": [0, 0]}
        )
        for start_state, current_state in enumerate(summary["ends_inside"]):
            in_quotes = _compute_quote_states(lines, current_state)
            summary["ends_inside"][start_state] = bool(in_quotes[-1])
            summary["n_records"][start_state] += int((~in_quotes).sum())
    for (file_id, block), summary in summaries.items():
        yield pa.RecordBatch.from_pylist([{"file": file_id, "block": block, **summary}])


def _prefix_scan(summaries: list[tuple]) -> dict[tuple[int, int], tuple[bool, int]]:
    """Return each block's initial quote state and the number of records completed earlier in its file."""
    start_states, file_states = {}, {}
    for file_id, block, ends_inside, n_records in sorted(summaries):
        in_quotes, record_offset = start_states[file_id, block] = file_states.get(
            file_id, (False, 0)
        )
        file_states[file_id] = (
            ends_inside[in_quotes],
            record_offset + n_records[in_quotes],
        )
    return start_states


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], start_states: dict
) -> Iterator[pa.RecordBatch]:
    block_states = {}
    for block_key, lines in _group_by_block(batches):
        starts_in_quotes, record_offset = block_states.get(
            block_key, start_states[block_key]
        )
        in_quotes = _compute_quote_states(lines, starts_in_quotes)
        block_states[block_key] = in_quotes[-1], record_offset + int((~in_quotes).sum())
        boundaries = np.concatenate(
            [[0], np.flatnonzero(~in_quotes[:-1]) + 1, [len(lines)]]
        )
        is_whole = ~in_quotes[boundaries[1:] - 1]
        is_whole[0] &= not starts_in_quotes
        first_lines = lines.select(["file_path", "block", "line_no"]).take(
            boundaries[:-1]
        )
        columns = {
            "file_path": first_lines["file_path"],
            "record_no": record_offset + np.arange(len(first_lines)),
            "block": first_lines["block"],
            "line_no": first_lines["line_no"],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(boundaries, lines["value"]), "\n"
            ),
            "is_whole": is_whole,
        }
        yield pa.record_batch(columns)
