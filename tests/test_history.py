"""Test filling spans with the most frequent matching subsequence in a corpus, against a brute-force count."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.operators import history
from hextrail.session import temporary_settings
from tests.support import assert_same_rows, get_physical_plan

# Synthetic tokens: cells, plus an empty token and one containing a tab, which sorts before a space.
TOKENS = ["9_0_0", "9_0_0\t", "9_0_1", "[UNK]", ""]
_RNG = random.Random(0)
TEXTS = [
    *(" ".join(_RNG.choices(TOKENS, k=n % 20)) for n in range(60)),
    None,
    " ",
    "  ",
    *["9_5_5 9_0_1 9_5_5"] * 2,
]
ENDS = [*TOKENS[1:], "9_5_5", None]
PATTERNS = [
    (from_cell, span_len, to_cell)
    for from_cell in ENDS
    for to_cell in ENDS
    for span_len in (1, 2, 5, 90)
]
SPANS = [(request_id, 1, *pattern) for request_id, pattern in enumerate(PATTERNS)]
SPANS += SPANS[:3]


def _brute_force_fill_spans() -> list[tuple]:
    filled = []
    for request_id, start_pos, from_cell, span_len, to_cell in SPANS:
        counts = Counter(
            " ".join(tokens[pos + 1 : pos + span_len + 1])
            for tokens in (text.split(" ") for text in TEXTS if text)
            for pos in range(len(tokens) - span_len - 1)
            if (tokens[pos], tokens[pos + span_len + 1]) == (from_cell, to_cell)
        )
        most_frequent = min(
            counts, key=lambda candidate: (-counts[candidate], candidate), default=None
        )
        filled.append(
            (
                request_id,
                start_pos,
                span_len,
                most_frequent,
                counts[most_frequent],
                counts.total(),
            )
        )
    return filled


@pytest.fixture
def given(spark):
    schema = "request_id bigint, start_pos int, from_cell string, span_len int, to_cell string"
    return (
        spark.createDataFrame(SPANS, schema),
        spark.createDataFrame(
            list(enumerate(TEXTS)), "seq_id bigint, trajectory_sequence string"
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_fills_each_span_with_most_frequent_subsequence(spark, given, broadcast_bytes):
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        assert_same_rows(history.fill_from_history(*given), _brute_force_fill_spans())


def test_counts_sequences_with_null_or_duplicate_ids(given):
    spans_df, sequences_df = given
    null_or_duplicate_ids_df = sequences_df.withColumn(
        "seq_id", F.nullif(F.col("seq_id") % 3, F.lit(0))
    )
    assert_same_rows(
        history.fill_from_history(spans_df, null_or_duplicate_ids_df),
        _brute_force_fill_spans(),
    )


def test_pattern_hash_collisions_do_not_affect_results(given, monkeypatch):
    monkeypatch.setattr(
        history, "_pattern_hash", lambda: (F.col("span_len") % 2).alias("pattern_hash")
    )
    assert_same_rows(history.fill_from_history(*given), _brute_force_fill_spans())


def test_semi_joins_on_pattern_hash_before_slicing_subsequences(given):
    _, pre_aggregation_plan = get_physical_plan(history._count_fillings(*given)).split(
        "partial_count"
    )
    assert re.search(
        r"BroadcastHashJoin \[pattern_hash#\d+L\], \[pattern_hash#\d+L\], LeftSemi",
        pre_aggregation_plan,
    )
    assert "slice(" not in pre_aggregation_plan.split("LeftSemi")[1]
    assert not re.search(
        r"Filter .*split\(", pre_aggregation_plan
    ), "a text is split once"
