"""Tests that compare per-position vote counts within a span against a brute-force reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.operators import history, votes
from hextrail.operators.vocabulary import Vocabulary
from hextrail.session import temporary_settings

CELLS = [f"9_0_{r}" for r in range(5)]
TOKENS = [*CELLS, "9_7_7", "[UNK]", ""]
PATTERNS = [
    (first, n, last) for first in TOKENS for last in TOKENS[1:] for n in (1, 2, 7, 90)
]
_RNG = random.Random(0)
TEXTS = [" ".join(_RNG.choices([*TOKENS, "9_8_8"], k=n % 30)) for n in range(120)]


def _brute_force_count_votes() -> Counter:
    return Counter(
        (first, span_len, last, offset, cell)
        for tokens in (text.split(" ") for text in TEXTS)
        for span_len in (1, 2, 7, 90)
        for pos, (first, last) in enumerate(
            zip(tokens, tokens[span_len + 1 :], strict=False)
        )
        if (first, span_len, last) in PATTERNS
        for offset, cell in enumerate(tokens[pos + 1 : pos + span_len + 1])
        if cell in CELLS
    )


def _sum_votes(rows) -> Counter:
    totals = Counter()
    for *key, n_votes in rows:
        totals[tuple(key)] += n_votes
    return totals


@pytest.fixture
def given(spark):
    return (
        spark.createDataFrame(
            PATTERNS, "from_cell string, span_len int, to_cell string"
        ),
        spark.createDataFrame(
            list(enumerate([*TEXTS, None])), "seq_id bigint, trajectory_sequence string"
        ),
        Vocabulary.build(spark.createDataFrame([(cell,) for cell in CELLS], ["cell"])),
    )


def test_every_match_votes_for_its_in_vocabulary_cells(given):
    patterns, sequences, vocabulary = given
    assert (
        _sum_votes(votes.VoteCounter(patterns, vocabulary).count(sequences).collect())
        == _brute_force_count_votes()
    )


def test_small_bucket_and_batch_sizes_do_not_change_counts(monkeypatch):
    monkeypatch.setattr(votes, "_PLACES_PER_BUCKET", 16)
    monkeypatch.setattr(votes, "_VOTES_AT_ONCE", 64)
    tokens = pa.table({"token": TOKENS, "known": [token in CELLS for token in TOKENS]})
    patterns = [
        {"span_len": n, "from": TOKENS.index(first), "to": TOKENS.index(last)}
        for first, n, last in PATTERNS
    ]
    index = votes._PatternIndex(tokens, pa.Table.from_pylist(patterns))
    blocks_by_bucket = {}
    for block in index.blocks(pa.array(TEXTS)):
        blocks_by_bucket.setdefault(block["bucket"], []).append(block)
    batches = [
        batch
        for bucket, blocks in blocks_by_bucket.items()
        for batch in index.tally(bucket, blocks)
    ]
    assert len(batches) > len(blocks_by_bucket) > 4
    assert (
        _sum_votes(row.values() for batch in batches for row in batch.to_pylist())
        == _brute_force_count_votes()
    )


def test_join_fallback_is_used_only_when_patterns_exceed_broadcast_limit(
    spark, given, monkeypatch
):
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        fallback_rows = sorted(history.vote_per_position(*given).collect())
    monkeypatch.delattr(history, "_count_fillings")
    assert sorted(history.vote_per_position(*given).collect()) == fallback_rows
    assert len(fallback_rows) == sum(n for _, n, _ in PATTERNS)
