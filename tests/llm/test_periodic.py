import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hextrail.llm import lcp, periodic, plans
from hextrail.llm.periodic import find_runs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    many_small_tasks,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

# Generates word lists with nested repetitions.
PERIODIC_STRATEGY = st.recursive(
    st.lists(st.sampled_from(["a", "b", "A", "é\0"]), max_size=4),
    lambda inner: st.tuples(inner, st.integers(1, 5), inner).map(
        lambda parts: parts[0] * parts[1] + parts[2]
    ),
    max_leaves=6,
)


def brute_force(
    text: str | None, min_length: int = 6, min_exponent: int = 4
) -> tuple[int, list[tuple], str]:
    """Return the word count, periodic runs and collapsed text by checking every period at every position."""
    words = (text or "").encode().split()
    word_hashes = np.array([hash(word) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_hashes[period:] == word_hashes[:-period],
                prepend=False,
                append=False,
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for run in np.flatnonzero(lengths >= max(min_length, min_exponent * period)):
            period_by_span.setdefault((int(starts[run]), int(lengths[run])), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        b" ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ).decode(),
    )


def compute_expected_summary(rows: list[Document]) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        n_words, runs, collapsed = brute_force(text)
        longest = max(runs, key=lambda run: run[1], default=None)
        longest_run_stats = (
            (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
        )
        serialized_runs = "".join(
            f"{start},{length},{period}\n" for start, length, period in runs
        )
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_runs, collapsed)
        )
        expected.append((doc_id, len(runs), *longest_run_stats, *digests, n_words))
    return expected


@settings(deadline=None)
@given(PERIODIC_STRATEGY)
def test_suffix_and_lcp_arrays_match_brute_force(words):
    word_ids = lcp.insert_sentinels(
        np.array([ord(word[0]) for word in words[:300]], int), [len(words[:300])]
    )
    suffixes = sorted(word_ids[start:].tolist() for start in range(len(word_ids)))
    index = lcp.EnhancedSuffixArray.of(word_ids)
    assert [word_ids[start:].tolist() for start in index.positions] == suffixes
    assert index.lcp.tolist() == [
        0,
        *(len(commonprefix(suffixes[i - 1 : i + 1])) for i in range(1, len(word_ids))),
    ]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=70), st.integers(1, 6))
def test_find_next_smaller_matches_brute_force(values, bound):
    positions = np.arange(len(values))
    expected = [
        next((i for i in positions[pos + 1 :] if values[i] < bound), len(values))
        for pos in positions
    ]
    assert (
        lcp.find_next_smaller(
            np.array(values), positions, np.full(len(values), bound)
        ).tolist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PERIODIC_STRATEGY.map(" ".join), min_size=1, max_size=4),
    st.sampled_from([(2, 2), (6, 4), (9, 3)]),
)
def test_nested_and_overlapping_runs_match_brute_force(texts, thresholds):
    results = pa.record_batch(
        periodic._compute_runs(pa.array(texts * 2), *thresholds)
    ).to_pylist()
    actual = [
        (
            row["n_words"],
            [tuple(run.values()) for run in row["runs"]],
            row["collapsed"].decode(),
        )
        for row in results
    ]
    assert actual == [brute_force(text, *thresholds) for text in texts] * 2


def test_single_long_run_avoids_quadratic_comparisons(monkeypatch):
    recorded_lengths = []

    def match_lengths_spy(*args, **kwargs) -> np.ndarray:
        recorded_lengths.append(original_match_lengths(*args, **kwargs))
        return recorded_lengths[-1]

    original_match_lengths = lcp.match_lengths
    for module in (lcp, periodic):
        monkeypatch.setattr(module, "match_lengths", match_lengths_spy)
    actual = periodic._compute_runs(pa.array(["again " * 50_000]), 6, 4)
    assert actual["runs"].to_pylist() == [[{"start": 0, "length": 50_000, "period": 1}]]
    assert np.concatenate(recorded_lengths).sum() < 4 * 50_000


def test_edge_cases_and_ties_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "x " * 8 + "a\tb\r\n" * 4 + "y\x0b" * 8),
        (21, "a " * 5),
        (22, "a\xa0" * 9),
        (23, f"intro {(generate_text(6, 700) + ' ') * 5}"),
        *(
            (doc_id, " ".join(rng.choices("ab", [5, 1], k=200)))
            for doc_id in range(30, 90)
        ),
    ]
    with many_small_tasks(spark):
        assert_same_rows(
            plans.summarise_runs(create_df(spark, rows)), compute_expected_summary(rows)
        )


def test_collapses_each_run_to_its_first_period(spark):
    (row,) = find_runs(
        create_df(spark, [(1, "so  buy now buy now buy now buy now buy\nit")])
    ).collect()
    assert (row.runs, row.collapsed) == ([(1, 9, 2)], "so buy now it")
    assert find_runs(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_exponent"):
        find_runs(create_df(spark, []), min_exponent=1)


def test_report_matches_brute_force_without_shuffle(spark, city_tables):
    report_df = plans.summarise_runs(plans.read_table(spark, city_tables))
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(report_df, compute_expected_summary(read_rows(city_tables)))
