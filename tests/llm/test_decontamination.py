import random
import re
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.llm import decontamination, plans, plans_sql
from hextrail.llm.decontamination import drop_contaminated, find_overlaps
from hextrail.llm.suffixes import WordSuffixArray
from hextrail.scratch import stored
from hextrail.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    many_small_tasks,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import as_tuples, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "X"),
    (10, generate_text(4, 60)),
    (10, generate_text(4, 60)),
    (9, generate_text(4, 12).replace(" ", " -- ")),
    (None, generate_text(2, 30)),
    (11, "雨 \U0001f600"),
    (12, generate_text(1, 9) + " unseen"),
]


def brute_force(
    rows: list[Document], items: list[Document], window: int
) -> list[tuple]:
    suffixes = defaultdict(list)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start, word in enumerate(words):
            suffixes[word].append((item_id, words[start:], min(window, len(words))))
    results = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        match_mask, longest, matched_ids = bytearray(len(words)), 0, set()
        for start, word in enumerate(words):
            for item_id, suffix, min_length in suffixes[word]:
                if (
                    length := len(
                        commonprefix([suffix, words[start : start + len(suffix)]])
                    )
                ) >= min_length:
                    match_mask[start : start + min_length], longest = (
                        b"\1" * min_length,
                        max(longest, length),
                    )
                    matched_ids.add(item_id)
        spans = [run.span() for run in re.finditer(b"\1+", match_mask)]
        results.append(
            (doc_id, len(words), spans, longest, sorted(map(str, matched_ids - {None})))
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[Document], items: list[Document], window: int
) -> None:
    documents_df = create_df(spark, rows)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    expected = brute_force(rows, items, window)
    actual = find_overlaps(documents_df, benchmark_df, window).collect()
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.spans)), *row[3:]) for row in actual], expected
    )
    clean_df = drop_contaminated(documents_df, benchmark_df, window)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, result in zip(rows, expected, strict=True) if not result[2]],
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS),
        (EDGE_CASE_DOCUMENTS[:5], []),
        ([], EDGE_CASE_ITEMS),
        ([(1, None)], EDGE_CASE_ITEMS),
    ],
    ids=["odd", "no items", "no documents", "no words"],
)
def test_edge_cases_match_brute_force(spark, rows, items):
    assert_matches_brute_force(spark, rows, items, 10)


@pytest.mark.parametrize("budget", [1 << 20, 300], ids=["one scan", "several scans"])
def test_dense_overlaps_match_brute_force(spark, budget):
    rng = random.Random(3)
    rows, items = (
        [
            (key, " ".join(rng.choices("abC", k=rng.randint(3, 25))))
            for key in range(count)
        ]
        for count in (150, 14)
    )
    with many_small_tasks(spark), temporary_settings(
        spark, {BROADCAST_BYTES_SETTING: str(budget)}
    ):
        assert_matches_brute_force(spark, rows, items, 6)


def test_multi_scan_benchmark_handles_edge_cases_without_materializing_text(
    spark, monkeypatch
):
    written_columns = []
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: written_columns.append(df.columns) or stored(df),
    )
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "700"}):
        assert_matches_brute_force(
            spark, EDGE_CASE_DOCUMENTS + EDGE_CASE_DOCUMENTS[3:12], EDGE_CASE_ITEMS, 10
        )
    assert written_columns and all(
        columns == ["key", "hit"] for columns in written_columns
    )


def test_report_matches_reference_sql(spark, city_tables):
    expected = run_sql(city_tables, plans_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, city_tables), as_tuples(expected))


def test_sharded_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SHARD_BYTES", 50)
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS[:14], EDGE_CASE_ITEMS, 10)


def test_suffix_array_is_reused_across_blocks_and_search_depth_is_bounded(monkeypatch):
    build_sizes, depths = [], []

    class SuffixArraySpy(WordSuffixArray):
        def __init__(self, words):
            super().__init__(words)
            build_sizes.append(len(words))

        def _first_at_least(self, targets, depth, low, high):
            depths.append(depth)
            return super()._first_at_least(targets, depth, low, high)

    monkeypatch.setattr(decontamination, "WordSuffixArray", SuffixArraySpy)
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 1000)
    long_text = generate_text(1, 20_000)
    periodic_text = "on and " * 10_000
    items = pa.table(
        {
            "item_id": ["quote", "loop", "short"],
            "bytes": [long_text.encode(), periodic_text.encode(), b"and on"],
        }
    )
    actual = (
        decontamination._TestSuffixes(items, 10)
        .search(pa.array([f"x {long_text} y", periodic_text * 3]))
        .to_pylist()
    )
    assert [row["item_ids"] for row in actual] == [["quote"], ["loop", "short"]]
    assert [row["longest_match"] for row in actual] == [20_000, 20_000]
    assert len(build_sizes) == 1 and max(depths) < 10
