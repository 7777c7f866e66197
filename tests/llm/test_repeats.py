import hashlib
import re
from collections import Counter
from itertools import compress

import pytest

from hextrail.llm import plans, repeats
from hextrail.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    many_small_tasks,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def brute_force(rows: list[Document], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\0+", keep_mask)],
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[Document], window: int, **options
) -> None:
    results = remove_repeats(create_df(spark, rows), window, **options).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in results
    ]
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, [(1, None), (2, "short")], []],
    ids=["odd", "no windows", "empty"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 200)


def test_repeats_require_full_window_within_one_document(spark):
    passage = "".join(map(str, range(100, 400)))
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[300:499]}{delimiter}" for delimiter in "<>"),
        passage[600:800],
        generate_text(1, 50) + passage[600:700],
        passage[700:800] + generate_text(2, 50),
        "b" * 200,
        "c" * 201,
        "xy" * 101,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


@pytest.mark.parametrize("window", [8, 25])
def test_short_windows_match_brute_force(spark, window):
    with many_small_tasks(spark):
        assert_matches_brute_force(
            spark,
            [
                (doc_id, generate_text(doc_id % 25, 60) + generate_text(doc_id, 20))
                for doc_id in range(40)
            ],
            window,
        )


def test_skewed_anchor_groups_are_split_to_group_limit(
    spark, monkeypatch, tiny_broadcasts
):
    original_in_small_groups = repeats._in_small_groups
    max_group_sizes = []

    def record_max_group_size(*args):
        segments_df = original_in_small_groups(*args)
        max_group_sizes.append(
            segments_df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return segments_df

    monkeypatch.setattr(repeats, "_in_small_groups", record_max_group_size)
    shared_passages = [generate_text(-1, 20), generate_text(-2, 60)]
    assert_matches_brute_force(
        spark,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 40)}{shared_passages[doc_id % 2]}{generate_text(doc_id + 500, 40)}",
            )
            for doc_id in range(3, 200)
        ],
        200,
        group_limit=4,
    )
    assert max_group_sizes[0] <= 4


def test_repeated_passages_plan_matches_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force(read_rows(small_tables), 200)
    ]
    assert_same_rows(plans.repeated_passages(spark, small_tables), expected)
