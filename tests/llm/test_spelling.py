"""Tests for grouping spelling variants. The misspelt words are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pytest
from pyspark.sql import functions as F

from hextrail.llm import plans, spelling
from hextrail.llm.spelling import find_words, group_variants
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_df,
    to_lower_bytes,
    many_small_tasks,
    read_rows,
)
from tests.support import assert_same_rows


def extract_words(rows: Iterable[Document]) -> list[tuple]:
    return [
        (doc_id, word)
        for doc_id, text in rows
        for word in re.findall("[a-zÀ-ÿ]+", to_lower_bytes(text).decode())
    ]


def brute_force(
    words: Iterable[str], min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> list[tuple]:
    """Group spelling variants by enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + skip :])
            for pos in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbours[word] = {
            edit
            for prefix, suffix in splits
            for letter in letters
            if (edit := prefix + letter + suffix) in counts
        }
        best = min(
            neighbours[word] - {word},
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= ratio * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            variant,
            correction,
            find_root(variant),
            counts[variant],
            len(neighbours[variant]) - 1,
            counts.get(correction),
        )
        for variant, correction in corrections.items()
    ]


def create_words_df(spark, words: Iterable[str | None]):
    return create_df(
        spark,
        [(word, 1, "clash") for word in words],
        "word string, n int, block string",
    )


def test_chains_ties_and_edge_cases_match_brute_force(spark):
    chain = {"abcdef"[:step] + "x" * (6 - step): 2**step for step in range(7)}
    ties = {"tiger": 1, "tigeré": 2, "tigerz": 2, "tiger\U0001f600": 2, "tiger\0": 2}
    same_letters = {
        "listen": 1,
        "silent": 9,
        "litsen": 9,
        "aab": 1,
        "aaab": 3,
        "abaa": 9,
        "a": 1,
        "b": 2,
        "ab": 7,
    }
    words = [
        *Counter(
            chain | ties | same_letters | {"q" * 3000: 1, "q" * 3001: 2, "": 9}
        ).elements()
    ]
    expected = brute_force(words, 1, 1, 2)
    assert ("xxxxxx", "axxxxx", "abcdef", 1, 1, 2) in expected and (
        "tiger",
        "tiger\0",
        "tiger\0",
        1,
        4,
        2,
    ) in expected
    assert_same_rows(
        group_variants(create_words_df(spark, [*words, None]), 1, 1, 2), expected
    )


@pytest.mark.parametrize(
    "block_words", [2048, 12], ids=["whole lengths", "cut down to single positions"]
)
def test_dense_vocabulary_matches_brute_force_across_block_sizes(spark, block_words):
    rng = random.Random(1)
    suffixes = (
        "".join(rng.choices("abé", [6, 2, 1], k=rng.randint(2, 6))) for _ in range(6000)
    )
    words = ["the" * (index % 3 == 0) + suffix for index, suffix in enumerate(suffixes)]
    with many_small_tasks(spark):
        assert_same_rows(
            group_variants(create_words_df(spark, words), 3, 2, 2, block_words),
            brute_force(words, 3, 2, 2),
        )


def test_common_prefix_does_not_create_oversized_blocks(spark, tiny_broadcasts):
    counts_df = spark.range(10_000, 30_000).select(
        F.concat(F.lit("under"), "id").alias("word"), F.lit(5).alias("n")
    )
    block_sizes_df = (
        spelling._in_blocks(counts_df, 10, block_words=500).groupBy("block").count()
    )
    max_block_size, total_rows = block_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_block_size <= 500 and total_rows <= 4 * 20_000


def test_find_words_handles_edge_cases(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (30, "ÉCOLES×Straße,abcde 123456 naïvetéĀsuffix")]
    assert_same_rows(
        find_words(create_df(spark, rows)),
        [row for row in extract_words(rows) if len(row[1]) >= 6],
    )


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    assert group_variants(find_words(create_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_variants(create_words_df(spark, []), ratio=1)


def test_corpus_variants_match_brute_force(spark, city_tables):
    expected = brute_force(word for _, word in extract_words(read_rows(city_tables)))
    assert any(row[1] for row in expected)
    assert_same_rows(
        group_variants(find_words(plans.read_table(spark, city_tables))), expected
    )
