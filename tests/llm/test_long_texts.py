"""Tests for chunked processing of long texts, which must bound memory usage without changing results."""

import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hextrail.llm import buffers, decontamination, simhash, toxicity
from tests.llm.test_decontamination import brute_force
from tests.support import assert_same_rows, get_physical_plan

TEXT_FRAGMENTS = [
    "a",
    "B",
    "stem",
    "Stems",
    "é",
    "Σ",
    "雨",
    "—",
    "\x1c",
    ".",
    " ",
    " ",
    " ",
    "\n",
    "\x0b",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
LIMITS = st.integers(1, 12)


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6), LIMITS)
def test_chunking_is_lossless_and_splits_at_first_delimiter_after_limit(texts, limit):
    chunks, row_indices = buffers.split_long_texts(
        pa.array(["sliced off", *texts])[1:], limit, re.compile(b" ")
    )
    reassembled = [b""] * len(texts)
    for chunk, row_idx in zip(chunks.to_pylist(), row_indices, strict=True):
        assert b" " not in chunk[limit:] and (
            chunk.startswith(b" ") or not reassembled[row_idx]
        )
        reassembled[row_idx] += chunk
    assert reassembled == [text.encode() for text in texts]


@pytest.mark.parametrize("n_words", [1, 3, 5])
def test_shingles_span_chunk_boundaries(spark, monkeypatch, n_words):
    monkeypatch.setattr(simhash, "_PIECE_LENGTH", 7)
    rng = random.Random(n_words)
    rows = []
    expected = []
    for doc_id in range(300):
        rows.append(
            (
                doc_id,
                " " * rng.choice([0, 9])
                + "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 60)),
            )
        )
        words = rows[-1][1].encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        hashes = [
            xxhash.xxh64_digest(b" ".join(words[start : start + n_words]), 42)
            for start in starts
        ]
        expected += [
            (doc_id, digest and int.from_bytes(digest, signed=True), not i)
            for i, digest in enumerate(hashes or [None])
        ]
    hashes_df = simhash.shingle_hashes(
        spark.createDataFrame(rows, "doc_id bigint, text string"), n_words
    )
    assert_same_rows(hashes_df, expected)
    assert "Python" not in get_physical_plan(
        hashes_df
    ) and "Arrow" not in get_physical_plan(hashes_df)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), LIMITS)
def test_terms_are_counted_once_per_document_regardless_of_chunk_size(texts, limit):
    ids = np.arange(len(texts))
    batch = pa.record_batch({"text": texts, "doc_id": ids})

    def get_matches_and_postings() -> tuple[list, list]:
        matches = toxicity._find_terms(
            batch["text"], ["a", "ab", "stem*", "stems", "σ", "雨"]
        )
        inverted_index = pa.Table.from_batches(
            toxicity._build_inverted_index([batch], ids, ids % 2 == 1)
        ).to_pylist()
        return list(zip(*matches, strict=True)), sorted(
            (entry["term"], row) for entry in inverted_index for row in entry["rows"]
        )

    expected = get_matches_and_postings()
    with patch.object(toxicity, "_SLICE_BYTES", limit):
        assert get_matches_and_postings() == expected


@settings(deadline=None)
@given(
    st.text("ab ,", max_size=80),
    st.lists(st.text("ab ", max_size=20), max_size=4),
    st.integers(1, 4),
    LIMITS,
)
def test_overlaps_are_detected_across_shard_boundaries(text, items, window, limit):
    items = [
        (str(item_idx), item) for item_idx, item in enumerate([*items, text[10:50]])
    ]
    table = pa.table(
        {
            "item_id": [item_id for item_id, _ in items],
            "bytes": [item.encode() for _, item in items],
        }
    )
    with patch.object(decontamination, "_SHARD_BYTES", limit):
        (actual,) = (
            decontamination._TestSuffixes(table, window)
            .search(pa.array([text.encode()]))
            .to_pylist()
        )
    ((_, n_words, spans, longest, item_ids),) = brute_force([(0, text)], items, window)
    assert (
        actual["n_words"],
        actual["longest_match"],
        sorted(set(actual["item_ids"])),
    ) == (n_words, longest, item_ids)
    matched_positions = {
        pos for span in actual["spans"] for pos in range(span["start"], span["end"])
    }
    assert matched_positions == {pos for span in spans for pos in range(*span)}
