import json
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hextrail.llm import plans, tokenizing
from hextrail.llm.elias_fano import EliasFano
from hextrail.llm.token_files import read_token_files, write_token_files
from hextrail.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    many_small_tasks,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aSé1<Σİ雨́  \x85\x1c\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name).to_str())


def encode_with_reference(name: str, text: str | None, end_id: int) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()


def encode_to_bytes(text_encoder: Encoder, texts: list[str]) -> list[bytes]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.binary()), 1)
    return [ids[start:end].astype("<u4").tobytes() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=8,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    assert encoder(name)._by_word
    assert encode_to_bytes(encoder(name), texts) == [
        encode_with_reference(name, text, 1) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 0)
    assert (
        encode_to_bytes(encoder(BYTE_BPE), [generate_text(9, 500)] * 2)
        == [encode_with_reference(BYTE_BPE, generate_text(9, 500), 1)] * 2
    )


def test_falls_back_to_whole_text_encoding_when_splitting_is_unsafe():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = generate_text(1, 200)
    config_json = json.dumps(config)
    assert encode_to_bytes(Encoder(config_json), [text]) == [
        np.array(
            [*Tokenizer.from_str(config_json).encode(text).ids, 1], "<u4"
        ).tobytes()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_supports_random_access(gaps, n_repeats):
    offsets = np.cumsum(np.repeat(gaps, n_repeats))
    indexes = np.random.default_rng(0).permutation(len(offsets))
    assert EliasFano.encode(offsets).at(indexes).tolist() == offsets[indexes].tolist()


def test_elias_fano_overhead_per_offset_is_bounded():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 10_000))
    assert (
        8 * sum(map(len, EliasFano.encode(offsets)[1:])) / len(offsets)
        < np.log2(1024) + 2.5
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_cases_round_trip_as_contiguous_token_array(spark, tmp_path, rows):
    with many_small_tasks(spark):
        write_token_files(
            create_df(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(WORD_BPE),
            end_id=70_000,
        )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in actual],
        [
            (doc_id, encode_with_reference(WORD_BPE, text, 70_000))
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) // 4 for row in actual)
    )
    rows_in_range = (
        read_token_files(spark, str(tmp_path), between=(2, 7))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in actual if row.doc_id in range(2, 8)]


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same again' AS text"
    )
    with many_small_tasks(spark):
        write_token_files(
            duplicates_df, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
        )
    n_tokens = len(encode_with_reference(WORD_BPE, "the same again", 1)) // 4
    starts = sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    )
    assert starts == list(range(0, 4000 * n_tokens, n_tokens))
    assert len({*json.loads((tmp_path / "index.json").read_text())["part_starts"]}) >= 4


def test_reading_incomplete_token_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="finished token files"):
        read_token_files(spark, str(tmp_path))


def test_token_offsets_plan_matches_reference_encoding(spark, city_tables):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(city_tables)):
        ids = encode_with_reference(WORD_BPE, text, 1)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(plans.token_offsets(spark, city_tables), expected)
