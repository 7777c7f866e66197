"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
import subprocess
import sys
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from hextrail.llm import pii, plans
from hextrail.llm.crf import OFFSETS, Chain, LinearChainCRF, viterbi
from hextrail.llm.pii import Tagger, find_personal_data, redact_personal_data
from hextrail.llm.pii_examples import generate_training_examples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_df, generate_text, read_rows
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
PATTERN_FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    "x.y",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "1111",
    "\n",
]
ENTITY_FRAGMENTS = [
    "\n",
    "\n\n",
    "Mr",
    "Dr.",
    "Askew",
    "dear",
    "born",
    "14 March 1985",
    "call",
    "555-0199",
    "12",
    "Road",
    ",",
]
# Natural-language sentences with expected entities annotated as {kind text}.
SENTENCES = [
    "Please contact Dr. {name Ilse Vornholt} or Mrs {name Paquette} at {phone (415) 555-0199} before noon.",
    "Parcels go to {address 12 Harbour Road, Elmsted, CA 90210}, not to the office.",
    "My name is {name Tobin Askew} and I was born on {birth_date 14 March 1985}.",
    "Her SSN is {id_number 078-05-1120}, and the server at {ip 10.14.0.77} logged it.",
    "Frau {name Jäckel} wohnt in {address Linden Allee 5, 10115 Berlin}.",
    "Bitte auf das Konto {account DE00370400440532013000} überweisen.",
    "Madame {name Émilie Ravaud} est née le {birth_date 03/11/1979} à midi.",
    "Write to {email t.askew@mail.example.org} with card number {card 4000 0566 5566 5556} ready.",
    "Release 2.4.1 came out on 14 March 2021 in New York.",
    "The Quick Brown Fox Jumps Over The Lazy Dog has 1200 pages and costs $19.99 today.",
    "Order 88213407 was shipped at 10:45, see https://shop.example.com/orders/2024 for more.",
]


def find_expected_matches(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def score_label_sequence(
    labels: tuple[int, ...], scores: np.ndarray, transitions: np.ndarray
) -> float:
    return (
        scores[range(len(labels)), labels].sum()
        + transitions[(0, *labels), (*labels, 0)].sum()
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return Tagger.fit(generate_training_examples(spark))


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 7),
    st.integers(1, 8),
    st.sampled_from([2, 50, 5000]),
)
def test_viterbi_finds_optimal_labels_regardless_of_segment_length(
    seed, n_words, segment_length, transition_scale
):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-50, 50, (n_words, 3))
    transitions = rng.integers(-transition_scale, transition_scale, (3, 3))
    best_score = max(
        score_label_sequence(labels, scores, transitions)
        for labels in product(range(3), repeat=n_words)
    )
    decoded = viterbi(scores, transitions, segment_length)
    assert score_label_sequence(tuple(decoded), scores, transitions) == best_score
    assert decoded.tolist() == viterbi(scores, transitions).tolist()


def test_crf_gradient_matches_finite_differences():
    fixed_mask = np.array([0, 0, 0, 1, 0, 1, 1], bool)
    labels = (1, 2, 0, 0, 2, 0, 0)
    chain = Chain(
        np.array([0, 1, 1, 2, 0, 2, 2]),
        fixed_mask,
        np.array([0, 0, 1, 1]),
        borders=np.array([0, 1, 3, 4]),
    )
    label_sequences = list(
        product(*([0] if is_fixed else range(3) for is_fixed in fixed_mask))
    )

    def build_crf(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[9:].reshape(2, len(OFFSETS), 3), params[:9].reshape(3, 3)
        )

    def loss(params: np.ndarray) -> float:
        weights, transitions = build_crf(params)
        scores = [
            score_label_sequence(sequence, chain.scores(weights), transitions)
            for sequence in label_sequences
        ]
        return np.logaddexp.reduce(scores) - scores[label_sequences.index(labels)]

    params = np.random.default_rng(0).normal(size=9 + 6 * len(OFFSETS))
    numerical_grad = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(len(params)) * 1e-6
    ]
    weights_grad, transitions_grad = build_crf(params).gradient(chain, np.array(labels))
    assert np.allclose(
        np.append(transitions_grad, weights_grad), numerical_grad, atol=1e-6
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(PATTERN_FRAGMENTS), max_size=30).map("".join))
def test_patterns_match_reference_regexes(tagger, text):
    ((_, spans),) = pii._scan(pa.array([text]), tagger)
    assert [span[:3] for span in spans if span[3]] == find_expected_matches(text)


def test_long_partial_matches_are_scanned_in_linear_time(tagger):
    text = (
        f"{'a' * 400_000} @ {'7' * 400_000}.1 {'0' * 5000}1.2.3.4 x@{'y.' * 100_000}z"
    )
    ((_, spans),) = pii._scan(pa.array([text]), tagger)
    assert {kind: end - start for kind, start, end, matched, _ in spans if matched} == {
        "email": 200_003,
        "ip": 5007,
    }


def test_tagger_has_high_precision_and_recall_on_held_out_data(spark, tagger):
    rows = generate_training_examples(spark, seed=1).collect()
    expected = {
        (row_idx, *span) for row_idx, row in enumerate(rows) for span in row.spans
    }
    predicted = {
        (row_idx, *span)
        for row_idx, spans in enumerate(tagger.tag([row.text for row in rows]))
        for span in spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize("marked", SENTENCES)
def test_tagging_matches_manual_annotations(tagger, marked):
    text = re.sub(r"\{\w+ (.*?)\}", r"\1", marked)
    (spans,) = tagger.tag([text])
    assert [(kind, text[start:end]) for kind, start, end in spans] == re.findall(
        r"\{(\w+) (.*?)\}", marked
    )


def test_tagging_is_independent_of_batching(tagger):
    texts = [
        "Ask Dr.",
        "Ilse Vornholt",
        "",
        "\U0001f600 Mr Askew",
        "born",
        "14 March 1985",
    ]
    assert (
        tagger.tag(texts)
        == [tagger.tag([text])[0] for text in texts]
        == [[], [], [], [("name", 5, 10)], [], []]
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(ENTITY_FRAGMENTS), max_size=40).map(" ".join),
    st.integers(1, 60),
)
def test_tagging_is_independent_of_chunk_size(tagger, text, chunk_size):
    assert tagger.tag(["", text, "Mr Askew"], chunk_size) == tagger.tag(
        ["", text, "Mr Askew"]
    )


def test_peak_memory_less_than_doubles_for_10x_input(tagger):
    def measure_peak_bytes(n_lines: int) -> int:
        text = "the parcel for Mr Askew has come\n" * n_lines
        tracemalloc.start()
        try:
            assert len(tagger.tag([text], piece_length=100_000)[0]) == n_lines
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(30_000) < 2 * measure_peak_bytes(3_000)


def test_pickled_tagger_works_without_package_installed(tagger):
    script = "import pickle, sys; print(*pickle.load(sys.stdin.buffer).tag(['Mr Askew'])[0][0])"
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=cloudpickle.dumps(tagger)
        )
        == b"name 3 8\n"
    )


def test_finds_no_pii_in_edge_cases_and_detects_name_at_end_of_long_line(spark, tagger):
    long_line = generate_text(8, 60_000).replace("\n", " ") + " Mr Askew"
    rows = [*EDGE_CASE_DOCUMENTS, (None, "a@b.cc"), (None, "a@b.cc"), (30, long_line)]
    actual = find_personal_data(create_df(spark, rows), tagger).collect()
    trailing_span = ("name", len(long_line) - 5, len(long_line))
    expected = [
        *((doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS),
        *[(None, [("email", 0, 6)])] * 2,
        (30, [trailing_span]),
    ]
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in actual], expected
    )
    assert find_personal_data(create_df(spark, []), tagger).collect() == []


def test_redaction_only_modifies_pii_spans(spark, tagger):
    redactions = {
        "Mr Askew, 10.0.0.1@mail.example.org, +44 20 7946 0958.": "Mr [NAME], [EMAIL], [PHONE]."
    }
    input_rows, expected_rows = (
        [*EDGE_CASE_DOCUMENTS[:14], *((20, text) for text in texts)]
        for texts in (redactions, redactions.values())
    )
    assert_same_rows(
        redact_personal_data(create_df(spark, input_rows), tagger),
        create_df(spark, expected_rows),
    )
    assert redact_personal_data(create_df(spark, []), tagger).collect() == []


def test_tagger_learns_custom_entity_types(spark):
    rows = [
        (
            f"{generate_text(i, 1)[:2]} room B-{i} {generate_text(i, 4)}",
            [("room", 8, 13)],
        )
        for i in range(100, 140)
    ]
    edge_case_rows = [
        (None, None),
        ("", [("room", 0, 9)]),
        ("nothing here", [None, (None, 0, 3), ("room", None, 3)]),
    ]
    custom_tagger = Tagger.fit(
        create_df(spark, (rows + edge_case_rows) * 2, LABELLED_SCHEMA)
    )
    assert custom_tagger.tag(["see you in C-204 at nine"]) == [[("room", 11, 16)]]
    for unlabelled in ([], edge_case_rows[::2]):
        assert Tagger.fit(create_df(spark, unlabelled, LABELLED_SCHEMA)).tag(
            ["Mr Askew"]
        ) == [[]]


def test_report_matches_brute_force_with_few_false_positives(spark, city_tables):
    texts = dict(read_rows(city_tables))
    n_flagged_by_tagger_only = 0
    rows = plans.personal_data_spans(spark, city_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.n_tagged for row in rows
    )
    for row in rows:
        matches = find_expected_matches(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in pii.PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        n_flagged_by_tagger_only += bool(row.spans) and not matches
    assert n_flagged_by_tagger_only <= 0.005 * len(rows)
