"""Tests for toxicity grading. The insults are synthetic nonsense words."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hextrail.llm import plans, toxicity
from hextrail.llm.ordinal import fit_cumulative_link, tail_probabilities
from hextrail.llm.toxicity import SeverityModel
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_df, generate_text, read_rows
from tests.support import assert_same_rows

GRADES_SCHEMA = "doc_id bigint, grade int"
INSULTS = {0: [""], 1: ["blorp", "wuzz"], 2: ["gromk", "klib"], 5: ["zaxxo", "vymp"]}


def generate_graded_texts(doc_ids: range) -> list[tuple[int, str, int]]:
    rng = random.Random(doc_ids.start)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=len(doc_ids))
    return [
        (doc_id, f"{generate_text(doc_id, 30)} {rng.choice(INSULTS[grade])}", grade)
        for doc_id, grade in zip(doc_ids, grades, strict=True)
    ]


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    rows = generate_graded_texts(range(100, 700))
    labels = [(doc_id, grade) for doc_id, _, grade in rows] + [
        (None, 1),
        (4, None),
        (1, 0),
        (5, 0),
        (5, 0),
        (7, 0),
        (10**9, 2),
    ]
    return SeverityModel.fit(
        create_df(spark, EDGE_CASE_DOCUMENTS + [row[:2] for row in rows]),
        create_df(spark, labels, GRADES_SCHEMA),
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.5])
    thresholds = np.array([0.5, 1.5, 3.5])
    features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(features), grades, n_features=3, penalty=0
    )
    assert np.allclose(np.concatenate(fitted_params), [*weights, *thresholds], atol=0.1)


def test_predicts_grades_of_held_out_texts(spark, model):
    rows = generate_graded_texts(range(1000, 1200))
    predictions = sorted(
        model.predict(create_df(spark, [row[:2] for row in rows])).collect()
    )
    assert model.grades == tuple(INSULTS) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert [(row.grade, row.toxic) for row in predictions] == [
        (grade, grade > 0) for *_, grade in rows
    ]
    assert np.allclose(
        [row.expected_severity for row in predictions],
        [grade for *_, grade in rows],
        atol=0.5,
    )


def test_edge_cases_are_non_toxic_and_insults_are_detected_at_any_position(
    spark, model
):
    toxic_rows = [
        (None, "«ZAXXO»"),
        (20, generate_text(7, 50_000) + "—gromks"),
        (20, "wuzz"),
        (20, "wuzz"),
    ]
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
    expected = [(doc_id, False) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (doc_id, True) for doc_id, _ in toxic_rows
    ]
    assert_same_rows(model.predict(documents_df).select("doc_id", "toxic"), expected)
    assert_same_rows(
        model.drop_toxic(documents_df), create_df(spark, EDGE_CASE_DOCUMENTS)
    )
    assert model.predict(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("flags", "toxic"),
    [
        ([], False),
        ([(4, 0)], False),
        ([(4, 1)], True),
        ([(1, 0), (3, 0), (4, 1)], None),
    ],
)
def test_fits_with_few_or_no_labels(spark, flags, toxic):
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS[:5])
    fitted_model = SeverityModel.fit_from_flags(
        documents_df, create_df(spark, flags, "doc_id bigint, toxic int")
    )
    assert {
        row.toxic
        for row in fitted_model.predict(documents_df.filter("doc_id <> 4")).collect()
    } == {bool(toxic)}


def fit_and_predict_toxicity(
    spark, clean_texts: list[str], toxic_texts: list[str], test_texts: list[str]
) -> list[bool]:
    train_rows = list(enumerate(clean_texts + toxic_texts))
    flags_df = create_df(
        spark,
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id, _ in train_rows],
        "doc_id bigint, toxic int",
    )
    fitted_model = SeverityModel.fit_from_flags(create_df(spark, train_rows), flags_df)
    return [
        row.toxic
        for row in sorted(
            fitted_model.predict(create_df(spark, enumerate(test_texts))).collect()
        )
    ]


def test_detects_single_insult_after_training_on_co_occurring_insults(spark):
    rng = random.Random(0)
    insults = ["blorp", "wuzz", "gromk", "klib", "zaxxo", "vymp"]
    clean_texts = [generate_text(seed, 30) for seed in range(300)]
    toxic_texts = [
        " ".join([generate_text(seed, 30), "zaxxo", *rng.sample(insults, 3)])
        for seed in range(300, 340)
    ]
    test_texts = [
        f"{generate_text(seed, 30)} {word}"
        for seed, word in enumerate([*insults, "", ""], 400)
    ]
    assert (
        fit_and_predict_toxicity(spark, clean_texts, toxic_texts, test_texts)
        == [True] * len(insults) + [False] * 2
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    clean_texts = [generate_text(seed, 30) for seed in range(300)]
    toxic_texts = [f"{generate_text(seed, 30)} zaxxo" for seed in range(300, 330)]
    near_duplicates = [
        f"{generate_text(999, 200)} quokka zaxxo {index}" for index in range(160)
    ]
    test_texts = [
        f"{generate_text(400, 30)} quokka",
        generate_text(999, 200),
        f"{generate_text(401, 30)} zaxxo",
    ]
    assert fit_and_predict_toxicity(
        spark, clean_texts, toxic_texts + near_duplicates, test_texts
    ) == [False, False, True]


def extract_reference_terms(text: str | None) -> set[str]:
    words = set(re.findall(r"[^\W_]+", (text or "").lower()))
    return words | {
        f"{word[:length]}*"
        for word in words
        for length in range(4, min(len(word), 8) + 1)
    }


def compute_reference_score(model: SeverityModel, text: str | None) -> float:
    return sum(model.weights.get(term, 0) for term in extract_reference_terms(text))


def test_fit_is_optimal_regardless_of_term_count_and_length(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_PER_PASS", 20)
    insults = [f"{'z' * 70}{index}" for index in range(45)]
    texts = [
        f"{generate_text(doc_id, 8)} {insults[doc_id % 45] if doc_id < 180 else 'z' * 70}"
        for doc_id in range(600)
    ]
    grades = np.array([int(doc_id < 180) for doc_id in range(600)])
    fitted_model = SeverityModel.fit(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(grades.tolist()), GRADES_SCHEMA),
    )
    assert fitted_model.weights.keys() >= set(insults)

    lower_tail, upper_tail = tail_probabilities(
        np.array([compute_reference_score(fitted_model, text) for text in texts]),
        fitted_model.thresholds,
        grades,
    )
    gradients = Counter()
    for text, residual in zip(texts, lower_tail - upper_tail, strict=True):
        gradients.update(dict.fromkeys(extract_reference_terms(text), residual))
    assert max(gradients.values()) <= toxicity._L1_PENALTY + toxicity._TOLERANCE


def test_toxicity_grades_plan_matches_reference_scorer(spark, city_tables):
    model = plans.fit_severity_model(spark, city_tables)
    expected = []
    for doc_id, text in read_rows(city_tables):
        exceedance_probs = 1 / (
            1
            + np.exp(np.array(model.thresholds) - compute_reference_score(model, text))
        )
        mean_severity = -np.diff([1, *exceedance_probs, 0]) @ model.grades
        expected.append(
            (
                doc_id,
                float(mean_severity),
                model.grades[sum(exceedance_probs > 0.5)],
                float(exceedance_probs[0]),
                bool(exceedance_probs[0] > 0.5),
            )
        )
    assert_same_rows(plans.toxicity_grades(spark, city_tables), expected)


def test_fit_from_flags_learns_multiple_grades_and_detects_held_out_toxicity(
    spark, large_tables
):
    documents_df = plans.read_table(spark, large_tables)
    labels_df = plans.read_table(spark, large_tables, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    fitted_model = SeverityModel.fit_from_flags(
        documents_df, labels_df.filter(~is_held_out)
    )
    flagged_ids = {
        row.doc_id
        for row in fitted_model.predict(documents_df.filter(is_held_out)).collect()
        if row.toxic
    }
    ground_truth = [
        (doc_id, toxic)
        for doc_id, toxic in read_rows(large_tables, "labels", ("doc_id", "toxic"))
        if doc_id % 4 == 0
    ]
    assert fitted_model.grades == (0, 1, 2, 3)
    # Recall is limited: some documents labelled toxic are junk with no abusive word, and one language has few examples.
    assert (
        np.mean([doc_id in flagged_ids for doc_id, toxic in ground_truth if toxic])
        >= 0.85
    )
    assert (
        np.mean([doc_id in flagged_ids for doc_id, toxic in ground_truth if not toxic])
        <= 0.01
    )
