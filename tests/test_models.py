"""Test count-based models that cannot be expressed in SQL, using brute-force references or holdout accuracy."""

import json
import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hextrail.functions.draws import is_held_out
from hextrail.models import stepwise
from hextrail.models.base import fill_requests, predict
from hextrail.models.context import ContextModel
from hextrail.models.continuation import backtest_endings
from hextrail.models.restoration import backtest_thinning
from hextrail.models.store import load_model
from hextrail.operators.masking import encode_requests, mask_id_at, random_position
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans import imputation, inputs, models
from hextrail.plans.inputs_sql import DISTINCT_TRIPS, parse_polylines_sql
from hextrail.sources.files import VersionedOutput
from tests import brute_force
from tests.support import assert_same_rows, fetch_sql_rows

METRES_PER_DEGREE = np.array([111320 * 0.753, 111320])


def test_fills_most_confident_masks_first(spark, tables):
    assert_same_rows(
        imputation.fill_masks_stepwise(spark, tables),
        brute_force.compute_stepwise_fills(tables),
    )


def test_join_fallback_preserves_mask_fill_order(
    spark, awkward_tables, tiny_broadcasts
):
    assert_same_rows(
        imputation.fill_masks_stepwise(spark, awkward_tables),
        brute_force.compute_stepwise_fills(awkward_tables),
    )


def test_long_masked_span_takes_one_cogroup_per_tile_not_per_mask(spark, monkeypatch):
    original_cogroup = stepwise.cogroup_in_lots
    cogroup_calls = []
    monkeypatch.setattr(
        stepwise,
        "cogroup_in_lots",
        lambda *args: cogroup_calls.append(1) or original_cogroup(*args),
    )
    trajectory = [f"9_{q}_0" for q in range(502)]
    vocabulary = Vocabulary.build(
        spark.createDataFrame([(cell,) for cell in trajectory], ["cell"])
    )
    model = ContextModel.fit(
        vocabulary.encode_texts(
            spark.createDataFrame([(" ".join(trajectory),)], ["trajectory_sequence"])
        )
    )
    request_df = spark.createDataFrame(
        [(1, " ".join(trajectory[:2] + ["[MASK]"] * 500))],
        ["request_id", "masked_sequence"],
    )
    fills_df = stepwise.fill_stepwise(
        model, vocabulary, encode_requests(request_df, vocabulary), tile_bits=8
    )
    assert [
        row.cell
        for row in vocabulary.decode(fills_df, "token_id", "cell")
        .orderBy("round_no")
        .collect()
    ] == trajectory[2:]
    assert 1 < len(cogroup_calls) <= 3, "the road crosses three tiles"


def test_candidate_lookup_avoids_per_row_python_objects():
    n_candidates, ids = 200_000, np.arange(200_000)
    keys = [f"0:{far_left} 6 7 8".encode() for far_left in range(n_candidates)]
    candidates = pa.table(
        {"key": keys, "n": ids + 1, "token_id": ids + 5, "guess_tile": ids * 0}
    )
    mask = {"mask_pos": 2, "left_id": 6, "right_id": 7, "far_right_id": 8}
    requests = [
        {"request_id": far_left, "masks": [mask | {"far_left_id": far_left}]}
        for far_left in (70, n_candidates, 10**12)
    ]
    clusters = pa.Table.from_pylist(
        [request | {"cluster": 0, "tiles": [0]} for request in requests]
    )
    tracemalloc.start()
    try:
        filled = stepwise._fill_clusters(clusters, candidates)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert filled["fills"].to_pylist() == [
        [{"backoff_level": 0, "rarity": -71, "mask_pos": 2, "token_id": 75}],
        [],
        [],
    ]
    assert peak_bytes < 40 * n_candidates


def test_history_span_filling_outperforms_endpoint_copy_baseline(spark, large_tables):
    rows = models.evaluate_span_filling(spark, large_tables).collect()
    known_cells = brute_force.read_known_cells(large_tables)
    accuracy_gains = {2: [], 4: [], 8: [], 16: []}
    held_out = {
        seq_id: tokens
        for seq_id, tokens in brute_force.sequences(large_tables).items()
        if seq_id % 20 == 0
    }
    expected_spans = [
        (seq_id, span_len, (len(tokens) - span_len) // 2)
        for seq_id, tokens in held_out.items()
        for span_len in accuracy_gains
        if span_len <= len(tokens) - 2
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_spans)
    for seq_id, span_len, start, predicted_span, n_correct, n_copy_correct in rows:
        from_cell, *labels, to_cell = held_out[seq_id][start - 1 : start + span_len + 1]
        assert known_cells.issuperset(predicted_span.split(" "))
        for count, cells in (
            (n_correct, predicted_span.split(" ")),
            (
                n_copy_correct,
                [from_cell] * (span_len // 2) + [to_cell] * (span_len // 2),
            ),
        ):
            assert count == sum(
                cell == label and cell in known_cells
                for cell, label in zip(cells, labels, strict=True)
            )
        accuracy_gains[span_len].append((n_correct - n_copy_correct) / span_len)
    assert all(
        len(values) >= 500 and np.mean(values) >= 0.18
        for values in accuracy_gains.values()
    )


def test_model_fitted_on_empty_data_leaves_masks_unfilled(spark, awkward_tables):
    examples_df, vocabulary = inputs.read_encoded_corpus(spark, awkward_tables)
    requests_df = inputs.read_mask_requests(spark, awkward_tables)
    filled_df = fill_requests(
        ContextModel.fit(examples_df.limit(0)), vocabulary, requests_df
    )
    assert_same_rows(
        filled_df.select("request_id", "filled_sequence"),
        requests_df.select("request_id", "masked_sequence"),
    )


def test_saved_tuned_model_matches_reported_hyperparameters_and_score(
    spark, awkward_tables, tmp_path
):
    best_trial = (
        models.tune_context_model(spark, awkward_tables, str(tmp_path))
        .filter("is_best")
        .first()
    )
    model, _ = load_model(spark, f"{tmp_path}/model", "context")
    assert (
        (model.first_level, model.min_total)
        == (best_trial.first_level, best_trial.min_total)
        != (0, 1)
    )

    examples_df, _ = inputs.read_encoded_corpus(spark, awkward_tables)
    all_positions_df = examples_df.withColumn(
        "mask_positions", F.sequence(F.lit(0), F.size("ids") - 1)
    )
    rows = predict(model, all_positions_df.filter(is_held_out("seq_id"))).collect()
    ids = brute_force.encode_sequences(awkward_tables)
    assert best_trial.n_correct == sum(
        row.pred_id == ids[row.seq_id][row.mask_pos] for row in rows
    )


def test_model_kinds_are_compared_on_the_same_masks(spark, city_tables):
    report = {
        row.kind: row[1:]
        for row in models.compare_model_kinds(spark, city_tables).collect()
    }
    examples_df, _ = inputs.read_encoded_corpus(spark, city_tables)
    masked_rows = mask_id_at(
        examples_df.filter(is_held_out("seq_id")), random_position(F.size("ids"))
    ).collect()
    train_sequences = [
        ids
        for seq_id, ids in brute_force.encode_sequences(city_tables).items()
        if seq_id % 20
    ]
    context_predictor = brute_force.fit_context_predictor(train_sequences)
    encoder_predictor = brute_force.load_encoder_predictor(city_tables)
    labels = [row.label_id for row in masked_rows]

    def get_context_window(ids: list[int], pos: int) -> tuple[list[int], int]:
        start = max(0, min(pos - 250, len(ids) - 500))
        return ids[start : start + 500], pos - start

    for kind, predictions in {
        "context": [
            context_predictor(row.ids, *row.mask_positions)[-1] for row in masked_rows
        ],
        "encoder": [
            encoder_predictor(*get_context_window(row.ids, *row.mask_positions))[0][0]
            for row in masked_rows
        ],
    }.items():
        assert report[kind] == pytest.approx(
            (len(labels), *brute_force.metrics(labels, predictions))
        )
    assert report["neural"][0] == len(labels) and report["neural"][1] > 0.4


def test_neighbouring_cells_have_similar_embeddings(spark, city_tables, tmp_path):
    rows = models.learn_cell_embeddings(spark, city_tables, str(tmp_path)).collect()
    known_cells = brute_force.read_known_cells(city_tables)
    sequences = brute_force.sequences(city_tables).values()
    counts = Counter(
        token for tokens in sequences for token in tokens if token in known_cells
    )
    assert {row.cell: row.n_tokens for row in rows} == counts
    assert spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/embeddings").current()
    ).count() == len(counts)

    vectors = np.array([row.embedding for row in rows])
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    nearest_neighbours = (vectors @ vectors.T - 2 * np.eye(len(rows))).argmax(axis=1)
    pairs = [
        (row.cell, rows[index].cell)
        for row, index in zip(rows, nearest_neighbours, strict=True)
        if row.n_tokens >= 100
    ]
    assert len(pairs) >= 100
    assert np.mean([brute_force.steps(*pair) <= 3 for pair in pairs]) >= 0.9


def test_predicts_cell_for_every_masked_trip_end_position(spark, awkward_tables):
    rows = models.complete_trip_ends(spark, awkward_tables).collect()
    held_out = {
        seq_id: ids
        for seq_id, ids in brute_force.encode_sequences(awkward_tables).items()
        if seq_id % 20 == 0 and len(ids) > 4
    }
    expected = [
        (seq_id, step, label)
        for seq_id, ids in held_out.items()
        for step, label in enumerate(ids[-4:], 1)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected) != []
    assert all(row.pred_id >= 5 for row in rows)


def test_trip_end_prediction_outperforms_last_cell_baseline_without_leakage(
    spark, city_tables
):
    examples_df, _ = inputs.read_encoded_corpus(spark, city_tables)
    rows = backtest_endings(examples_df).collect()
    ids = brute_force.encode_sequences(city_tables)
    baseline_accuracy = np.mean([ids[row.seq_id][-5] == row.label_id for row in rows])
    assert (
        np.mean([row.pred_id == row.label_id for row in rows])
        >= baseline_accuracy + 0.05
    )

    def corrupt_held_out_token(token_id, pos):
        return F.when(
            is_held_out("seq_id") & (pos >= F.col("n_tokens") - 4), 9
        ).otherwise(token_id)

    corrupted_backtest_df = backtest_endings(
        examples_df.withColumn("ids", F.transform("ids", corrupt_held_out_token))
    )
    assert_same_rows(
        corrupted_backtest_df.drop("label_id"),
        [(row.seq_id, row.steps_ahead, row.pred_id) for row in rows],
    )


def test_restored_points_report_correct_distance_errors(spark, tables):
    sql = f"SELECT trip_id, polyline FROM {parse_polylines_sql(DISTINCT_TRIPS)} WHERE status = 'valid' AND trip_id % 20 = 0"
    points_by_trip = {
        trip_id: np.array([point[:2] for point in json.loads(polyline)])
        * METRES_PER_DEGREE
        for trip_id, polyline in fetch_sql_rows(tables, sql)
    }
    rows = models.restore_thinned_trips(spark, tables).collect()
    masked_positions = [
        (trip_id, pos)
        for trip_id, points in points_by_trip.items()
        for pos in range(len(points) - 1)
        if pos % 8
    ]
    assert sorted(row[:2] for row in rows) == sorted(masked_positions) != []
    for row in rows:
        points = points_by_trip[row.trip_id]
        start_pos = row.pos - row.pos % 8
        end_pos = min(start_pos + 8, len(points) - 1)
        interpolated = points[start_pos] + (points[end_pos] - points[start_pos]) * (
            row.pos - start_pos
        ) / (end_pos - start_pos)
        assert row.line_error_m == pytest.approx(
            math.dist(interpolated, points[row.pos]), abs=1e-6
        )
        assert row.error_m == pytest.approx(
            math.dist([row.lon, row.lat] * METRES_PER_DEGREE, points[row.pos]), abs=1e-6
        )


def test_restoration_outperforms_linear_interpolation_without_leakage(
    spark, city_tables
):
    trips_df = inputs.read_distinct_valid_trips(spark, city_tables)
    rows = backtest_thinning(trips_df).collect()
    assert len(rows) >= 2000
    assert np.median([row.error_m for row in rows]) <= 0.9 * np.median(
        [row.line_error_m for row in rows]
    )

    def corrupt_held_out_point(point, pos):
        is_masked = (
            is_held_out("trip_id") & (pos % 8 != 0) & (pos < F.size("points") - 1)
        )
        return F.when(is_masked, F.get("points", 0)).otherwise(point)

    corrupted_backtest_df = backtest_thinning(
        trips_df.withColumn("points", F.transform("points", corrupt_held_out_point))
    )
    assert_same_rows(
        corrupted_backtest_df.select("trip_id", "pos", "lon", "lat"),
        [row[:4] for row in rows],
    )
