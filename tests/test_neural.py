import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.broadcasts import BROADCAST_BYTES_SETTING
from hextrail.functions.draws import is_held_out
from hextrail.models.base import predict
from hextrail.models.neural import gradients, training
from hextrail.models.neural.attention import AttentionNetwork
from hextrail.models.neural.batches import Batch
from hextrail.models.neural.encoder import SavedEncoder
from hextrail.models.neural.model import NetworkModel
from hextrail.models.neural.network import WindowNetwork, initialize_weights
from hextrail.models.neural.training import TrainingConfig, train
from hextrail.models.neural.weights import SHARED_GROUP, Weights
from hextrail.models.store import fit_model, load_model
from hextrail.operators.masking import IGNORED_LABEL, apply_mlm_masking, encode_requests
from hextrail.operators.vocabulary import Vocabulary
from hextrail.plans import imputation, inputs, models, stages
from hextrail.session import temporary_settings
from hextrail.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows, write_table

BATCH = Batch(
    ids=np.array([5, 4, 6, 7, 4, 8, 8, 4, 5]),
    offsets=np.array([0, 4, 5, 9]),
    targets=np.array([1, 4, 5, 8]),
)
TINY_NETWORK = WindowNetwork(9, width=4, hidden_width=6)


def _make_random_weights(network: WindowNetwork | AttentionNetwork) -> Weights:
    row_nos = np.arange(9 - network.n_rows, 9)
    group_nos = np.concatenate(
        [np.full(network.n_rows - 4, SHARED_GROUP), [0, 1, 0, 0]]
    )
    return Weights(
        row_nos, group_nos, np.random.default_rng(1).normal(0, 0.3, (network.n_rows, 5))
    )


def _states(batch: Batch) -> np.ndarray:
    weights = _make_random_weights(TINY_NETWORK)
    return TINY_NETWORK.states(
        TINY_NETWORK.parts(weights.values).layers,
        TINY_NETWORK.embeddings(weights),
        batch,
    )


def _collect_weights(weights_df: DataFrame) -> Weights:
    return Weights.of(
        weights_df.withColumn("values", F.col("values").cast("array<double>")).toArrow()
    )


def _compute_all_probabilities(
    network: WindowNetwork, weights: Weights, ids: list[int], positions: list[int]
) -> np.ndarray:
    """Return each token's probability at each position, using the full hierarchical softmax over groups and cells."""
    (layers, groups, tokens), token_groups = (
        network.parts(weights.values),
        weights.group_nos[-network.vocab_size :],
    )
    batch = Batch(np.array(ids), np.array([0, len(ids)]), np.array(positions))
    states = network.states(layers, network.embeddings(weights), batch)
    group_scores, token_scores = (
        np.exp(states @ rows[:, :-1].T + rows[:, -1]) for rows in (groups, tokens)
    )
    group_totals = np.array(
        [np.bincount(token_groups[5:], scores[5:]) for scores in token_scores]
    )
    return (
        (group_scores / group_scores.sum(axis=1, keepdims=True) / group_totals)[
            :, token_groups
        ]
        * token_scores
        * (token_groups >= 0)
    )


def _compute_expected_top_five(model: NetworkModel, tables: str) -> list[tuple]:
    weights = _collect_weights(model.weights)
    predictions = []
    for request_id, ids in brute_force.encode_sequences(
        tables, brute_force.read_requests(tables)
    ).items():
        if positions := [pos for pos, token_id in enumerate(ids) if token_id == 4]:
            for pos, probs in zip(
                positions,
                _compute_all_probabilities(model.network, weights, ids, positions),
                strict=True,
            ):
                top_ids = np.argsort(-probs, kind="stable")[:5].tolist()
                predictions += [
                    (request_id, pos, rank, token_id, float(probs[token_id]))
                    for rank, token_id in enumerate(top_ids, 1)
                ]
    return predictions


@pytest.mark.parametrize(
    "network", [TINY_NETWORK, AttentionNetwork(9, width=4, n_positions=6)]
)
def test_gradients_match_finite_differences(network):
    weights = _make_random_weights(network)

    def compute_loss_and_gradient(
        delta: np.ndarray | int = 0,
    ) -> tuple[float, np.ndarray]:
        return network.gradient(
            weights._replace(values=weights.values + delta),
            BATCH,
            np.array([6, 5, 8, 7]),
        )

    deltas = np.eye(weights.values.size).reshape(-1, *weights.values.shape) * 1e-6
    loss_plus, loss_minus = (
        np.array([compute_loss_and_gradient(sign * delta)[0] for delta in deltas])
        for sign in (1, -1)
    )
    assert np.allclose(
        compute_loss_and_gradient()[1].ravel(),
        (loss_plus - loss_minus) / 2e-6,
        atol=1e-6,
    )


def test_sequences_in_batch_are_independent():
    assert np.allclose(
        _states(BATCH)[2:],
        _states(Batch(BATCH.ids[5:], np.array([0, 4]), np.array([0, 3]))),
    )


def test_window_network_ignores_target_token():
    batch = BATCH._replace(targets=np.array([2]))
    assert np.array_equal(
        _states(batch),
        _states(batch._replace(ids=np.where(np.arange(9) == 2, 8, batch.ids))),
    )


def test_trained_network_beats_previous_cell_baseline(spark, city_tables):
    rows = models.fit_neural_model(spark, city_tables).collect()
    held_out = {
        seq_id: ids[:500]
        for seq_id, ids in brute_force.encode_sequences(city_tables).items()
        if seq_id % 20 == 0
    }
    expected = [
        (seq_id, pos, label)
        for seq_id, ids in held_out.items()
        for pos, label in enumerate(ids)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(row.pred_id >= 5 and 0 < row.score <= 1 for row in rows)
    n_baseline_correct = sum(
        row.pos > 0 and held_out[row.seq_id][row.pos - 1] == row.label_id
        for row in rows
    )
    assert sum(row.pred_id == row.label_id for row in rows) > n_baseline_correct


def test_resumed_training_matches_uninterrupted_run(
    spark, awkward_tables, tmp_path, monkeypatch
):
    examples_df, vocabulary = inputs.read_encoded_corpus(spark, awkward_tables, 128)
    network = WindowNetwork(vocabulary.size, width=8, hidden_width=8)
    initial_weights_df = initialize_weights(network, vocabulary, 0)
    config = TrainingConfig(epochs=3, steps=2, lot_size=16)
    uninterrupted_df, history = train(
        network,
        initial_weights_df,
        examples_df,
        vocabulary,
        config,
        f"{tmp_path}/unstopped",
    )
    assert [(report.epoch, report.n_sequences) for report in history] == [
        (n, examples_df.count()) for n in range(3)
    ]

    adam_step = training._adam_step
    attempted_steps = []

    def interrupt_last_step_once(network, state, gradient, step_no, learning_rate):
        attempted_steps.append(step_no)
        if attempted_steps == [0, 1, 2, 3, 4, 5]:
            raise InterruptedError
        return adam_step(network, state, gradient, step_no, learning_rate)

    monkeypatch.setattr(training, "_adam_step", interrupt_last_step_once)
    with pytest.raises(InterruptedError):
        train(
            network,
            initial_weights_df,
            examples_df,
            vocabulary,
            config,
            f"{tmp_path}/stopped",
        )
    resumed_df, resumed_history = train(
        network,
        initial_weights_df,
        examples_df,
        vocabulary,
        config,
        f"{tmp_path}/stopped",
    )
    assert attempted_steps == [0, 1, 2, 3, 4, 5, 4, 5]
    assert resumed_history == history
    assert np.array_equal(
        _collect_weights(resumed_df).values, _collect_weights(uninterrupted_df).values
    )
    assert len(list(tmp_path.glob("unstopped/*/progress.json"))) == 2

    subset_df = examples_df.filter("seq_id = 55")
    train(
        network,
        initial_weights_df,
        subset_df,
        vocabulary,
        replace(config, epochs=1),
        f"{tmp_path}/stopped",
    )
    assert attempted_steps[-2:] == [
        0,
        1,
    ], "saves of another training must not be resumed"


def test_predictions_match_across_task_counts_and_beat_baseline(
    spark, large_tables, tmp_path, monkeypatch
):
    examples_df, vocabulary = inputs.read_encoded_corpus(spark, large_tables, 128)
    eval_df = examples_df.filter(is_held_out("seq_id")).selectExpr(
        "*", "sequence(0, size(ids) - 1) AS mask_positions"
    )
    distribute_batches = gradients._dealt
    task_counts = set()
    results = []
    monkeypatch.setattr(
        gradients,
        "_dealt",
        lambda batches, n_tasks: task_counts.add(n_tasks)
        or distribute_batches(batches, n_tasks),
    )
    for n_tasks in (4, 64):
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
            train_df = examples_df.filter(~is_held_out("seq_id")).repartition(
                n_tasks // 4
            )
            model, _ = fit_model(
                "neural",
                train_df,
                vocabulary,
                f"{tmp_path}/{n_tasks}",
                TrainingConfig(steps=4, lot_size=64),
            )
        results.append(sorted(predict(model, eval_df).collect()))
    assert task_counts == {4, 64} and results[0] == results[1]

    ids = brute_force.encode_sequences(large_tables)
    n_baseline_correct = sum(
        row.mask_pos > 0
        and len(set(ids[row.seq_id][row.mask_pos - 1 : row.mask_pos + 1])) == 1
        for row in results[0]
    )
    assert (
        sum(row.pred_id == ids[row.seq_id][row.mask_pos] for row in results[0])
        > n_baseline_correct
    )


def test_training_matches_without_broadcast_and_reports_exact_loss(
    spark, awkward_tables, tmp_path
):
    examples_df, vocabulary = inputs.read_encoded_corpus(spark, awkward_tables, 128)
    network = WindowNetwork(vocabulary.size, width=8, hidden_width=8)
    results = []
    initial_weights_df = initialize_weights(network, vocabulary, 0)
    config = TrainingConfig(steps=1, lot_size=3)
    for broadcast_limit in ("0", "1000000"):
        with temporary_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_limit}):
            results.append(
                train(
                    network,
                    initial_weights_df,
                    examples_df,
                    vocabulary,
                    config,
                    f"{tmp_path}/{broadcast_limit}",
                    examples_df,
                )
            )
    (joined_df, history), (broadcast_df, (report,)) = results
    assert np.array_equal(
        _collect_weights(joined_df).values, _collect_weights(broadcast_df).values
    ) and history == [report]

    rows = (
        apply_mlm_masking(examples_df, vocabulary)
        .select("input_ids", "labels")
        .collect()
    )
    targets = [
        (ids, pos, label)
        for ids, labels in rows
        for pos, label in enumerate(labels)
        if label != IGNORED_LABEL
    ]
    for weights, reported_loss in (
        (_collect_weights(initial_weights_df), report.train_loss),
        (_collect_weights(joined_df), report.eval_loss),
    ):
        probs = [
            _compute_all_probabilities(network, weights, ids, [pos])[0, label]
            for ids, pos, label in targets
        ]
        assert reported_loss == pytest.approx(-np.log(probs).mean(), rel=1e-5)


def test_search_finds_exact_top_five_with_few_logits(spark, city_tables, tmp_path):
    rows = models.rank_with_network(spark, city_tables, str(tmp_path)).collect()
    (model, _), token_to_id = load_model(
        spark, f"{tmp_path}/model"
    ), brute_force.vocabulary(city_tables)
    assert_same_rows(
        [(*row[:3], token_to_id[row.cell], row.score) for row in rows],
        _compute_expected_top_five(model, city_tables),
    )
    # In the middle of a long masked span any cell is plausible, so the search cannot prune candidates.
    requests = brute_force.encode_sequences(
        city_tables, brute_force.read_requests(city_tables)
    )
    rows_with_context = [
        row
        for row in rows
        if max(requests[row.request_id][max(row.mask_pos - 1, 0) : row.mask_pos + 2])
        > 4
    ]
    assert np.mean([row.n_logits for row in rows_with_context]) < len(token_to_id) / 8


@pytest.mark.parametrize("tied", [False, True], ids=["random", "all equal"])
def test_search_is_exact_when_weights_exceed_broadcast_limit(
    spark, awkward_tables, tiny_broadcasts, tied
):
    vocabulary = inputs.read_saved_vocabulary(spark, awkward_tables)
    network = WindowNetwork(vocabulary.size, width=8, hidden_width=8)
    values = F.transform(
        "values", lambda value: (value * (0 if tied else 2)).cast("float")
    )
    model = NetworkModel(
        network,
        initialize_weights(network, vocabulary, 0)
        .withColumn("values", values)
        .checkpoint(),
    )
    masked_df = encode_requests(
        inputs.read_mask_requests(spark, awkward_tables), vocabulary
    )
    k = 5 if tied else 2
    expected = _compute_expected_top_five(model, awkward_tables)
    assert_same_rows(
        model.rank(masked_df, k).drop("n_logits"),
        [row for row in expected if row[2] <= k],
    )


def test_losses_decrease_and_are_reported_per_decile(spark, large_tables, tmp_path):
    rows = sorted(
        stages.report_training_loss(spark, large_tables, str(tmp_path)).collect()
    )
    train_sequences = [
        ids[:128]
        for seq_id, ids in brute_force.encode_sequences(large_tables).items()
        if seq_id % 20
    ]
    cell_counts = Counter(
        token_id for ids in train_sequences for token_id in ids if token_id >= 5
    )
    n_cells = cell_counts.total()
    entropy = -sum(n * math.log(n / n_cells) for n in cell_counts.values()) / n_cells
    assert [row[:2] for row in rows] == [
        (decile, decile * len(train_sequences) // 10) for decile in range(1, 11)
    ]
    assert abs(sum(row.n_picked for row in rows) - 0.15 * n_cells) < 5 * math.sqrt(
        0.15 * 0.85 * n_cells
    )
    assert all(
        rows[-1][loss_col] < min(rows[0][loss_col], entropy)
        for loss_col in ("train_loss", "eval_loss")
    )
    metrics = json.loads((tmp_path / "reports/pretraining.json").read_text())["figures"]
    assert (
        metrics["n_train"] == len(train_sequences)
        and metrics["losses"][-1]["eval_loss"] == rows[-1].eval_loss
    )
    load_model(spark, f"{tmp_path}/model", "neural")


def _compute_encoder_predictions(tables: str) -> list[tuple]:
    predictor = brute_force.load_encoder_predictor(tables)
    id_to_token = {
        token_id: token for token, token_id in brute_force.vocabulary(tables).items()
    }
    predictions = []
    for request_id, ids in brute_force.encode_sequences(
        tables, brute_force.read_requests(tables)
    ).items():
        for pos in (pos for pos, token_id in enumerate(ids[:500]) if token_id == 4):
            ranked_ids, probs = predictor(ids[:500], pos)
            for rank, pred_id in enumerate(ranked_ids[:5], 1):
                predictions.append(
                    (request_id, pos, rank, id_to_token[pred_id], float(probs[pred_id]))
                )
    return predictions


def test_saved_encoder_ranking_matches_reference(spark, tables):
    assert_same_rows(
        imputation.score_with_encoder(spark, tables),
        _compute_encoder_predictions(tables),
    )


def test_saved_encoder_blockwise_ranking_matches_reference(
    spark, awkward_tables, tiny_broadcasts
):
    assert_same_rows(
        imputation.score_with_encoder(spark, awkward_tables),
        _compute_encoder_predictions(awkward_tables),
    )


def test_saved_encoder_is_evaluated_on_every_sequence(spark, tables):
    predictor = brute_force.load_encoder_predictor(tables)
    labels = []
    predictions = []
    for seq_id, all_ids in brute_force.encode_sequences(tables).items():
        ids = all_ids[:500]
        pos = seq_id % len(ids)
        labels.append(ids[pos])
        ids[pos] = 4
        predictions.append(predictor(ids, pos)[0][0])
    expected = (len(labels), *brute_force.metrics(labels, predictions))
    assert_same_rows(models.evaluate_saved_encoder(spark, tables), [expected])


@pytest.mark.parametrize(
    ("table", "damage"),
    [
        ("encoder_tokens", lambda df: df.filter("token_id <> 7")),
        (
            "encoder_tokens",
            lambda df: df.withColumn("embedding", F.slice("embedding", 1, 31)),
        ),
        ("encoder_matrices", lambda df: df.filter("matrix_name <> 'K' OR row_no <> 3")),
        ("encoder_matrices", lambda df: df.filter("row_no < 400")),
        ("saved_vocab", lambda df: df.filter("token_id <> 7")),
    ],
)
def test_rejects_incompatible_encoder_weights(spark, awkward_tables, table, damage):
    reader = Tables(spark, awkward_tables)
    dfs = {
        name: reader.read(name)
        for name in ("encoder_tokens", "encoder_matrices", "saved_vocab")
    }
    dfs[table] = damage(dfs[table])
    with pytest.raises(ValueError, match="embedding|Matrix"):
        SavedEncoder(dfs["encoder_tokens"], dfs["encoder_matrices"]).checked_against(
            Vocabulary(dfs["saved_vocab"])
        )


def test_retraining_reduces_held_out_loss_and_updates_every_matrix(
    spark, city_tables, tmp_path
):
    rows = models.retrain_saved_encoder(spark, city_tables, str(tmp_path)).collect()
    before = {
        row[:2]: row.weights
        for row in SavedEncoder.read(spark, city_tables).all_weights().collect()
    }
    after = {row[:2]: row.weights for row in rows}
    assert len(rows) == len(before) and all(
        len(after[key]) == len(before[key]) for key in before
    )
    assert {
        name for (name, row_no) in before if after[name, row_no] != before[name, row_no]
    } == {*"PQKVE", "bias"}
    assert len(list(tmp_path.glob("training/*/progress.json"))) == 2

    token_rows = [
        (row_no, weights, after["bias", row_no][0])
        for name, row_no, weights in rows
        if name == "E"
    ]
    write_table(tmp_path, "encoder_tokens", token_rows)
    write_table(
        tmp_path, "encoder_matrices", [row for row in rows if row.matrix_name in "PQKV"]
    )
    held_out = [
        ids[:128]
        for seq_id, ids in brute_force.encode_sequences(city_tables).items()
        if seq_id % 20 == 0
    ]
    targets = [
        (ids, pos)
        for ids in held_out
        for pos, token_id in enumerate(ids)
        if token_id >= 5
    ]

    def compute_loss(tables: str) -> float:
        predictor = brute_force.load_encoder_predictor(tables)
        return -np.log(
            [
                predictor([*ids[:pos], 4, *ids[pos + 1 :]], pos)[1][ids[pos]]
                for ids, pos in targets
            ]
        ).mean()

    assert compute_loss(str(tmp_path)) <= 0.8 * compute_loss(city_tables)
