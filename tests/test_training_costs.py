"""Tests that training and scoring optimizations for large corpora limit cost without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hextrail.models.neural import gradients, training
from hextrail.models.neural.attention import AttentionNetwork
from hextrail.models.neural.batches import (
    Batch,
    cross_entropy_with_gradient,
    log_softmax,
)
from hextrail.models.neural.lots import pack_lot, unpack_microbatch
from hextrail.models.neural.network import WindowNetwork, initialize_weights
from hextrail.models.neural.search import CellGroupIndex, Shortlist
from hextrail.models.neural.training import TrainingConfig, train
from hextrail.models.neural.weights import SHARED_GROUP, Weights
from hextrail.operators.vocabulary import Vocabulary
from hextrail.session import temporary_settings

NETWORK = WindowNetwork(14, width=4, hidden_width=6)


@pytest.fixture
def train_one_step(spark, tmp_path):
    """Provide a function that trains on 40 two-example microbatches in two tasks and returns the report."""
    vocabulary = Vocabulary.build(
        spark.range(9).selectExpr("concat('9_0_', id) AS cell")
    )
    examples_df = spark.range(80).selectExpr(
        "id AS seq_id", "transform(sequence(id, id + 29), i -> 5 + i % 9) AS ids"
    )

    def run(evaluate: bool = False) -> training.CycleReport:
        initial_weights = initialize_weights(NETWORK, vocabulary, 0)
        config = TrainingConfig(steps=1, lot_size=2)
        eval_df = examples_df if evaluate else None
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return train(
                NETWORK,
                initial_weights,
                examples_df,
                vocabulary,
                config,
                str(tmp_path),
                eval_df,
            )[1][0]

    return run


def test_task_emits_one_gradient_for_all_its_microbatches(train_one_step, monkeypatch):
    original_sum, row_counts = gradients._summed, []

    def count_rows(partial_gradients_df: DataFrame, width: int) -> DataFrame:
        row_counts.append(partial_gradients_df.count())
        return original_sum(partial_gradients_df, width)

    monkeypatch.setattr(gradients, "_summed", count_rows)
    assert train_one_step().n_sequences == 80
    assert row_counts == [2 * NETWORK.n_rows]


def test_long_epoch_uses_one_task_per_core_per_step(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            training._tasks_per_step(spark, n_lots=5000, epoch_steps=300)
            == spark.sparkContext.defaultParallelism
        )
        assert training._tasks_per_step(spark, n_lots=0, epoch_steps=8) == 1


def test_cross_entropy_keeps_one_copy_of_logits_in_memory():
    rng = np.random.default_rng(0)
    states = rng.normal(size=(500, 4))
    weights = rng.normal(size=(2000, 5))
    labels = rng.integers(2000, size=500)
    tracemalloc.start()
    try:
        loss, _ = cross_entropy_with_gradient(
            states, weights, labels, np.zeros_like(weights)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert loss == pytest.approx(
        -log_softmax(states, weights)[np.arange(500), labels].sum()
    )
    assert peak_bytes < 1.2 * 8 * len(states) * len(weights)


def test_top_k_search_never_sorts_an_entire_group(monkeypatch):
    rng = np.random.default_rng(0)
    original_best = Shortlist.best
    widths = set()
    states = rng.normal(size=(50, 4))
    groups = rng.normal(size=(10, 5))
    cells = rng.normal(size=(10, 40, 5))
    conditional_log_probs = np.stack(
        [log_softmax(states, weights) for weights in cells], axis=1
    )
    log_probs = (
        log_softmax(states, groups)[:, :, None] + conditional_log_probs
    ).reshape(50, 400)

    monkeypatch.setattr(
        Shortlist,
        "best",
        lambda self, k: widths.add(self.ids.shape[1]) or original_best(self, k),
    )
    index = CellGroupIndex(
        Weights(np.arange(400), np.arange(400) // 40, cells.reshape(400, 5))
    )
    top_k, _ = index.best_first(states, groups, 3)
    assert np.array_equal(top_k.ids, np.argsort(-log_probs)[:, :3])
    assert widths == {6}


def test_microbatch_unpacks_examples_in_rank_order():
    examples = {
        "rank": [8, 3],
        "input_ids": [[4, 6, 6], [7, 4]],
        "labels": [[9, -100, -100], [-100, 5]],
    }
    (microbatch,) = pack_lot(
        pa.table({"step": [1, 1], "lot": [2, 2], **examples})
    ).to_batches()
    batch, labels = unpack_microbatch(microbatch)
    assert [values.tolist() for values in (*batch, labels)] == [
        [7, 4, 4, 6, 6],
        [0, 2, 5],
        [1, 2],
        [5, 9],
    ]
    metadata_columns = {
        "step": 1,
        "lot": 2,
        "distinct_ids": [4, 6, 7],
        "distinct_labels": [5, 9],
    }
    assert microbatch.select(list(metadata_columns)).to_pylist() == [metadata_columns]


def test_eval_loss_is_computed_without_gradients(train_one_step, monkeypatch):
    original_sum, row_counts = gradients._summed, []
    monkeypatch.setattr(
        gradients,
        "_summed",
        lambda df, width: row_counts.append(df.count()) or original_sum(df, width),
    )
    assert train_one_step(evaluate=True).eval_loss > 0
    assert row_counts == [2 * NETWORK.n_rows, 2]


@pytest.mark.parametrize(
    "network", [NETWORK, AttentionNetwork(14, width=4, n_positions=6)]
)
def test_forward_only_loss_matches_loss_returned_with_gradient(network):
    group_ids = np.concatenate(
        [np.full(network.n_rows - 9, SHARED_GROUP), np.arange(9) % 3]
    )
    values = np.random.default_rng(0).normal(0, 0.3, (network.n_rows, 5))
    weights = Weights(np.arange(14 - network.n_rows, 14), group_ids, values)
    batch = Batch(
        np.array([5, 4, 6, 4, 9, 4]), np.array([0, 4, 6]), np.array([1, 3, 5])
    )
    labels = np.array([6, 13, 9])
    assert (
        network.loss(weights, batch, labels)
        == network.gradient(weights, batch, labels)[0]
    )
