"""A small network that predicts a cell from the token embeddings in its context window.

It uses a two-level hierarchical softmax (Goodman, 2001): first a group of nearby cells, then a cell in that group.
With about as many groups as cells per group, computing an exact probability costs O(sqrt(vocab_size)).
Each group's embedding is added to its cells' embeddings, so rare cells learn from their neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.tokens import END_ID, FIRST_CELL_ID, START_ID
from hextrail.models.neural.batches import (
    Batch,
    scatter_add_rows,
    to_list_array,
    cross_entropy_with_gradient,
    cross_entropy_loss,
)
from hextrail.models.neural.weights import (
    SHARED_GROUP,
    WEIGHTS_SCHEMA,
    Weights,
    assign_token_groups,
)
from hextrail.operators.vocabulary import Vocabulary

_EMBEDDING_INIT_SCALE = 0.15
_NEIGHBOUR_WEIGHT = 4


class WeightViews(NamedTuple):
    """Views into a weight matrix: three dense layers (bias in the last row of each), group rows and token rows."""

    layers: list[np.ndarray]
    groups: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network whose context window excludes the target, so one pass scores each position as if it alone were masked."""

    vocab_size: int
    radius: int = 2
    width: int = 32
    hidden_width: int = 128

    @property
    def group_size(self) -> int:
        return math.isqrt(self.vocab_size)

    @property
    def n_groups(self) -> int:
        return math.ceil((self.vocab_size - FIRST_CELL_ID) / self.group_size)

    @property
    def n_rows(self) -> int:
        return self._n_dense_rows + self.n_groups + self.vocab_size

    @property
    def first_embedding_row(self) -> int:
        return -self.n_groups

    @property
    def _n_dense_rows(self) -> int:
        return math.ceil(sum(map(math.prod, self._shapes())) / (self.width + 1))

    @property
    def _offsets(self) -> np.ndarray:
        return np.r_[-self.radius : 0, 1 : self.radius + 1]

    def _shapes(self) -> list[tuple[int, int]]:
        input_width = 2 * self.radius * self.width
        return [
            (input_width + 1, self.hidden_width),
            (self.hidden_width + 1, input_width),
            (input_width + 1, self.width),
        ]

    def parts(self, values: np.ndarray) -> WeightViews:
        dense, groups, tokens = np.split(
            values, [self._n_dense_rows, self._n_dense_rows + self.n_groups]
        )
        flat_layers = np.split(
            dense.reshape(-1), np.cumsum([math.prod(shape) for shape in self._shapes()])
        )
        return WeightViews(
            list(map(np.reshape, flat_layers, self._shapes())), groups, tokens
        )

    def initial_values(self, row_nos: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights. The head starts as a sum of context embeddings, weighted towards the nearest."""
        dense = np.zeros((self._n_dense_rows, self.width + 1))
        rng = np.random.default_rng(seed)
        layers = self.parts(dense).layers
        for layer, std in zip(layers, (0.1, 0.03, 0.02), strict=True):
            layer[:-1] = rng.normal(0, std, layer[:-1].shape)
        layers[-1][:-1] += np.kron(
            _NEIGHBOUR_WEIGHT / np.square(self._offsets)[:, None], np.eye(self.width)
        )

        def sample_row(index: int) -> np.ndarray:
            return np.append(
                np.random.default_rng([seed, index]).normal(
                    0, _EMBEDDING_INIT_SCALE, self.width
                ),
                0,
            )

        indices = row_nos + self.n_rows - self.vocab_size
        return np.array(
            [
                dense[index] if index < len(dense) else sample_row(index)
                for index in indices
            ],
            np.float32,
        )

    def embeddings(self, weights: Weights) -> np.ndarray:
        """Return each token's input embedding: its own embedding plus, for cells, the group embedding."""
        _, groups, tokens = self.parts(weights.values)
        embeddings = tokens[:, :-1].copy()
        embeddings[FIRST_CELL_ID:] += groups[
            weights.group_nos[weights.group_nos != SHARED_GROUP], :-1
        ]
        return embeddings

    def states(
        self, layers: list[np.ndarray], embeddings: np.ndarray, batch: Batch
    ) -> np.ndarray:
        """Return one hidden state per target, to be scored against the group and cell embeddings."""
        return self._activations(layers, embeddings[self._windows(batch)])[-1]

    def loss(self, weights: Weights, batch: Batch, labels: np.ndarray) -> float:
        """See ``TrainableNetwork``."""
        layers, groups, tokens = self.parts(weights.values)
        states = self.states(layers, self.embeddings(weights), batch)
        token_groups = weights.group_nos[-len(tokens) :]
        loss = cross_entropy_loss(states, groups, token_groups[labels])
        for label_indices, members, local_labels in _iter_label_groups(
            token_groups, labels
        ):
            loss += cross_entropy_loss(
                states[label_indices], tokens[members], local_labels
            )
        return loss

    def gradient(
        self, weights: Weights, batch: Batch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """See ``TrainableNetwork``. The cell-level loss involves only the labels' groups, so the result is exact."""
        gradient = np.zeros_like(weights.values)
        (layers, groups, tokens), (grad_layers, grad_groups, grad_tokens) = self.parts(
            weights.values
        ), self.parts(gradient)
        windows = self._windows(batch)
        token_groups = weights.group_nos[-len(tokens) :]
        inputs, hidden, residual_out, states = self._activations(
            layers, self.embeddings(weights)[windows]
        )

        loss, grad_states = cross_entropy_with_gradient(
            states, groups, token_groups[labels], grad_groups
        )
        for label_indices, members, local_labels in _iter_label_groups(
            token_groups, labels
        ):
            grad_members = grad_tokens[members]
            local_loss, grad_local_states = cross_entropy_with_gradient(
                states[label_indices], tokens[members], local_labels, grad_members
            )
            grad_tokens[members] = grad_members
            grad_states[label_indices] += grad_local_states
            loss += local_loss

        def backprop(
            layer_no: int, layer_input: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            grad_layers[layer_no][:-1], grad_layers[layer_no][-1] = (
                layer_input.T @ grad_output,
                grad_output.sum(axis=0),
            )
            return grad_output @ layers[layer_no][:-1].T

        grad_residual_out = backprop(2, residual_out, grad_states)
        grad_inputs = grad_residual_out + backprop(
            0, inputs, backprop(1, hidden, grad_residual_out) * (hidden > 0)
        )
        grad_embeddings = np.zeros_like(grad_tokens)
        scatter_add_rows(
            grad_embeddings, windows.ravel(), grad_inputs.reshape(-1, self.width)
        )
        scatter_add_rows(
            grad_groups, token_groups[FIRST_CELL_ID:], grad_embeddings[FIRST_CELL_ID:]
        )
        grad_tokens += grad_embeddings
        return loss, gradient

    def _windows(self, batch: Batch) -> np.ndarray:
        positions = batch.targets[:, None] + self._offsets
        seq_indices = (
            np.searchsorted(batch.offsets, batch.targets, side="right")[:, None] - 1
        )
        out_of_bounds = [
            positions < batch.offsets[seq_indices],
            positions >= batch.offsets[seq_indices + 1],
        ]
        return np.select(
            out_of_bounds, [START_ID, END_ID], batch.ids.take(positions, mode="clip")
        )

    @staticmethod
    def _activations(
        layers: list[np.ndarray], context_embeddings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        up_proj, down_proj, head = layers
        inputs = context_embeddings.reshape(len(context_embeddings), -1)
        hidden = np.maximum(inputs @ up_proj[:-1] + up_proj[-1], 0)
        residual_out = inputs + hidden @ down_proj[:-1] + down_proj[-1]
        return inputs, hidden, residual_out, residual_out @ head[:-1] + head[-1]


def _iter_label_groups(
    token_groups: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each group with labels, yield the label indices, its token indices, and the labels' positions within the group."""
    label_groups = token_groups[labels]
    for group in np.unique(label_groups):
        label_indices = np.flatnonzero(label_groups == group)
        members = np.flatnonzero(token_groups == group)
        yield label_indices, members, np.searchsorted(members, labels[label_indices])


def initialize_weights(
    network: WindowNetwork, vocabulary: Vocabulary, seed: int
) -> DataFrame:
    """Build the initial weights table for training."""

    def add_initial_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "values",
                to_list_array(network.initial_values(batch["row_no"].to_numpy(), seed)),
            )

    shared_rows = vocabulary.table.sparkSession.range(
        network.vocab_size - network.n_rows, 0, numPartitions=1
    )
    rows = assign_token_groups(vocabulary, network.group_size).union(
        shared_rows.select("id", F.lit(SHARED_GROUP))
    )
    return rows.mapInArrow(add_initial_values, WEIGHTS_SCHEMA)
