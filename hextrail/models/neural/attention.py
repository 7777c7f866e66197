"""Forward and backward passes of a single-layer attention encoder.

With ``x[i] = E[id at i] + P[i]``, the hidden state at a mask ``m`` is ``x[m]`` plus the sum of ``x[i] V``
weighted by ``softmax((x[m] Q) . (x[i] K) / sqrt(width))``. An id's logit is ``state . E[id] + bias[id]``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hextrail.models.neural.batches import (
    Batch,
    scatter_add_rows,
    cross_entropy_with_gradient,
    softmax,
    cross_entropy_loss,
)
from hextrail.models.neural.weights import Weights

# Order of the matrices in a weights table. Their rows precede the token rows.
MATRIX_NAMES = "QKVP"


@dataclass(frozen=True)
class AttentionNetwork:
    vocab_size: int
    width: int
    n_positions: int

    first_embedding_row = 0

    @property
    def n_rows(self) -> int:
        return 3 * self.width + self.n_positions + self.vocab_size

    def states(
        self, matrices: np.ndarray, embeddings: np.ndarray, batch: Batch
    ) -> np.ndarray:
        """Compute one hidden state per target. ``matrices`` holds the stacked rows of Q, K, V and P."""
        query, key, value, positions = self._apart(matrices)
        x = embeddings[batch.ids] + positions[_position_ids(batch)]
        projected = x[batch.targets] @ (query @ key.T / math.sqrt(self.width))
        context = np.concatenate(
            [
                softmax(projected[tgt] @ x[seq].T) @ x[seq]
                for seq, tgt in _iter_sequence_slices(batch)
            ]
        )
        return x[batch.targets] + context @ value

    def loss(self, weights: Weights, batch: Batch, labels: np.ndarray) -> float:
        """See ``TrainableNetwork``."""
        matrices, tokens = np.split(weights.values, [self.n_rows - self.vocab_size])
        return cross_entropy_loss(
            self.states(matrices[:, :-1], tokens[:, :-1], batch), tokens, labels
        )

    def gradient(
        self, weights: Weights, batch: Batch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """See ``TrainableNetwork``. The softmax is computed over all tokens in ``weights``."""
        gradient = np.zeros_like(weights.values)
        n_shared = self.n_rows - self.vocab_size
        (query, key, value, positions), tokens = (
            self._apart(weights.values[:n_shared, :-1]),
            weights.values[n_shared:],
        )
        grad_query, grad_key, grad_value, grad_positions = self._apart(
            gradient[:n_shared, :-1]
        )
        x = tokens[batch.ids, :-1] + positions[_position_ids(batch)]
        affinity = query @ key.T / math.sqrt(self.width)
        projected = x[batch.targets] @ affinity
        slices = list(_iter_sequence_slices(batch))
        attention = [softmax(projected[tgt] @ x[seq].T) for seq, tgt in slices]
        context = np.concatenate(
            [probs @ x[seq] for (seq, _), probs in zip(slices, attention, strict=True)]
        )
        loss, grad_states = cross_entropy_with_gradient(
            x[batch.targets] + context @ value, tokens, labels, gradient[n_shared:]
        )

        grad_context = grad_states @ value.T
        grad_projected = np.empty_like(projected)
        grad_x = np.zeros_like(x)
        baselines = (grad_context * context).sum(axis=1, keepdims=True)
        for (seq, tgt), probs in zip(slices, attention, strict=True):
            grad_logits = probs * (grad_context[tgt] @ x[seq].T - baselines[tgt])
            grad_projected[tgt] = grad_logits @ x[seq]
            grad_x[seq] = probs.T @ grad_context[tgt] + grad_logits.T @ projected[tgt]
        grad_x[batch.targets] += grad_states + grad_projected @ affinity.T
        grad_affinity = x[batch.targets].T @ grad_projected / math.sqrt(self.width)
        grad_query[:], grad_key[:], grad_value[:] = (
            grad_affinity @ key,
            grad_affinity.T @ query,
            context.T @ grad_states,
        )
        scatter_add_rows(grad_positions, _position_ids(batch), grad_x)
        scatter_add_rows(gradient[n_shared:], batch.ids, grad_x)
        return loss, gradient

    def _apart(self, matrices: np.ndarray) -> list[np.ndarray]:
        return np.split(matrices, np.arange(1, 4) * self.width)


def _position_ids(batch: Batch) -> np.ndarray:
    return np.arange(len(batch.ids)) - np.repeat(
        batch.offsets[:-1], np.diff(batch.offsets)
    )


def _iter_sequence_slices(batch: Batch) -> Iterator[tuple[slice, slice]]:
    """Yield the slices into ``batch.ids`` and ``batch.targets`` for each sequence that has targets."""
    target_offsets = np.searchsorted(batch.targets, batch.offsets)
    for id_bounds, target_bounds in zip(
        pairwise(batch.offsets), pairwise(target_offsets), strict=True
    ):
        if target_bounds[0] < target_bounds[1]:
            yield slice(*id_bounds), slice(*target_bounds)
