"""Conversions between Arrow batches and NumPy arrays, and numerical helpers that networks use inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOGITS_PER_BLOCK = 1 << 16


class Batch(NamedTuple):
    """Sequences concatenated without padding, and the target indices to predict, in ascending order.

    ``ids`` are row indices into an embedding matrix that begins with the special tokens.
    """

    ids: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray


def softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a row-wise softmax to ``logits`` in place, in blocks small enough to stay in the CPU cache."""
    block_size = max(1, _LOGITS_PER_BLOCK // logits.shape[1])
    for start in range(0, len(logits), block_size):
        block = logits[start : start + block_size]
        block -= block.max(axis=1, keepdims=True)
        # Probabilities this small do not affect any sum, but as subnormal floats they would slow down multiplication.
        if block.min() < -50.0:
            np.maximum(block, -50.0, out=block)
        np.exp(block, out=block)
        block /= block.sum(axis=1, keepdims=True)
    return logits


def log_softmax(states: np.ndarray, token_weights: np.ndarray) -> np.ndarray:
    """Return each state's token log-probabilities. A row of ``token_weights`` is an embedding followed by a bias."""
    logits = states @ token_weights[:, :-1].T + token_weights[:, -1]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def cross_entropy_loss(
    states: np.ndarray, token_weights: np.ndarray, labels: np.ndarray
) -> float:
    """Return the same loss as ``cross_entropy_with_gradient``, without computing gradients."""
    return _negative_log_likelihood(
        softmax(_append_bias_column(states) @ token_weights.T), labels
    )


def cross_entropy_with_gradient(
    states: np.ndarray,
    token_weights: np.ndarray,
    labels: np.ndarray,
    grad_token_weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to ``states``.

    ``labels`` index into ``token_weights``, whose gradient is accumulated in place into ``grad_token_weights``.
    """
    states_with_bias = _append_bias_column(states)
    grad_logits = softmax(states_with_bias @ token_weights.T)
    loss = _negative_log_likelihood(grad_logits, labels)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_token_weights += grad_logits.T @ states_with_bias
    return loss, grad_logits @ token_weights[:, :-1]


def _append_bias_column(states: np.ndarray) -> np.ndarray:
    return np.column_stack([states, np.ones_like(states[:, 0])])


def _negative_log_likelihood(probs: np.ndarray, labels: np.ndarray) -> float:
    return float(-np.log(probs[np.arange(len(labels)), labels]).sum(dtype=np.float64))


def scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Add the rows of ``values`` to the leading columns of ``totals`` at ``indices``. Duplicate indices accumulate."""
    width = values.shape[1]
    flat_indices = indices[:, None] * width + np.arange(width)
    totals[:, :width] += np.bincount(
        flat_indices.ravel(), values.ravel(), len(totals) * width
    ).reshape(-1, width)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and their offsets: the start of each list, then the end of the last."""
    return (
        lists.flatten().to_numpy(),
        lists.offsets.to_numpy() - lists.offsets[0].as_py(),
    )


def to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of record batches into batches of ``batch_size`` rows; only the last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer
