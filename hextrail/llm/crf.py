"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over NumPy batches.

Texts are concatenated into a single chain. Words marked ``fixed`` always get label 0, which makes the
segments between them independent. A word's emission score for a label is the sum of the feature weights of
all words within ``CONTEXT_RADIUS`` positions, with separate weights for each offset.
"""

import math
from collections.abc import Callable
from itertools import count, cycle, pairwise
from typing import NamedTuple, Self

import numpy as np

CONTEXT_RADIUS = 2
OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)

_TRAINING_STEPS = 600
_WORDS_PER_STEP = 1500
_INITIAL_LEARNING_RATE = 0.1
# A word's score sums dozens of feature weights but only one transition, so transitions need a higher learning rate.
_TRANSITION_RATE_FACTOR = 4
# Weights are quantised to multiples of 1 / 1024, so sums are exact and ties do not depend on the batch.
_FIXED_POINT_SCALE = 1024
_IMPOSSIBLE_SCORE = -(1 << 28)
_LANE_LENGTH = 56


class Chain(NamedTuple):
    """A word sequence, stored as type IDs and a ``fixed`` mask. It must end with ``CONTEXT_RADIUS`` fixed words.

    The features of word type ``t`` are ``features[borders[t]:borders[t + 1]]``. Every type must have at least one.
    """

    types: np.ndarray
    fixed: np.ndarray
    features: np.ndarray
    borders: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and label from ``weights`` indexed by feature, offset and label."""
        type_scores = np.add.reduceat(
            weights[self.features], self.borders[:-1], dtype=weights.dtype
        )
        scores = np.zeros((len(self.types), weights.shape[-1]), weights.dtype)
        for offset_idx, offset in enumerate(OFFSETS):
            scores += (
                type_scores[:, offset_idx]
                .copy()
                .take(np.roll(self.types, -offset), axis=0)
            )
        scores[self.fixed, 1:] = _IMPOSSIBLE_SCORE
        return scores

    def parts(self, n_words: int) -> list[slice]:
        """Return slices of roughly ``n_words`` words, each of which is a valid chain on its own."""
        ends = (
            np.flatnonzero(
                np.all(
                    [np.roll(self.fixed, lag) for lag in range(CONTEXT_RADIUS)], axis=0
                )[CONTEXT_RADIUS - 1 :]
            )
            + CONTEXT_RADIUS
        )
        target_ends = np.linspace(
            0, len(self.fixed), math.ceil(len(self.fixed) / n_words) + 1
        )[1:]
        return [
            slice(*bounds)
            for bounds in pairwise(
                [0, *np.unique(ends[np.searchsorted(ends, target_ends)])]
            )
        ]


class LinearChainCRF(NamedTuple):
    """CRF parameters: ``weights[feature, offset, label]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chain: Chain,
        labels: np.ndarray,
        n_features: int,
        n_labels: int,
        penalty: float,
    ) -> Self:
        """Maximise the log-likelihood of ``labels`` using Adam, with L2 regularisation of strength ``penalty``."""
        shape = (n_features, len(OFFSETS), n_labels)
        params, first_moment, second_moment = np.zeros(
            (3, math.prod(shape) + n_labels**2)
        )
        model = cls(
            params[: math.prod(shape)].reshape(shape),
            params[math.prod(shape) :].reshape(n_labels, -1),
        )
        learning_rates = _INITIAL_LEARNING_RATE * np.repeat(
            [1, _TRANSITION_RATE_FACTOR], [p.size for p in model]
        )
        spans = chain.parts(_WORDS_PER_STEP)
        for step, span in zip(range(1, _TRAINING_STEPS + 1), cycle(spans)):
            batch = chain._replace(types=chain.types[span], fixed=chain.fixed[span])
            gradient = (
                np.concatenate(model.gradient(batch, labels[span]), axis=None)
                + penalty / len(spans) * params
            )
            first_moment += max(0.2, 1 / step) * (gradient - first_moment)
            second_moment += max(0.02, 1 / step) * (gradient**2 - second_moment)
            params -= (
                learning_rates
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
        return cls(*(np.rint(p * _FIXED_POINT_SCALE).astype(np.int32) for p in model))

    def gradient(self, chain: Chain, labels: np.ndarray) -> Self:
        """Compute the negative log-likelihood gradient: expected counts (forward-backward) minus observed counts."""
        scores = chain.scores(self.weights)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        positions = np.arange(len(labels))
        depths = positions - np.maximum.accumulate(np.where(chain.fixed, positions, -1))
        indices_by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[1:-1]

        forward = exp_scores.copy()
        backward = np.ones_like(exp_scores)
        for indices in indices_by_depth:
            forward[indices] = _normalise_rows(
                forward[indices - 1] @ exp_transitions * exp_scores[indices]
            )
        for indices in reversed(indices_by_depth):
            backward[indices] = _normalise_rows(
                exp_scores[indices + 1] * backward[indices + 1] @ exp_transitions.T
            )

        prev_forward = np.roll(forward, 1, axis=0)
        weighted_backward = exp_scores * backward
        weighted_backward /= (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        transition_grad = exp_transitions * (prev_forward.T @ weighted_backward)
        np.subtract.at(transition_grad, (np.roll(labels, 1), labels), 1)

        score_grad = _normalise_rows(forward * backward)
        weight_grad = np.empty_like(self.weights)
        score_grad[positions, labels] -= 1
        type_ids = np.repeat(np.arange(len(chain.borders) - 1), np.diff(chain.borders))
        context_types = [
            np.roll(chain.types, -offset).astype(np.intp) for offset in OFFSETS
        ]
        for label, label_grad in enumerate(score_grad.T.copy()):
            for offset_idx, types in enumerate(context_types):
                type_grad = np.bincount(types, label_grad, len(chain.borders))
                weight_grad[:, offset_idx, label] = np.bincount(
                    chain.features, type_grad[type_ids], len(weight_grad)
                )
        return type(self)(weight_grad, transition_grad)

    def decode(self, chain: Chain) -> np.ndarray:
        """Return the most likely label sequence for the chain."""
        return viterbi(chain.scores(self.weights), self.transitions)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lane_length: int = _LANE_LENGTH
) -> np.ndarray:
    """Return the best label sequence for integer ``scores``, assuming label 0 before and after the chain.

    Ties go to the lowest label. The chain is reshaped into fixed-length lanes that are decoded in parallel,
    so one long text is as fast as many short ones.
    """
    n_words, n_labels = scores.shape
    n_lanes = n_words // lane_length + 1
    initial_scores = np.where(np.arange(n_labels) > 0, _IMPOSSIBLE_SCORE, 0).astype(
        scores.dtype
    )
    padded = np.concatenate(
        [scores, np.tile(initial_scores, (n_lanes * lane_length - n_words, 1))]
    )
    lanes = padded.reshape(n_lanes, lane_length, n_labels)

    def step_forward(prev_scores: np.ndarray, position: int) -> np.ndarray:
        best_scores = prev_scores[0] + transitions[0, :, None]
        for label in range(1, n_labels):
            np.maximum(
                best_scores,
                prev_scores[label] + transitions[label, :, None],
                out=best_scores,
            )
        best_scores += lanes[:, position].T
        best_scores -= best_scores.max(axis=0)
        return np.maximum(best_scores, _IMPOSSIBLE_SCORE // 2, out=best_scores)

    def backtrack(next_labels: np.ndarray, position: int) -> np.ndarray:
        return (
            trellis[-1 - position, :, ::-1] + transitions.take(next_labels, axis=1)
        ).argmax(axis=0)

    trellis = _scan_lanes(
        step_forward, np.repeat(initial_scores[:, None], n_lanes, axis=1), lane_length
    )
    return _scan_lanes(backtrack, np.zeros(n_lanes, np.intp), lane_length).T.ravel()[
        ::-1
    ][:n_words]


def _scan_lanes(
    step_fn: Callable[[np.ndarray, int], np.ndarray],
    initial: np.ndarray,
    lane_length: int,
) -> np.ndarray:
    """Scan ``step_fn`` over consecutive lanes (the last axis) in parallel and return the state at each position.

    All lanes start from an ``initial`` guess. Each then restarts from the previous lane's final state until a step
    changes nothing. Convergence is fast because best paths become independent of their starting state within a
    few words (Maleki et al., 2014).
    """
    states = np.empty((lane_length, *initial.shape), initial.dtype)
    state = initial
    for step in count():
        iteration, position = divmod(step, lane_length)
        state = step_fn(state if position else np.roll(state, 1, axis=-1), position)
        if iteration and np.array_equal(state, states[position]):
            return states
        states[position] = state


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)
