"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

All classes share one weight vector: P(label > k) = sigmoid(score - threshold[k]), with ascending thresholds.
"""

import numpy as np

_TRAINING_STEPS = 600
_INITIAL_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(Y < label) and P(Y > label) per example. Their difference is the loss gradient with respect to the score."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return sigmoid(cutpoints[labels] - scores), sigmoid(scores - cutpoints[labels + 1])


def fit_cumulative_link(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimizing the negative log-likelihood with an L1 ``penalty`` on the weights.

    Example ``rows[i]`` has feature ``features[i]``. Labels are 0-based, and every class must occur. Weights
    are constrained to be non-negative so that benign text cannot offset toxic content, and the penalty
    keeps them sparse so that long benign texts do not accumulate a score.
    """
    n_classes = labels.max() + 1
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    params = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = params[:n_features]
    thresholds = params[n_features:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    spacing = _MIN_THRESHOLD_GAP * np.arange(n_classes - 1)

    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(rows, weights[features], len(labels))
        p_lower, p_higher = tail_probabilities(scores, thresholds, labels)
        gaps = np.diff(thresholds, prepend=-np.inf, append=np.inf)
        gap_gradient = (np.exp(-gaps) / -np.expm1(-gaps))[labels]
        gradient = np.concatenate(
            [
                np.bincount(features, (p_higher - p_lower)[rows], n_features) + penalty,
                np.bincount(labels, p_lower + gap_gradient)[1:]
                - np.bincount(labels, p_higher + gap_gradient)[:-1],
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.05, 1 / step) * (gradient**2 - second_moment)
        params -= (
            _INITIAL_LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
