"""Exact top-k cell search under a two-level softmax, run best-first within a task.

A group's probability is an upper bound on that of its cells. Each mask therefore visits groups in descending
order of probability and stops at the first group that is less likely than its current k-th best cell.
"""

from typing import NamedTuple

import numpy as np

from hextrail.models.neural.batches import log_softmax
from hextrail.models.neural.weights import Weights


class Shortlist(NamedTuple):
    """The top cell ids and their log-probabilities for each mask, most likely first."""

    ids: np.ndarray
    log_probs: np.ndarray

    def best(self, k: int) -> "Shortlist":
        """Return the ``k`` most likely cells in each row, breaking ties by lowest id."""
        order = np.lexsort((self.ids, -self.log_probs))[:, :k]
        return Shortlist(
            *(np.take_along_axis(matrix, order, axis=1) for matrix in self)
        )


class CellGroupIndex:
    """Cell weight rows indexed by group. Every group present must be complete."""

    def __init__(self, weights: Weights):
        order = np.argsort(weights.group_nos, kind="stable")
        self._ids, self._group_nos, self._rows = (column[order] for column in weights)

    def cells_of(
        self, group_no: int, states: np.ndarray, group_log_probs: np.ndarray
    ) -> Shortlist:
        """Score every cell in one group for each state, in ascending id order."""
        group_slice = slice(*np.searchsorted(self._group_nos, [group_no, group_no + 1]))
        log_probs = group_log_probs[:, None] + log_softmax(
            states, self._rows[group_slice]
        )
        return Shortlist(
            np.broadcast_to(self._ids[group_slice], log_probs.shape), log_probs
        )

    def best_first(
        self, states: np.ndarray, group_rows: np.ndarray, k: int
    ) -> tuple[Shortlist, np.ndarray]:
        """Return each state's top ``k`` cells and the number of logits computed. Requires at least ``k`` cells."""
        unvisited = log_softmax(states, group_rows)
        top_k = Shortlist(
            np.zeros((len(states), k), np.int64), np.full((len(states), k), -np.inf)
        )
        active = np.arange(len(states))
        n_logits = np.full(len(states), len(group_rows))
        while len(active):
            groups = unvisited[active].argmax(axis=1)
            can_improve = unvisited[active, groups] >= top_k.log_probs[active, -1]
            active = active[can_improve]
            groups = groups[can_improve]
            for group_no in np.unique(groups):
                mask_indices = active[groups == group_no]
                cells = self.cells_of(
                    group_no, states[mask_indices], unvisited[mask_indices, group_no]
                )
                n_logits[mask_indices] += cells.ids.shape[1]
                # Sorting costs far more than scoring, so sort only the cells that could enter the top k.
                has_candidate = (
                    cells.log_probs.max(axis=1) >= top_k.log_probs[mask_indices, -1]
                )
                mask_indices, candidates = mask_indices[has_candidate], _select_top_k(
                    cells.ids[0], cells.log_probs[has_candidate], k
                )
                merged = Shortlist(
                    *(
                        np.hstack([old[mask_indices], new])
                        for old, new in zip(top_k, candidates, strict=True)
                    )
                )
                top_k.ids[mask_indices], top_k.log_probs[mask_indices] = merged.best(k)
            unvisited[active, groups] = -np.inf
        return top_k, n_logits


def _select_top_k(ids: np.ndarray, log_probs: np.ndarray, k: int) -> Shortlist:
    """Return the ``k`` most likely of the sorted ``ids`` for each row. Modifies ``log_probs`` in place."""
    rows = np.arange(len(log_probs))
    shape = (len(log_probs), min(k, len(ids)))
    top_k = Shortlist(np.empty(shape, np.int64), np.empty(shape))
    for rank in range(shape[1]):
        max_indices = log_probs.argmax(axis=1)
        top_k.ids[:, rank], top_k.log_probs[:, rank] = (
            ids[max_indices],
            log_probs[rows, max_indices],
        )
        log_probs[rows, max_indices] = -np.inf
    return top_k
