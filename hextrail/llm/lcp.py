"""Enhanced suffix array over word ids, built within a single task (Abouelhoda, Kurtz and Ohlebusch, 2004).

The input must begin and end with unique sentinels so that every comparison terminates within bounds.
"""

from typing import NamedTuple, Self

import numpy as np

from hextrail.llm.buffers import is_run_start
from hextrail.llm.suffixes import finish_by_prefix_doubling

_COMPARISON_BATCH_SIZE = 1 << 20


class EnhancedSuffixArray(NamedTuple):
    """A suffix array (``positions``), its inverse (``ranks``), and its longest common prefix array (``lcp``)."""

    positions: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Self:
        """Build the arrays, comparing a suffix with its sorted predecessor only where the LCP value is irreducible.

        These values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009), however repetitive the input is.
        All other values are derived from the suffix that starts one word earlier.
        """
        positions = np.argsort(words)
        ranks = finish_by_prefix_doubling(positions, is_run_start(words[positions]), 1)
        predecessors = positions[ranks - 1]
        is_reducible = (np.diff(predecessors) == 1) & (words == words[predecessors])[
            :-1
        ]
        irreducible = np.flatnonzero(np.concatenate([[True], ~is_reducible]))
        match_ends = np.zeros(len(words), np.int64)
        match_ends[irreducible] = irreducible + match_lengths(
            words, irreducible, predecessors[irreducible]
        )
        return cls(
            positions, ranks, np.maximum.accumulate(match_ends)[positions] - positions
        )


def insert_sentinels(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Insert unique negative sentinels before, between and after non-negative sequences of the given ``lengths``."""
    return np.insert(
        words,
        np.concatenate([[0], np.cumsum(lengths)]),
        -1 - np.arange(len(lengths) + 1),
    )


def match_lengths(
    words: np.ndarray, one: np.ndarray, other: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match length in words for each pair of distinct positions. A ``step`` of -1 matches backwards."""
    lengths = (words[one] == words[other]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = (lengths[active, None] + np.arange(width)) * step
        mismatches = words.take(one[active, None] + offsets, mode="clip") != words.take(
            other[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths


def find_next_smaller(
    values: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the first index after each position whose value is below its bound, or ``len(values)`` if there is none.

    Bounds must be positive. All queries traverse a range-minimum segment tree together, in O(log n) passes.
    """
    n_leaves = 1 << len(values).bit_length()
    min_tree = np.zeros(2 * n_leaves, np.int32)
    min_tree[n_leaves : n_leaves + len(values)] = values
    size = n_leaves
    while size := size // 2:
        np.minimum(
            min_tree[2 * size : 4 * size : 2],
            min_tree[2 * size + 1 : 4 * size : 2],
            out=min_tree[size : 2 * size],
        )

    nodes = positions + n_leaves + 1
    active = np.flatnonzero(min_tree[nodes] >= bounds)
    while len(active):
        next_nodes = nodes[active] + 1
        nodes[active] = next_nodes = np.where(
            next_nodes % 2, next_nodes, next_nodes // 2
        )
        active = active[min_tree[next_nodes] >= bounds[active]]
    active = np.flatnonzero(nodes < n_leaves)
    while len(active):
        nodes[active] = 2 * nodes[active] + (
            min_tree[2 * nodes[active]] >= bounds[active]
        )
        active = active[nodes[active] < n_leaves]
    return nodes - n_leaves
