"""Suffix array construction for a single block of text within a task."""

from collections.abc import Iterator

import numpy as np

from hextrail.llm.buffers import is_run_start

# A difference cover modulo 64: every residue is the difference of two of these values.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_COVERED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (
    (_COVERED_AFTER[:, None, :] & _COVERED_AFTER[None, :, :])
    .argmax(axis=2)
    .astype(np.uint8)
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def byte_strided_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value at every byte offset where a full value fits."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def finish_by_prefix_doubling(
    order: np.ndarray, is_group_start: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Finish sorting the suffixes in place and return each suffix's rank.

    ``order`` must be sorted by the first ``prefix_length`` items, with ``is_group_start`` marking where that
    prefix changes. Each iteration doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    n = len(order)
    ranks = np.empty(n, np.int64)
    active_idx = np.arange(n)
    while True:
        ranks[order[active_idx]] = np.maximum.accumulate(active_idx * is_group_start)
        active_idx = active_idx[_is_tied(is_group_start)]
        if not len(active_idx):
            return ranks
        tied = order[active_idx]
        secondary_keys = np.where(
            tied + prefix_length < n,
            n + ranks.take(tied + prefix_length, mode="clip"),
            n - 1 - tied,
        )
        keys = ranks[tied] * (2 * n) + secondary_keys
        key_order = np.argsort(keys)
        order[active_idx], is_group_start, prefix_length = (
            tied[key_order],
            is_run_start(keys[key_order]),
            2 * prefix_length,
        )


class BlockwiseSorter:
    """Builds a suffix array one bucket at a time (Kärkkäinen, "Fast BWT in small space", 2007).

    Only the suffixes in the difference cover sample (9 of every 64) are ranked up front. Any two suffixes
    reach sampled positions at a common offset below 64, so a comparison reads at most 64 bytes regardless
    of the length of their common prefix.
    """

    def __init__(self, text: np.ndarray):
        padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        self._leads, self._words, self._heads = (
            byte_strided_view(padded, dtype) for dtype in (">u2", ">u8", f"S{PERIOD}")
        )
        sample = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        sample, is_group_start = self._sort_by_head(sample[sample < len(text)])
        sentinel_ranks = -1 - np.arange(len(COVER))
        self._ranks = np.concatenate(
            [
                finish_by_prefix_doubling(
                    self._sample_no(sample), is_group_start, len(COVER)
                ),
                sentinel_ranks,
            ]
        )

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield ``positions`` in ascending suffix order, bucketed by the first two bytes of each suffix."""
        prefixes = self._leads[positions].astype(np.uint16)
        bucket_ids = (np.cumsum(np.bincount(prefixes)) // bucket_size).astype(np.int32)[
            prefixes
        ]
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._break_ties(
                *self._sort_by_head(positions[bucket_ids == bucket_id])
            )

    @staticmethod
    def _sample_no(positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]

    def _sort_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by 64-byte prefix, and a mask marking where the prefix changes.

        The first eight bytes are enough to order most suffixes, so full prefixes are compared only for ties.
        """
        words = self._words[positions].astype(np.uint64)
        word_order = np.argsort(words)
        positions = positions[word_order]
        is_group_start = is_run_start(words[word_order])
        tied_idx = np.flatnonzero(_is_tied(is_group_start))
        prefixes = self._heads[positions[tied_idx]]
        prefix_order = np.argsort(prefixes, kind="stable")
        positions[tied_idx], is_group_start[tied_idx] = positions[
            tied_idx[prefix_order]
        ], is_run_start(prefixes[prefix_order])
        return positions, is_group_start

    def _break_ties(
        self, positions: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all groups with equal prefixes at once, comparing the ranks of sampled suffixes."""
        active_idx = np.arange(len(positions))
        rng = np.random.default_rng(0)
        while (tied_mask := _is_tied(is_group_start)).any():
            active_idx = active_idx[tied_mask]
            is_group_start = is_group_start[tied_mask]
            suffixes = positions[active_idx]
            group_ids = np.cumsum(is_group_start) - 1
            pivots = suffixes[
                np.flatnonzero(is_group_start) + rng.integers(np.bincount(group_ids))
            ][group_ids]
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            rank_diff = (
                self._ranks[self._sample_no(suffixes + shift)]
                - self._ranks[self._sample_no(pivots + shift)]
            )
            keys = 3 * group_ids + np.sign(rank_diff)
            key_order = np.argsort(keys, kind="stable")
            positions[active_idx], is_group_start = suffixes[key_order], is_run_start(
                keys[key_order]
            )
        return positions


class WordSuffixArray:
    """Suffix array over a sequence of word ids. Ids start at 1, and 0 terminates each document."""

    def __init__(self, word_ids: np.ndarray):
        self._words = word_ids
        bits_per_word = max(1, int(word_ids.max()).bit_length())
        prefix_length = min(63 // bits_per_word, len(word_ids))
        keys = np.zeros(len(word_ids), np.int64)
        for offset in range(prefix_length):
            keys <<= bits_per_word
            keys[: len(word_ids) - offset] |= word_ids[offset:]
        self.positions = np.argsort(keys)
        finish_by_prefix_doubling(
            self.positions, is_run_start(keys[self.positions]), prefix_length
        )

    def search(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for the suffixes of ``patterns`` at ``starts``, adding one word at a time until none match.

        Yields the match depth, the starts that still match at that depth, and each one's matching range in
        ``positions``. Every pattern must end with the sentinel -1, which never matches.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.positions))
        depth = 0
        while len(starts):
            targets = patterns[starts + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            has_match = low < high
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            yield depth, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active_idx = np.flatnonzero(low < high)
        while len(active_idx):
            mid = (low[active_idx] + high[active_idx]) // 2
            is_below = self._words[self.positions[mid] + depth] < targets[active_idx]
            low[active_idx[is_below]], high[active_idx[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        return low
