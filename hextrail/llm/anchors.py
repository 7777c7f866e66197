"""Content-defined chunking with minimizers, so that identical windows always get the same key.

A window's minimizer (anchor) is the substring, among those starting at its first ``reach`` positions, whose
first eight bytes have the lowest hash. Adjacent windows usually share it and are shuffled as one segment.
"""

from typing import NamedTuple

import numpy as np

from hextrail.llm.buffers import lengths_to_offsets, is_run_start
from hextrail.llm.suffixes import byte_strided_view

WORD_BYTES = 8
# Periodic text repeats the same key indefinitely, so cap segments at roughly this many windows.
_MAX_SEGMENT_LENGTH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class MinimizerSegments(NamedTuple):
    """Per-segment arrays: text index, first window offset, window count, key and number of anchor occurrences."""

    text_no: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray
    n_anchors: np.ndarray


def find_minimizer_segments(
    texts: list[np.ndarray], window: int, reach: int
) -> MinimizerSegments:
    """Group all sliding windows into segments by minimizer. Each text must be at least one window long."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    words = byte_strided_view(np.concatenate(texts), "<u8")
    minimizers = _sliding_min_hash(words, reach)[: offsets[-1] - window + 1]

    start_limits = offsets[1:] - window + 1
    is_start = is_run_start(minimizers)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    keys = _hash_at(
        words, (minimizers[starts] & _LOW_32_MASK).astype(np.int64), window - reach + 1
    )

    is_start = is_run_start(keys) | is_run_start(text_idx)
    is_start |= is_run_start(
        (starts - np.maximum.accumulate(starts * is_start)) // _MAX_SEGMENT_LENGTH
    )
    starts = starts[is_start]
    text_idx = text_idx[is_start]
    keys = keys[is_start]
    ends = np.minimum(np.append(starts[1:], offsets[-1]), start_limits[text_idx])
    return MinimizerSegments(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        keys,
        np.bincount(np.cumsum(is_start))[1:],
    )


def _sliding_min_hash(words: np.ndarray, reach: int) -> np.ndarray:
    """Return the sliding minimum of the word hashes, with each minimum's position packed into the low 32 bits."""
    min_hashes = words * _HASH_MULTIPLIER
    min_hashes &= ~_LOW_32_MASK
    min_hashes |= np.arange(len(words), dtype=np.uint64)
    width = 1
    while step := min(width, reach - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes


def _hash_at(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(positions), length, np.uint64)
    for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
        hashes = (hashes ^ words[positions + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
