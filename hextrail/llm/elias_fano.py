"""Elias-Fano encoding of sorted offsets with random access, using about 2 + log2(mean gap) bits per value."""

from typing import NamedTuple, Self

import numpy as np

_ONES_PER_SAMPLE = 128


class EliasFano(NamedTuple):
    """An Elias-Fano encoded integer sequence.

    Value ``i`` has its low bits packed into ``low`` and sets bit ``(value >> low_width) + i`` of ``high``.
    ``samples`` holds the position of every 128th set bit of ``high`` as a uint32. Bit order within each
    byte is little-endian.
    """

    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing array of non-negative values."""
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_width)) & 1
        set_positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros((set_positions[-1] // 64 + 1) * 64, bool)
        high[set_positions] = True
        packed = (
            np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)
        )
        return cls(
            low_width,
            *packed,
            set_positions[::_ONES_PER_SAMPLE].astype("<u4").tobytes(),
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        bit_idx = indexes[:, None] * self.low_width + np.arange(self.low_width)
        low = (
            (np.frombuffer(self.low, np.uint8)[bit_idx >> 3] >> (bit_idx & 7)) & 1
        ) << np.arange(self.low_width)
        return ((self._select(indexes) - indexes) << self.low_width) | low.sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each rank's set bit, starting at the preceding sample and skipping words by popcount."""
        words = np.frombuffer(self.high, "<u8")
        sample_idx, to_skip = np.divmod(ranks, _ONES_PER_SAMPLE)
        word_idx, first_bit = np.divmod(
            np.frombuffer(self.samples, "<u4")[sample_idx], 64
        )
        word = words[word_idx] >> first_bit << first_bit
        while len(active := np.flatnonzero(np.bitwise_count(word) <= to_skip)):
            to_skip[active] -= np.bitwise_count(word[active])
            word_idx[active] += 1
            word[active] = words[word_idx[active]]
        bits = np.unpackbits(
            word.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return word_idx.astype(np.int64) * 64 + (
            bits.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)
