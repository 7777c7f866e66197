"""A compact, immutable string-to-id dictionary for per-row lookups on executors.

A minimal perfect hash function (Limasset et al., 2017) maps each of n keys to a unique slot from 0 to n - 1,
using about five bits per key. Keys and ids are stored in two dense arrays, without pointers or stored hashes.
An unknown string can also map to a slot, so lookups compare it with the key stored there.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-entry overhead, excluding the key string: the id, the offset, and a share of the hash function.
ENTRY_BYTES = 13

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class StaticDictionary(NamedTuple):
    """An immutable dictionary backed by a multi-level minimal perfect hash function.

    Each level sets a bit for every key that hashes without a collision. Colliding keys move to the next level.
    ``bits`` concatenates the levels, and ``level_ends`` holds their end offsets in bits. A key's slot is the
    number of set bits before its own, and ``ranks`` holds the number of set bits before each 64-bit word.
    """

    bits: np.ndarray
    level_ends: np.ndarray
    ranks: np.ndarray
    keys: pa.Array
    ids: pa.Array

    @classmethod
    def build(cls, keys: pa.Array, ids: pa.Array) -> Self:
        key_strings = keys.to_numpy(zero_copy_only=False)
        pending = np.arange(len(keys))
        levels, level_orders = [], []
        while len(pending) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError(
                    f"A dictionary's keys must differ, but {key_strings[pending[0]]!r} comes twice"
                )
            size = (_BITS_PER_KEY * len(pending) // 64 + 1) * 64
            positions = _hash_to_slots(key_strings[pending], len(levels), size)
            collision_free = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            assigned = collision_free[positions]
            level_orders.append(pending[assigned][np.argsort(positions[assigned])])
            pending = pending[~assigned]
        bits = np.concatenate(levels)
        order = np.concatenate(level_orders)
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(
            bits
        )
        return cls(
            bits,
            64 * np.cumsum(list(map(len, levels))),
            ranks,
            keys.take(order),
            ids.take(order),
        )

    def look_up(self, strings: pa.Array) -> pa.Array:
        """Return the id of each string, or null if it is not in the dictionary."""
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.full(len(distinct), -1)
        pending = np.arange(len(distinct))
        start = 0
        for level, end in enumerate(self.level_ends):
            word_idx, bit_idx = np.divmod(
                start + _hash_to_slots(distinct[pending], level, end - start), 64
            )
            prefix_bits = self.bits[word_idx] << (63 - bit_idx).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self.ranks[word_idx[found]] + np.bitwise_count(prefix_bits[found]) - 1
            )
            pending, start = pending[~found], end
        slots = pa.array(slots, mask=slots < 0)
        is_key = pc.equal(self.keys.take(slots), encoded.dictionary)
        return pc.if_else(is_key, self.ids.take(slots), None).take(encoded.indices)


def _hash_to_slots(strings: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        hash_array(strings, hash_key=f"{level:016d}", categorize=False) % int(size)
    ).astype(np.int64)


class SharedDictionary:
    """A broadcast ``token`` to ``token_id`` dictionary. Tokens must be unique, and the caller must check the size."""

    def __init__(self, entries: DataFrame):
        columns = (
            column.combine_chunks()
            for column in entries.select("token", "token_id").toArrow().columns
        )
        self._parts = entries.sparkSession.sparkContext.broadcast(
            tuple(StaticDictionary.build(*columns))
        )

    def ids_of(self, tokens: Column | str, default: int | None = None) -> Column:
        """Map each token in a non-null array to its id, using ``default`` for unknown tokens."""
        broadcast_fields = self._parts

        @F.arrow_udf("array<bigint>")
        def look_up(token_lists: pa.Array) -> pa.Array:
            ids = (
                StaticDictionary(*broadcast_fields.value)
                .look_up(token_lists.flatten())
                .fill_null(default)
            )
            return pa.ListArray.from_arrays(
                pc.subtract(token_lists.offsets, token_lists.offsets[0]), ids
            )

        return look_up(tokens)


def entry_bytes() -> Column:
    """Return the size in bytes of the dictionary entry for each row's ``token``."""
    return F.octet_length("token") + ENTRY_BYTES
