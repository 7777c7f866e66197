"""Helpers for processing an Arrow batch of texts as a single contiguous byte buffer."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Merge overlapping or adjacent spans into a (start, end) list per row. Input must be sorted by row and start."""
    row_offsets = row_indices * (ends.max(initial=0) + 1)
    max_ends = np.maximum.accumulate(ends + row_offsets) - row_offsets
    is_start = is_run_start(row_indices)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    spans = pa.StructArray.from_arrays(
        [starts[is_start], max_ends[np.roll(is_start, -1)]], ["start", "end"]
    )
    return list_array(spans, row_indices[is_start], n_rows)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(np.diff(flatten_bytes(texts)[1]), limit)


def split_long_texts(
    texts: pa.Array, limit: int, split_pattern: re.Pattern[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy binary chunks and return them with each chunk's source row index.

    A chunk ends just before the first ``split_pattern`` match after ``limit`` bytes, or at the end of its text.
    """
    data, offsets = flatten_bytes(texts)
    splits = []
    for row in np.flatnonzero(np.diff(offsets) > limit):
        start = offsets[row]
        while match := split_pattern.search(data.data, start + limit, offsets[row + 1]):
            splits.append(start := match.start())
    indices = np.searchsorted(offsets, splits)
    return binary_array(data, np.insert(offsets, indices, splits)), np.insert(
        np.arange(len(texts)), indices, indices - 1
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group of an integer ``key`` spans batches. Groups must be contiguous and bounded in size."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_group_start := int(
            np.flatnonzero(is_run_start(pending[key].to_numpy())).max(initial=0)
        ):
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None and len(pending):
        yield pending


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in the texts, with ASCII letters lowercased, and the word count per text.

    A word is a run of ASCII letters, digits and non-ASCII characters.
    """
    data, offsets = flatten_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
    return _extract_words(normalised, offsets, normalised != 0)


def split_whitespace_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the unmodified words and the word count per text."""
    data, offsets = flatten_bytes(texts)
    return _extract_words(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    before_word = np.concatenate([in_word, [False]])
    before_word[offsets] = False
    starts = np.flatnonzero(in_word & ~after_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~before_word[1:])
    words = binary_array(data[in_word], lengths_to_offsets(inclusive_ends + 1 - starts))
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
