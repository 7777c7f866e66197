"""Encode texts as token ids with a ``tokenizers`` file, caching results so each distinct word is tokenized once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hextrail.broadcasts import get_max_broadcast_bytes, broadcast_with_worker_cache
from hextrail.llm import buffers

# Target size of the text batch passed to each ``Encoder.encode`` call.
ENCODE_BATCH_BYTES = 4 << 20
_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 4096

_BYTES = [bytes([byte]) for byte in range(256)]
_IS_LETTER = np.array([byte.isalpha() for byte in _BYTES])
# ASCII letters and digits, plus the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_IS_WORD_START = np.array(
    [byte.isalnum() or b"\xc3" <= byte <= b"\xdf" for byte in _BYTES]
)
_PROBE_WORDS = (
    "the",
    "It's",
    "été",
    "é",
    "ΟΔΟΣ",
    "12345",
    "a.b,c",
    "end.",
    "(x)",
    "...",
)
_PROBE_SEPARATORS = ("", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t ", "\r\n", "  ")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, without adding special tokens.

    Common tokenizers never merge across the start of a word, so texts are split there and each word's ids
    are stored in a size-limited cache. If splitting changes the output for a set of probe strings, as it
    does for tokenizers that add a prefix space, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

        words = [
            *_PROBE_WORDS,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        probes = [
            f"{word}{sep}{other}{sep}{word}"
            for word in words
            for sep in _PROBE_SEPARATORS
            for other in _PROBE_WORDS
        ]
        probes = pa.array(probes, pa.binary())
        self._by_word = self._encode_by_word(probes).equals(self._ask(probes))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts``, appending ``end_id`` to each, and return the flattened ids and per-text offsets."""
        encoded = self._encode_by_word(texts) if self._by_word else self._ask(texts)
        offsets = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = buffers.flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = buffers.binary_array(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing only the cache misses."""
        word_indices = (
            pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._ask(misses)])
        if self._known.nbytes + misses.nbytes + ids.nbytes <= _MEMO_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _ask(self, segments: pa.Array) -> pa.ListArray:
        """Tokenize each segment independently, bypassing the cache."""
        ids = [np.empty(0, np.uint32)]
        parent_indices = [np.empty(0, np.int64)]
        for start in range(0, len(segments), _WORDS_PER_CALL):
            batch = [
                segment.decode(errors="replace")
                for segment in segments.slice(start, _WORDS_PER_CALL).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            parent_indices.append(np.array(encoding.word_ids, np.int64) + start)
        return buffers.list_array(
            np.concatenate(ids), np.concatenate(parent_indices), len(segments)
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: before a word's leading space, around its leading newline, and before its period or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    sep_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    sep_offsets = sep_offsets[_IS_WORD_START[data[sep_offsets + 1]]]
    is_boundary[text_offsets] = True
    sep_offsets = sep_offsets[~is_boundary[sep_offsets + 1]]
    is_boundary[sep_offsets] = True
    is_boundary[sep_offsets[data[sep_offsets] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker's cached encoder. Executors need no copy of the file."""
    if os.path.getsize(path) > get_max_broadcast_bytes(spark):
        raise ValueError(f"The tokenizer at {path} is larger than the broadcast budget")
    return broadcast_with_worker_cache(
        spark, Path(path).read_text(encoding="utf-8"), Encoder
    )
