"""Cutting texts into words and describing each by its shape, as ``Xxxx`` or ``ddd-dd``, inside a task.

A shape says nothing about the language, so a few labelled examples go a long way. The only spelling that
counts is that of a few cue words, each of which stands for its group.
"""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hextrail.llm import buffers
from hextrail.llm.crf import CONTEXT_RADIUS

# Every word has this feature.
ANY_WORD = "any"

_TEXT_PADDING = "\n" * CONTEXT_RADIUS
_IS_ALPHANUMERIC = np.isin(np.arange(256), list(b"Xxd"))
# Between two letters or digits, these marks belong to the word.
_IS_JOINER = np.isin(np.arange(256), list(b".-_@/'+%"))


class Words(NamedTuple):
    """The words of some texts, each with its ``types`` number, and per type the names of its features.

    Places count code points from the first text's start; text ``i`` starts at ``text_starts[i]``. Every line
    break is a word, and a few more follow each text, so that no word has a neighbour in another text.
    """

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    is_line_break: np.ndarray
    types: np.ndarray
    features: list[list[str]]


def extract_word_features(texts: Sequence[str], cues: Mapping[str, str]) -> Words:
    """A word is a run of letters, digits and the marks that join them, or else one other visible character.

    ``cues`` gives the group of some words, in lower-case Latin-1.
    """
    joined = (_TEXT_PADDING.join(texts) + _TEXT_PADDING).encode("utf-32-le")
    points = np.frombuffer(joined, np.uint32)
    shapes, folded = (table.take(points, mode="clip") for table in _CHARACTER_TABLES)
    inside = _IS_ALPHANUMERIC[shapes]
    inside[1:-1] |= inside[:-2] & inside[2:] & _IS_JOINER[shapes[1:-1]]
    visible = shapes != ord(" ")
    goes_on = inside & np.roll(inside, -1)
    starts = np.flatnonzero(visible & ~np.roll(goes_on, 1))
    ends = np.flatnonzero(visible & ~goes_on) + 1

    borders = buffers.lengths_to_offsets(ends - starts)
    word_shapes = buffers.binary_array(shapes[visible], borders).dictionary_encode()
    cue_words = pa.array([word.encode("latin-1") for word in cues], pa.binary())
    cue_nos = pc.index_in(
        buffers.binary_array(folded[visible], borders), value_set=cue_words
    ).fill_null(len(cues))
    groups = [*cues.values(), None]
    shape_names = word_shapes.dictionary.cast(pa.string()).to_pylist()
    types = pc.dictionary_encode(
        word_shapes.indices.to_numpy() * np.int64(len(groups)) + cue_nos.to_numpy()
    )
    pairs = (divmod(code, len(groups)) for code in types.dictionary.to_pylist())
    return Words(
        starts,
        ends,
        text_starts=buffers.lengths_to_offsets(
            [len(text) + len(_TEXT_PADDING) for text in texts]
        ),
        is_line_break=shapes[starts] == ord("\n"),
        types=types.indices.to_numpy(),
        features=[
            _extract_features(shape_names[shape_no], groups[cue_no])
            for shape_no, cue_no in pairs
        ],
    )


def _extract_features(shape: str, cue: str | None) -> list[str]:
    first = f"first {shape[0] if shape[0].isalpha() else 'mark'}"
    if cue:
        return [ANY_WORD, first, f"cue {cue}", f"cue {cue} {shape[:2]}"]
    with_digits = re.sub("(?<=x)x+|(?<=XX)X+", "", shape)
    outline = re.sub("(?<=d)d+", "", with_digits)
    return [
        ANY_WORD,
        first,
        f"shape {with_digits}",
        f"outline {outline}",
        f"digits {min(shape.count('d'), 20)}",
        *(f"has {mark}" for mark in sorted(set(outline[1:]))),
    ]


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point of the basic plane, as one byte each: its shape, and its lower case if Latin-1 has that."""

    def shape_of(character: str) -> str:
        category = unicodedata.category(character)
        if character.isspace():
            return "\n" if character == "\n" else " "
        if category[0] in "LM":
            return "X" if category == "Lu" else "x"
        return "d" if category == "Nd" else character if character.isascii() else "~"

    characters = list(map(chr, range(1 << 16)))
    lowered = "".join(character.lower()[0] for character in characters).encode(
        "latin-1", "replace"
    )
    return np.frombuffer(
        "".join(map(shape_of, characters)).encode(), np.uint8
    ), np.frombuffer(lowered, np.uint8)


_CHARACTER_TABLES = _build_character_tables()
