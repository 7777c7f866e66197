"""Tokenization of cell sequences, and the special tokens at the start of every vocabulary."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special tokens, ordered by id.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PAD_ID, UNKNOWN_ID, START_ID, END_ID, MASK_ID = range(len(SPECIAL_TOKENS))
UNKNOWN_TOKEN = SPECIAL_TOKENS[UNKNOWN_ID]
MASK_TOKEN = SPECIAL_TOKENS[MASK_ID]
FIRST_CELL_ID = len(SPECIAL_TOKENS)

# Maximum number of tokens per trip used for training and for evaluation.
TRAINING_LENGTH = 128
EVALUATION_LENGTH = 500


def tokens_of(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens. Return null if the text is null or empty."""
    return F.split(F.nullif(text, F.lit("")), " ")


def has_tokens(text: str) -> Column:
    """Check that the text is neither null nor empty, in a form that supports predicate pushdown."""
    return F.col(text) != ""


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on runs of ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def has_words(text: str) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return F.col(text).rlike(r"\S")


def split_on_masks(text: Column | str) -> Column:
    """Split text on mask tokens, returning n + 1 segments for n masks."""
    return F.split(text, rf"(?<![^ ]){re.escape(MASK_TOKEN)}(?![^ ])")


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(tokens, " ")


def is_cell_id(token_id: Column | str) -> Column:
    """Check whether a vocabulary id represents a cell rather than a special token."""
    return (F.col(token_id) if isinstance(token_id, str) else token_id) >= FIRST_CELL_ID
