"""Expressions for tokenizing article text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from dwellmap.functions.base import ColumnOrName

ASCII_PUNCTUATION = r"\p{Punct}+"
# Tokens are delimited by Unicode whitespace and the ASCII file, group, record and unit separators.
WORD = r"[^\p{IsWhite_Space}\x1C-\x1F]+"


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove the 32 ASCII punctuation characters, so ``well-known`` becomes ``wellknown``."""
    return regexp_replace(text, ASCII_PUNCTUATION, "")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase text and split it on whitespace and separators; null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)


def text_words(text: ColumnOrName) -> Column:
    """Strip punctuation and tokenize text, preserving token order and duplicates."""
    return tokenize(strip_punctuation(text))
