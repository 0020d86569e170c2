"""Tests for byte-level tokenization and shingling against regex reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmap.llm.words import (
    LETTERS_AND_DIGITS,
    WORDS_AND_PUNCTUATION,
    Words,
    shingle_sets,
)
from tests.llm.texts import lower_ascii, tokenize_reference

FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "7",
    "😀",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x00",
    ".",
    "-",
    "x" * 15,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
)


def shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    """Return the text's shingles as tuples of words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


@settings(max_examples=200)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    words = Words.of(pa.array(texts), LETTERS_AND_DIGITS)
    expected = [tokenize_reference(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.spellings().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_cardinality_and_overlap(texts, size):
    hashed = shingle_sets(pa.array(texts), size)
    expected = [shingles(t, size) for t in texts]
    for index, doc_shingles in enumerate(expected):
        assert len(hashed[index]) == len(doc_shingles)
        assert len(set(hashed[index]) & set(hashed[0])) == len(
            doc_shingles & expected[0]
        )


def test_punctuation_runs_are_separate_tokens():
    words = Words.of(
        pa.array(["Hi!! a,b", "", "%"]), WORDS_AND_PUNCTUATION, lower_case=False
    )
    assert words.spellings().to_pylist() == [b"Hi", b"!!", b"a", b",", b"b", b"%"]
    assert words.counts.tolist() == [5, 0, 1]
