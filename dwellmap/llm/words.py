"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts.

A word rule is a lookup table mapping each byte to a class. Class 0 marks separators, and a word is
a maximal run of bytes with the same nonzero class.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from dwellmap.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    binary_array,
    mix64,
    sizes_to_offsets,
)

_SPACES = set(b" \t\n\v\f\r")
_LETTERS = set(string.ascii_letters.encode()) | set(range(128, 256))
_ALPHANUMERIC = _LETTERS | set(string.digits.encode())

# All rules treat non-ASCII characters as letters.
NON_WHITESPACE = bytes(byte not in _SPACES for byte in range(256))
LETTERS = bytes(byte in _LETTERS for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    0 if byte in _SPACES else 1 if byte in _ALPHANUMERIC else 2 for byte in range(256)
)

_LANE = 8
_LANES_PER_WORD = 4
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE + 1)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i+1]``.
    """

    data: bytes
    rule: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes, lower_case: bool = True) -> "Words":
        """Split non-null texts into words. ``lower_case`` affects ASCII letters only."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * _LANE])
        data = data.lower() if lower_case else data
        classes = np.frombuffer(data.translate(rule), np.uint8)
        edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        if max(rule) == 1:
            starts = edges[0::2].copy()
            ends = edges[1::2].copy()
        else:
            starts = edges[classes[edges] > 0]
            ends = edges[classes[edges - 1] > 0]
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        return cls(data, rule, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        separators = bytes(byte for byte in range(256) if not self.rule[byte])
        return binary_array(
            sizes_to_offsets(self.ends - self.starts),
            self.data.translate(None, separators),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading eight bytes at a time across all words."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE)]
        hashes = mix64(sizes.view(np.uint64) * GOLDEN_GAMMA + first_lanes)
        pending = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, _LANES_PER_WORD * _LANE, _LANE):
            remaining = sizes[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE)]
            )
            hashes[pending] = mix64(hashes[pending] + lane)
            pending = pending[remaining > _LANE]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, size: int) -> Lists:
        """Return the 64-bit hashes of each text's ``size``-word shingles, in text order.

        A text with fewer words yields a single shingle of all its words, or none if it has no words.
        """
        counts, padding = self.counts, size - 1
        # Zero-pad each text so that shingles do not cross into the next one.
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], padding), 0)
        rolling_hashes = padded[: len(padded) - padding].copy()
        for offset in range(1, size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        shingle_counts = np.where(counts > 0, np.maximum(counts - padding, 1), 0)
        run_lengths = np.column_stack(
            [shingle_counts, counts + padding - shingle_counts]
        ).ravel()
        is_valid = np.repeat(np.tile([True, False], len(counts)), run_lengths)
        return Lists(
            mix64(rolling_hashes[is_valid[: len(rolling_hashes)]]),
            sizes_to_offsets(shingle_counts),
        )


def shingle_sets(texts: pa.Array, size: int) -> Lists:
    """Return each text's distinct shingle hashes, ascending, splitting on ASCII whitespace."""
    return Words.of(texts, NON_WHITESPACE).shingles(size).distinct()
