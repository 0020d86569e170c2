"""Ragged arrays backed by flat NumPy arrays, and vectorized hashing."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> "Lists":
        """Select lists by index, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Lists(
            self.values[ranges(self.bounds[indices], sizes)], sizes_to_offsets(sizes)
        )

    def distinct(self) -> "Lists":
        """Deduplicate each list and sort it in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        mask = run_starts(values)
        mask[self.bounds[:-1][self.sizes > 0]] = True
        return Lists(values, self.bounds).where(mask)

    def sums(self) -> np.ndarray:
        """Sum each list, returning 0 for empty lists. Unsigned sums wrap on overflow."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        totals = np.zeros(len(self), non_empty_sums.dtype)
        totals[non_empty] = non_empty_sums
        return totals


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from 64-bit ``offsets`` and a flat byte buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
