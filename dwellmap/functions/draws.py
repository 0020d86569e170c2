"""Deterministic pseudorandom values derived from a row's key.

``rand`` depends on partitioning and row order, so a task retried after executor loss could
produce different values. A seeded hash of the key gives the same value on every attempt.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

from dwellmap.functions.base import ColumnOrName

_FRACTION_BITS = 52


def uniform_draw(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform sample in the open interval (0, 1), determined only by the seed and key."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def normal_vector(seed: int, key: ColumnOrName, length: int) -> Column:
    """Return ``length`` independent standard normal samples per key (Box-Muller transform)."""

    def sample_normal(index: Column) -> Column:
        radius = sqrt(-2.0 * log(uniform_draw(seed, index, key)))
        return radius * cos(math.tau * uniform_draw(seed, -index, key))

    return transform(sequence(lit(1), lit(length)), sample_normal)
