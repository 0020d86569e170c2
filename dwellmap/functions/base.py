"""Helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    col,
    explode,
    lit,
    try_divide,
)

ColumnOrName = Column | str

DIVISOR_GUARD = 1e-10


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so Spark does not inline it into downstream filters and join keys.

    The optimizer inlines an expression into every filter that references it, regardless of cost.
    A generator acts as an optimization barrier, and this one yields exactly one row per input row.
    """
    return explode(array(value))


def is_finite(number: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice. Both can be pushed down to Parquet.
    """
    number = to_column(number)
    return (number > float("-inf")) & (number < float("inf"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full BIGINT range."""
    remainder_is_negative = (dividend % divisor < 0).cast("long")
    return call_function("div", dividend, lit(divisor)) - remainder_is_negative


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the ratio with half-even rounding, or null if the denominator is zero."""
    return bround(try_divide(numerator, denominator), decimals)


def guarded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio with an epsilon added to the denominator to avoid division by zero."""
    return try_divide(numerator, to_column(denominator) + DIVISOR_GUARD)
