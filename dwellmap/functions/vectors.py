"""Validation and summary functions for vectors stored as arrays of doubles."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    forall,
    get,
    isnull,
    lit,
    sort_array,
    sqrt,
    when,
    zip_with,
)

from dwellmap.functions.base import ColumnOrName, to_column, is_finite

# A vector has diverged once its Euclidean norm reaches this limit times its dimension.
NORM_LIMIT_PER_DIMENSION = 10


def vector_sum(vector: ColumnOrName) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return vector_sum(zip_with(left, right, lambda a, b: a * b))


def all_finite(vector: ColumnOrName) -> Column:
    """Return true if no element is null, NaN or infinite. A null vector returns null."""
    return forall(vector, lambda x: x.isNotNull() & is_finite(x))


def has_valid_norm(vector: ColumnOrName) -> Column:
    """Return true if the norm is below the dimension-scaled limit. Empty vectors return false."""
    return (
        sqrt(dot_product(vector, vector))
        < array_size(vector) * NORM_LIMIT_PER_DIMENSION
    )


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Return true if a vector is non-null, finite and has not diverged. Never returns null."""
    return coalesce(all_finite(vector) & has_valid_norm(vector), lit(False))


def vector_status(vector: ColumnOrName, expected_length: int) -> Column:
    """Return the first validation failure for a stored vector, or ``ok`` if it is valid."""
    return (
        when(isnull(vector), "missing")
        .when(~all_finite(vector), "not_finite")
        .when(~has_valid_norm(vector), "bad_norm")
        .when(array_size(vector) != expected_length, "wrong_length")
        .otherwise("ok")
    )


def dominant_topic(weights: ColumnOrName) -> Column:
    """Return the zero-based index of the largest topic weight, taking the first on ties."""
    return (array_position(weights, array_max(weights)) - 1).cast("int")


def dominant_topic_margin(weights: ColumnOrName) -> Column:
    """Return the difference between the top two topic weights, or null if there is only one."""
    return array_max(weights) - get(sort_array(weights, asc=False), 1)


def topic_array(distribution: ColumnOrName) -> Column:
    """Convert a model's topic distribution to an array of doubles for storage."""
    return vector_to_array(to_column(distribution))
