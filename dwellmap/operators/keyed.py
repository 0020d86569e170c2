"""Lookups, joins and upserts by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

Key = str | Sequence[str]


def _names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return df.select(key).where(isnotnull(key)).distinct()


def join_key_aggregates(
    df: DataFrame, aggregates: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table aggregated by the join key.

    Spark broadcasts ``aggregates`` if it is small enough, and otherwise splits hot keys across
    tasks. Skew join handling requires both sides to be shuffled for the join itself, which is
    skipped for a side still partitioned by its aggregation. The rebalance hint forces that shuffle.
    """
    return df.join(aggregates.hint("rebalance"), _names(key), how)


def lookup(table: DataFrame, keys: DataFrame | None, key: Key) -> DataFrame:
    """Semi-join ``table`` to ``keys``, which may have duplicates; return all rows if it is None."""
    if keys is None:
        return table
    unique_keys = keys.select(_names(key)).distinct()
    return join_key_aggregates(table, unique_keys, key, "left_semi").select(
        table.columns
    )


def get_latest_rows(
    layers: Sequence[DataFrame], key: Key, keys: DataFrame | None = None
) -> DataFrame:
    """Return each key's rows from the last layer containing it, optionally limited to ``keys``.

    Each layer is scanned once, and only rows with the requested keys reach the window's shuffle.
    """
    if len(layers) == 1:
        return lookup(layers[0], keys, key)
    combined = union_all(
        [df.withColumn("_layer", lit(i)) for i, df in enumerate(layers)]
    )
    latest_layer = F.max("_layer").over(Window.partitionBy(_names(key)))
    with_latest_layer = lookup(combined, keys, key).withColumn("_newest", latest_layer)
    return with_latest_layer.where("_layer = _newest").drop("_layer", "_newest")
