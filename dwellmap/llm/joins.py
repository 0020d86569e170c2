"""Helpers for joining a corpus to derived tables, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it is small enough.

    Above ``BROADCAST_ROWS``, the join falls back to a shuffle, where Spark splits skewed keys.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def row_key(documents: DataFrame) -> Column:
    """Build a join key from doc_id and a text hash, since ids may be null or duplicated."""
    return struct(
        documents["doc_id"].alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    )
