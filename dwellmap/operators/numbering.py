"""Distributed row numbering that avoids a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from dwellmap.functions.base import ColumnOrName
from dwellmap.operators.keyed import distinct_keys
from dwellmap.runtime import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in the given order, restarting for each non-null group in ``group_by``.

    Equivalent to ``row_number``, but a group may span many tasks: rows are range-partitioned and
    sorted, and each partition is offset by the row counts of the preceding ones. Spark samples the
    range bounds, so the sorted rows are materialized; a retried task could not reproduce them.
    """
    sort_cols = [*group_by, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "ranges",
    )
    ranges = sorted_df.groupBy(*group_by, "_range").agg(
        F.max("_row").alias("_last_row"), count("*").alias("_size")
    )
    # The window has one row per range, not per input row, so even a single partition stays small.
    partition_cols = group_by or [col("_size") > 0]
    cum_count = F.sum("_size").over(
        Window.partitionBy(*partition_cols).orderBy("_range")
    )
    offsets = ranges.select(
        *group_by, "_range", (cum_count - col("_last_row")).alias("_shift")
    )
    return sorted_df.join(offsets, [*group_by, "_range"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def build_dense_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Number the distinct values of ``key`` from 1 without gaps, in key order."""
    return number_rows(distinct_keys(df, key), [key], output_col)


def encode_ids(df: DataFrame, *indexes: DataFrame) -> DataFrame:
    """Replace ids with their index values from the given ``build_dense_index`` tables."""
    for index in indexes:
        key, _ = index.columns
        df = df.join(index, key).drop(key)
    return df


def decode_ids(df: DataFrame, *indexes: DataFrame) -> DataFrame:
    """Join the original ids back in, keeping the index columns."""
    for index in indexes:
        _, index_col = index.columns
        df = df.join(index, index_col)
    return df
