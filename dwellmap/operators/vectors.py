"""Look up stored device and item vectors, and initialize any that are missing or invalid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, size, when

from dwellmap.functions.base import rounded_ratio
from dwellmap.functions.draws import normal_vector
from dwellmap.functions.ids import is_present
from dwellmap.functions.vectors import is_valid_vector, vector_status
from dwellmap.operators.keyed import distinct_keys

VECTOR_LENGTH = 20


def _lookup_stored_vectors(
    df: DataFrame, stored_vectors: DataFrame, key_col: str
) -> DataFrame:
    return distinct_keys(df.where(is_present(key_col)), key_col).join(
        stored_vectors, key_col, "left"
    )


def get_or_init_vectors(
    df: DataFrame,
    stored_vectors: DataFrame,
    key_col: str,
    length: int = VECTOR_LENGTH,
    seed: int = 1,
) -> DataFrame:
    """Return each id's stored ``vector`` if valid, otherwise a random standard normal vector."""
    is_valid = is_valid_vector("vector") & (size("vector") == length)
    vector = when(col("was_reset"), normal_vector(seed, key_col, length)).otherwise(
        col("vector")
    )
    flagged = _lookup_stored_vectors(df, stored_vectors, key_col).withColumn(
        "was_reset", ~is_valid
    )
    return flagged.withColumn("vector", vector)


def compute_vector_reset_rate(vectors: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of vectors reset by ``get_or_init_vectors``."""
    counts = vectors.selectExpr(
        "count(*) AS key_count", "count_if(was_reset) AS reset_count"
    )
    return counts.withColumn(
        "reset_pct", rounded_ratio(100 * col("reset_count"), "key_count", 3)
    )


def count_vectors_by_status(
    df: DataFrame, stored_vectors: DataFrame, key_col: str, length: int = VECTOR_LENGTH
) -> DataFrame:
    """Return the count and percentage of ids in ``df`` by the ``status`` of their stored vector."""
    counts = (
        _lookup_stored_vectors(df, stored_vectors, key_col)
        .groupBy(vector_status("vector", length).alias("status"))
        .agg(count("*").alias("key_count"))
    )
    summary = counts.selectExpr(
        "sum(key_count) AS total", "collect_list(struct(*)) AS statuses"
    )
    return summary.select("total", inline("statuses")).selectExpr(
        "status", "key_count", "100 * key_count / total AS key_pct"
    )
