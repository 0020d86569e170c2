"""Read corpus tables from a directory."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.llm.batches import configure_for_wide_rows
from dwellmap.runtime import prepare_session


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table."""
    configure_for_wide_rows(prepare_session(spark))
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")
