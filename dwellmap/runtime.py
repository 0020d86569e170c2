"""Spark session setup, shared scratch storage, and helpers for materializing results."""

import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dwellmap import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, AQE does not split a skewed join partition if that would add a shuffle.
SPLIT_HOT_KEYS_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_scratch_roots: dict[tuple[str, str], str] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    return prepare_session(builder.getOrCreate())


def prepare_session(spark: SparkSession) -> SparkSession:
    """Force skew join optimization unless the session already configures it."""
    spark.conf.set(
        SPLIT_HOT_KEYS_SETTING, spark.conf.get(SPLIT_HOT_KEYS_SETTING, "true")
    )
    return spark


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dwellmap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory, kept until the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = filesystem.create_temp_dir(
            spark, checkpoint_dir, "dwellmap"
        )
    return f"{_scratch_roots[cache_key]}/{filesystem.unique_name(label)}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from the plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    read_schema: StructType | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(read_schema or df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to avoid recomputation.

    The result survives executor loss, has its lineage truncated, and has size statistics that
    Spark uses to decide whether to broadcast it.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
