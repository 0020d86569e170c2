"""Test helpers for building inputs and injecting job failures."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmap.sources.commits import CommitLog
from dwellmap.sources.state import StateStore, StateTable
from tests.compare import connect_duckdb

VIEWS_SCHEMA = "device_id string, item_id string, dwell double"


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting a Python worker for every test."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression on column ``x`` for each value, preserving input order."""
    df = frame(spark, f"place int, x {data_type}", enumerate(values)).repartition(1)
    return [row[1] for row in sorted(df.select(col("place"), expression).collect())]


def upsert_rows(
    store: StateStore, table: StateTable, rows: Iterable[tuple], run_id: str = ""
) -> None:
    """Upsert rows into a state table."""

    def write(run) -> None:
        run.upsert(table, frame(store.spark, table.schema, rows))

    store.run_once(run_id or f"put-{table.name}", write)


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``folder`` and return all rows."""
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).fetchall()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    ids = {stage_id for job in jobs for stage_id in job.stageIds}
    executed = [
        info
        for info in map(tracker.getStageInfo, ids)
        if info and info.numCompletedTasks
    ]
    stages.extend(
        jvm_context.statusStore().lastStageAttempt(info.stageId) for info in executed
    )
    assert stages


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail the n-th commit after its run's data is written, and assert that the block raises."""
    original_append = CommitLog.append
    commit_counter = count(1)

    def failing_append(log, based_on, manifest) -> None:
        if next(commit_counter) == number:
            raise OSError("made-up outage")
        original_append(log, based_on, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(CommitLog, "append", failing_append)
        yield
