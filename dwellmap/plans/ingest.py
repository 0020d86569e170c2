"""Jobs that ingest the raw log into a typed archive and audit rejected records."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from dwellmap.operators import log_entries
from dwellmap.runtime import write_table
from dwellmap.sources.archive import EventArchive
from dwellmap.sources.calendar import hours_of_day
from dwellmap.sources.raw_log import LogSource


def ingest_raw_log(
    log: LogSource, archive: EventArchive, day: date, hours: Iterable[int] = ()
) -> None:
    """Load a day's log, or only the given hours, into the archive.

    Batches are exploded into one event per element, and malformed lines are quarantined.
    Reloading an hour overwrites its partition.
    """
    partition_hours = hours_of_day(day, hours)
    df = log_entries.unnest_batches(log.read(partition_hours))
    df = df.where(~col("line_fault").eqNullSafe(log_entries.NO_BATCH))
    df = df.withColumn("quarantined", isnotnull("line_fault"))
    archive.replace(partition_hours, df.drop("landed_at", "line_fault", "dwell_text"))


def audit_raw_log(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and entries to a new table and count outcomes per hourly partition.

    The table is partitioned by ``outcome``. Accepted entries are included with only their hour,
    which takes negligible space and avoids parsing the log again to count them.
    """
    entries = log_entries.classify_entries(lines, log_entries.TRAINING_RANGE)
    is_rejected = col("outcome") != log_entries.ACCEPTED
    diagnostic_cols = [
        when(is_rejected, col(name)).alias(name)
        for name in log_entries.DIAGNOSTIC_COLUMNS
    ]
    audit = write_table(
        entries.select("folder_hour", "outcome", *diagnostic_cols), path, ["outcome"]
    )
    return audit.groupBy("folder_hour", "outcome").agg(count("*").alias("record_count"))
