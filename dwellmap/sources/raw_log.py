"""Read raw event log lines by hour from gzipped files or an archive table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, to_timestamp_ntz

from dwellmap import filesystem, schemas
from dwellmap.functions.times import from_instant, time_literal
from dwellmap.runtime import empty_dataframe

_HOUR_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_TEXT_SCHEMA = "value string"
_TEXT_OPTIONS = {"lineSep": "\n", "pathGlobFilter": "*.gz"}


class LogSource(Protocol):
    """A source of log lines with the ``schemas.LOG_LINES`` schema."""

    def read(
        self,
        hours: Collection[datetime] | None = None,
        landed_by: datetime | None = None,
    ) -> DataFrame:
        """Read log lines from the given hourly partitions (default: all).

        If ``landed_by`` is set, files that arrived later are excluded, so a rerun sees the same
        input as the first attempt.
        """

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream log lines from all files in file arrival order."""


@dataclass(frozen=True)
class LogFolders:
    """Gzipped JSON Lines files in ``root/yyyy/MM/dd/HH`` folders.

    Only the requested hourly partitions are listed and scanned. ``landed_at`` is the file's
    modification time. Lines are left unparsed so that malformed ones can be quarantined verbatim.

    Gzip is not splittable, so one task decompresses each file. Lines from files larger than
    ``oversized_bytes`` are repartitioned to parallelize the much more expensive parsing.
    """

    spark: SparkSession
    root: str
    oversized_bytes: int = 128 * 1024 * 1024

    def hours(self) -> list[datetime]:
        """Return the available hourly partitions, oldest first."""
        folders = filesystem.glob(self.spark, f"{self.root}/{_HOUR_GLOB}")
        return [datetime(*map(int, folder.split("/")[-4:])) for folder in folders]

    def read(
        self,
        hours: Collection[datetime] | None = None,
        landed_by: datetime | None = None,
    ) -> DataFrame:
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"No log root at {self.root}")
        hours = self.hours() if hours is None else sorted(set(hours))
        requested_folders = [f"{self.root}/{hour:%Y/%m/%d/%H}" for hour in hours]
        folders = [
            folder
            for folder in requested_folders
            if filesystem.exists(self.spark, folder)
        ]
        if not folders:
            return empty_dataframe(self.spark, schemas.LOG_LINES)
        text_df = (
            self.spark.read.schema(_TEXT_SCHEMA).options(**_TEXT_OPTIONS).text(folders)
        )
        return _filter_landed_by(self._lines(text_df), landed_by)

    def stream(self, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(_TEXT_SCHEMA)
        reader = reader.options(maxFilesPerTrigger=files_per_batch, **_TEXT_OPTIONS)
        return self._lines(reader.text(f"{self.root}/{_HOUR_GLOB}"))

    def _lines(self, text_df: DataFrame) -> DataFrame:
        is_oversized = col("_metadata.file_size") > self.oversized_bytes
        repartitioned_df = _to_log_lines(text_df.where(is_oversized)).repartition(
            "raw_line"
        )
        return _to_log_lines(text_df.where(~is_oversized)).unionByName(repartitioned_df)


@dataclass(frozen=True)
class LogTable:
    """Log lines archived in one Parquet table; partition it by ``folder_hour`` for pruning."""

    spark: SparkSession
    path: str

    def read(
        self,
        hours: Collection[datetime] | None = None,
        landed_by: datetime | None = None,
    ) -> DataFrame:
        lines = self.spark.read.schema(schemas.LOG_LINES).parquet(self.path)
        if hours is not None:
            lines = lines.where(
                col("folder_hour").isin([time_literal(hour) for hour in hours])
            )
        return _filter_landed_by(lines, landed_by)

    def stream(self, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.LOG_LINES)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(self.path)


def _to_log_lines(text_df: DataFrame) -> DataFrame:
    file_path = substring_index("_metadata.file_path", "/", -5)
    folder = substring_index(file_path, "/", 4)
    return text_df.select(
        file_path.alias("file_path"),
        to_timestamp_ntz(folder, lit("yyyy/MM/dd/HH")).alias("folder_hour"),
        from_instant("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("raw_line"),
    )


def _filter_landed_by(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    return (
        lines
        if cutoff is None
        else lines.where(col("landed_at") <= time_literal(cutoff))
    )
