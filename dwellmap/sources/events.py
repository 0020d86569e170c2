"""Load processed reading events by day from date-partitioned folders or a single table."""

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from dwellmap import filesystem, schemas
from dwellmap.runtime import empty_dataframe

logger = logging.getLogger(__name__)

# Subfolder of each daily partition that holds dwell time events for article cards.
DWELL_EVENT_KIND = "timeSpentFrontEvents"

# Maps each column to its name in the app's event export.
EXPORTED_NAMES = {
    "device_id": "deviceId",
    "hash_id": "hashId",
    "overall_time_spent": "overallTimeSpent",
    "short_time": "shortTime",
    "app_name": "appName",
    "tenant": "tenant",
    "platform": "platform",
    "category": "categoryWhenEventHappened",
    "event_timestamp": "eventTimestamp",
}

REQUIRED_COLUMNS = ("device_id", "hash_id", "overall_time_spent")

_ALL_NAMES = frozenset([*EXPORTED_NAMES, *EXPORTED_NAMES.values()])
_DAY_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


class EventSource(Protocol):
    """A source of events that can be read by arrival date."""

    def days(self) -> list[date]:
        """Return the days that have events, oldest first."""

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read events for the given days (default: all). Duplicate days are read once."""


@dataclass(frozen=True)
class EventFolders:
    """A source for one event type stored in ``root/yyyy/MM/dd/kind`` Parquet folders.

    Only the requested daily partitions are listed and scanned. Each may use the export's column
    names or this library's. ``app_name`` is omitted if none of the partitions has it; if only some
    do, ``app_recorded`` flags their rows.
    """

    spark: SparkSession
    root: str
    kind: str = DWELL_EVENT_KIND

    def days(self) -> list[date]:
        folders = filesystem.glob(self.spark, f"{self.root}/{_DAY_GLOB}/{self.kind}")
        return [
            datetime(*map(int, folder.split("/")[-4:-1])).date() for folder in folders
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        folders = self._folders(self.days() if days is None else days)
        if not folders:
            return empty_dataframe(self.spark, schemas.EVENTS)
        paths_by_columns = defaultdict(list)
        for folder in folders:
            paths_by_columns[self._stored_columns(folder)].append(folder)
        dfs = [
            self._load(self.spark.read, paths, columns)
            for columns, paths in paths_by_columns.items()
        ]
        if len({"app_name" in df.columns for df in dfs}) > 1:
            dfs = list(map(_with_app_recorded, dfs))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream files from all days as they arrive, accepting either name for each column."""
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"No event root at {self.root}")
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, [f"{self.root}/{_DAY_GLOB}/{self.kind}"], _ALL_NAMES)

    @staticmethod
    def _load(
        reader: DataFrameReader | DataStreamReader,
        paths: list[str],
        stored_columns: frozenset[str],
    ) -> DataFrame:
        source_columns = {
            name: sorted(stored_columns & {name, exported_name}) or [name]
            for name, exported_name in EXPORTED_NAMES.items()
            if name != "app_name" or stored_columns & {name, exported_name}
        }
        fields = [
            StructField(source_column, schemas.EVENTS[name].dataType)
            for name in source_columns
            for source_column in source_columns[name]
        ]
        events = reader.schema(StructType(fields)).parquet(*paths)
        day_text = substring(substring_index("_metadata.file_path", "/", -5), 1, 10)
        return events.select(
            *(coalesce(*source_columns[name]).alias(name) for name in source_columns),
            replace(day_text, lit("/"), lit("-")).cast("date").alias("folder_day"),
        )

    def _folders(self, days: Collection[date]) -> list[str]:
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"No event root at {self.root}")
        existing_folders = []
        for day in sorted(set(days)):
            folder = f"{self.root}/{day.isoformat().replace('-', '/')}/{self.kind}"
            if filesystem.exists(self.spark, folder):
                existing_folders.append(folder)
            else:
                logger.warning("No events for %s: %s does not exist", day, folder)
        return existing_folders

    def _stored_columns(self, folder: str) -> frozenset[str]:
        """Return the known column names in a folder's merged schema."""
        columns = _ALL_NAMES & set(
            self.spark.read.parquet(folder, mergeSchema=True).columns
        )
        exported_names = (
            EXPORTED_NAMES[name] for name in REQUIRED_COLUMNS if name not in columns
        )
        if missing := [name for name in exported_names if name not in columns]:
            raise ValueError(
                f"The events in {folder} have no column {', '.join(missing)}"
            )
        return columns


@dataclass(frozen=True)
class EventTable:
    """Events in one Parquet table. Partition it by ``folder_day`` to enable partition pruning."""

    spark: SparkSession
    path: str
    records_app: bool = True

    @property
    def _schema(self) -> StructType:
        return schemas.EVENTS if self.records_app else schemas.LEGACY_EVENTS

    def days(self) -> list[date]:
        if partitions := filesystem.glob(self.spark, f"{self.path}/folder_day=[0-9]*"):
            return [
                date.fromisoformat(folder.rpartition("=")[2]) for folder in partitions
            ]
        return sorted(
            row[0] for row in self.read().select("folder_day").distinct().collect()
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        events = self.spark.read.schema(self._schema).parquet(self.path)
        return (
            events if days is None else events.where(col("folder_day").isin(list(days)))
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the table's files as they arrive."""
        reader = self.spark.readStream.schema(self._schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(self.path)


@dataclass(frozen=True)
class CachedEventSource:
    """An event source that caches its list of available days for reuse by consecutive jobs."""

    source: EventSource

    @cached_property
    def _days(self) -> list[date]:
        return self.source.days()

    def days(self) -> list[date]:
        return self._days

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self.source.read(self._days if days is None else days)


@dataclass(frozen=True)
class CutoverEventSource:
    """Events spanning a storage migration: ``legacy`` before the cutover, ``current`` from then on.

    Each day is read from only one source. ``source_root`` identifies it, and ``app_recorded``
    indicates whether it has an ``app_name`` column.
    """

    legacy: EventSource
    current: EventSource
    cutover: date

    def days(self) -> list[date]:
        legacy_days = [day for day in self.legacy.days() if day < self.cutover]
        return legacy_days + [day for day in self.current.days() if day >= self.cutover]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        days = self.days() if days is None else days
        legacy_df = self.legacy.read([day for day in days if day < self.cutover])
        current_df = self.current.read([day for day in days if day >= self.cutover])
        return _with_source_root(current_df, "current").unionByName(
            _with_source_root(legacy_df, "legacy"), allowMissingColumns=True
        )


def _with_app_recorded(events: DataFrame) -> DataFrame:
    if "app_recorded" in events.columns:
        return events
    return events.withColumn("app_recorded", lit("app_name" in events.columns))


def _with_source_root(events: DataFrame, root_name: str) -> DataFrame:
    return _with_app_recorded(events.withColumn("source_root", lit(root_name)))
