"""Typed archive of the raw log, partitioned by day and hour."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from dwellmap import filesystem
from dwellmap.runtime import empty_dataframe
from dwellmap.sources.commits import CommitLog

EVENT_SCHEMA = (
    "folder_hour timestamp_ntz, event_name string, device_id string, hash_id string, "
    "time_spent double"
)
QUARANTINE_SCHEMA = "folder_hour timestamp_ntz, file_path string, raw_line string"


@dataclass(frozen=True)
class EventArchive:
    """Parsed log events and quarantined lines, stored as Parquet partitioned by day and hour.

    Each load writes to its own directory, and a daily manifest maps each hour to its current load.
    Reloading an hour therefore replaces it atomically, and uncommitted data is never visible.
    """

    spark: SparkSession
    root: str

    def replace(self, hours: Collection[datetime], df: DataFrame) -> None:
        """Overwrite the given hours with the events and ``quarantined`` lines in ``df``."""
        load_dir = f"loads/{filesystem.unique_name('load')}"
        partition_columns = {
            "kind": expr("if(quarantined, 'quarantine', 'events')"),
            "day": to_date("folder_hour"),
            "hour": F.hour("folder_hour"),
        }
        output_df = df.withColumns(partition_columns).drop("quarantined")
        output_df.write.parquet(
            f"{self.root}/{load_dir}", partitionBy=list(partition_columns)
        )
        for day in sorted({hour.date() for hour in hours}):
            version, manifest = self._commits(day).latest()
            updates = {str(hour.hour): load_dir for hour in hours if hour.date() == day}
            self._commits(day).append(version, manifest | updates)

    def days(self) -> list[date]:
        """List the days that have been loaded."""
        day_dirs = filesystem.glob(self.spark, f"{self.root}/days/*")
        return [date.fromisoformat(day_dir.rsplit("/", 1)[1]) for day_dir in day_dirs]

    def events(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the events for the given days (default: all)."""
        return self._read("events", EVENT_SCHEMA, days)

    def quarantine(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the malformed lines and their source paths for the given days (default: all)."""
        return self._read("quarantine", QUARANTINE_SCHEMA, days)

    def _read(self, kind: str, schema: str, days: Collection[date] | None) -> DataFrame:
        partition_paths = [
            f"{self.root}/{load_dir}/kind={kind}/day={day}/hour={hour}"
            for day in (self.days() if days is None else sorted(set(days)))
            for hour, load_dir in self._commits(day).latest()[1].items()
        ]
        existing_paths = [
            path for path in partition_paths if filesystem.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*existing_paths)

    def _commits(self, day: date) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/days/{day}")
