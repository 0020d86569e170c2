"""Streaming ingestion of the raw log into a validated table of dwell events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.functions.ids import item_id_trim
from dwellmap.operators import log_entries
from dwellmap.streaming.base import StreamJob


class EventIngest(StreamJob):
    """Appends valid dwell events and quarantines invalid lines and entries, partitioned by day.

    Both outputs are partitions of one Parquet sink, so each line is parsed once and the sink's
    metadata log commits a batch's valid and quarantined records atomically and exactly once.
    """

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines)
        self.folder = folder
        entries = log_entries.classify_entries(lines, log_entries.TRAINING_RANGE)
        self._rows = entries.where(col("outcome") != log_entries.OTHER_EVENT).select(
            "folder_hour",
            "outcome",
            *log_entries.DIAGNOSTIC_COLUMNS,
            item_id_trim("hash_id").alias("item_id"),
            col("time_spent").alias("dwell"),
            when(log_entries.is_invalid_entry(), "quarantine")
            .otherwise("events")
            .alias("kind"),
            to_date("folder_hour").alias("day"),
        )

    def events(self) -> DataFrame:
        """Return the valid dwell events written so far."""
        return self._read("events").select(
            "folder_hour", "device_id", "hash_id", "item_id", "dwell"
        )

    def quarantine(self) -> DataFrame:
        """Return the lines and entries quarantined so far, with the reason in ``outcome``."""
        return self._read("quarantine").select(
            "folder_hour", "outcome", *log_entries.DIAGNOSTIC_COLUMNS
        )

    def _read(self, kind: str) -> DataFrame:
        reader = self.spark.read.schema(self._rows.schema)
        return reader.parquet(f"{self.folder}/rows").where(col("kind") == kind)

    def _writers(self) -> list[DataStreamWriter]:
        writer = self._rows.writeStream.format("parquet").partitionBy("kind", "day")
        return [
            writer.options(
                path=f"{self.folder}/rows",
                checkpointLocation=f"{self.folder}/checkpoint",
            )
        ]
