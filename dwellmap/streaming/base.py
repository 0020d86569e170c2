"""Base classes and late-data handling shared by all streaming jobs."""

import logging
from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dwellmap.sources.commits import ConcurrentRunError
from dwellmap.sources.state import Report, Run, StateStore

logger = logging.getLogger(__name__)

# Log files that arrive at least this long after the start of their partition hour are excluded.
LATENESS = timedelta(minutes=200)


def is_late(lateness: timedelta = LATENESS) -> Column:
    """Return a predicate for late-arriving log lines, independent of micro-batch boundaries."""
    return col("landed_at") >= col("folder_hour") + lit(lateness)


class StreamJob(ABC):
    """Base class for streaming jobs that resume from checkpoints after a restart."""

    def __init__(self, source: DataFrame):
        self.spark = source.sparkSession
        self.source = source

    @abstractmethod
    def _writers(self) -> list[DataStreamWriter]:
        """Return the job's stream writers, fully configured except for the trigger."""

    def start(self, every: timedelta) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger, polling for files until stopped."""
        return self._start(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def catch_up(self) -> None:
        """Process all currently available files in micro-batches, then stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        return [writer.trigger(**trigger).start() for writer in self._writers()]


class UpsertJob(StreamJob):
    """A streaming job that commits each micro-batch to a state store as one run.

    Spark replays interrupted batches and runs are idempotent, which gives exactly-once semantics.
    The checkpoint is kept under the store's root because neither is usable without the other.
    """

    name: str

    def __init__(self, source: DataFrame, store: StateStore):
        super().__init__(source)
        self.store = store

    @abstractmethod
    def _apply(self, run: Run, batch: DataFrame) -> Report | None:
        """Write one micro-batch's changes."""

    def _writers(self) -> list[DataStreamWriter]:
        writer = self.source.writeStream.foreachBatch(self._apply_once)
        return [
            writer.option(
                "checkpointLocation", f"{self.store.root}/streams/{self.name}"
            )
        ]

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        run_id = f"{self.name}-{batch_id}"
        apply_batch = partial(self._apply, batch=batch)
        try:
            self.store.run_once(run_id, apply_batch)
        except ConcurrentRunError as conflict:
            logger.warning("Repeating %s on the newer state: %s", run_id, conflict)
            self.store.run_once(run_id, apply_batch)
