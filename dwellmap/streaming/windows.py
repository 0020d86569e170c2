"""Windowed aggregations over the log stream, emitted once the allowed lateness has elapsed.

Windows close based on an arrival-time clock: the latest arrival time of any file read so far.
Folder hours never advance this clock, so each window is written once if files are read in arrival
order. If an on-time line is read after its window has closed, the window is recomputed and
reported as amended, whereas a watermark would silently drop the line.
"""

from abc import abstractmethod
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from dwellmap.functions.dwell import clamp_dwell
from dwellmap.functions.times import as_utc, time_literal
from dwellmap.operators.keyed import union_all
from dwellmap.operators.views import aggregate_max_dwell
from dwellmap.sources.calendar import ScoringSchedule, hours_of_day
from dwellmap.sources.state import Report, Run, StateStore, StateTable, timed_run_id
from dwellmap.streaming.base import LATENESS, UpsertJob, is_late
from dwellmap.streaming.hourly import LogBatch, counted_views, group_hours_by_day

HOURLY_VIEWS = StateTable(
    "hourly_views",
    ("folder_hour", "device_id", "item_id"),
    ("folder_hour timestamp_ntz", "device_id string", "item_id string", "dwell double"),
)
SLIDING_DWELL = StateTable(
    "sliding_dwell",
    ("last_hour", "item_id"),
    (
        "last_hour timestamp_ntz",
        "item_id string",
        "reader_count bigint",
        "mean_dwell double",
    ),
)


class WindowedLogJob(UpsertJob):
    """Writes closed windows to ``table`` in a dedicated store, and late lines to a separate sink.

    A window is identified by its last hour and never crosses midnight. Each batch reports the
    ``clock``, the non-empty ``open_windows``, and the ``amended_windows``.
    """

    table: StateTable
    window_hours = 1

    def __init__(self, lines: DataFrame, folder: str, lateness: timedelta = LATENESS):
        super().__init__(lines, StateStore(lines.sparkSession, folder))
        self.lateness = lateness

    @abstractmethod
    def _summarise(self, views: DataFrame) -> DataFrame:
        """Build the output rows from hourly views tagged with their window's ``last_hour``."""

    def result(self) -> DataFrame:
        """Return the results of all closed windows."""
        return self.store.read(self.table)

    def late_lines(self) -> DataFrame:
        """Return the lines excluded for exceeding the allowed lateness."""
        return self.spark.read.schema(self.source.schema).parquet(
            f"{self.store.root}/late"
        )

    def close_through(self, hour: datetime) -> None:
        """Process the backlog, mark the log complete through ``hour``, and flush its windows.

        This includes every window containing ``hour``. Newer files close windows automatically,
        so this is only needed when the log has ended or is idle.
        """
        self.catch_up()
        clock = as_utc(hour) + timedelta(hours=self.window_hours - 1) + self.lateness
        self.store.run_once(
            timed_run_id("close", hour), lambda run: self._advance(run, clock, [])
        )

    def _writers(self) -> list[DataStreamWriter]:
        writer = self.source.where(is_late(self.lateness)).writeStream
        root = self.store.root
        writer = writer.options(
            path=f"{root}/late", checkpointLocation=f"{root}/streams/late"
        )
        return [*super()._writers(), writer.format("parquet")]

    def _apply(self, run: Run, batch: DataFrame) -> Report:
        log_batch = LogBatch(batch, self.lateness)
        if log_batch.hours:
            log_batch.count_views(run)
        return log_batch.report | self._advance(
            run, log_batch.last_landed or datetime.min, log_batch.hours
        )

    def _advance(
        self, run: Run, clock: datetime, hours: Collection[datetime]
    ) -> Report:
        """Track the windows affected by ``hours``, advance the clock, and write those now due."""
        prev_report = self.store.latest().report
        prev_clock = datetime.fromisoformat(
            prev_report.get("clock", datetime.min.isoformat())
        )
        clock = max(clock, prev_clock)
        pending = set(map(datetime.fromisoformat, prev_report.get("open_windows", [])))
        for hour in hours:
            pending.update(
                hours_of_day(hour.date())[hour.hour : hour.hour + self.window_hours]
            )
        due = {window for window in pending if window + self.lateness <= clock}
        if due:
            day_views = [
                self._in_windows(run, *group)
                for group in group_hours_by_day(due).items()
            ]
            run.upsert(self.table, self._summarise(union_all(day_views)))
        amended = (window for window in due if window + self.lateness <= prev_clock)
        return {
            "clock": clock.isoformat(),
            "open_windows": sorted(window.isoformat() for window in pending - due),
            "amended_windows": sorted(window.isoformat() for window in amended),
        }

    def _in_windows(self, run: Run, day: date, last_hours: list[int]) -> DataFrame:
        """Explode a day's counted views into one row per requested window containing the view."""
        hours = {
            last - offset for last in last_hours for offset in range(self.window_hours)
        }
        windows = explode(sequence("hour", col("hour") + self.window_hours - 1))
        views = counted_views(run, day, hours).withColumn("last", windows)
        last_hour = time_literal(hours_of_day(day)[0]) + lit(timedelta(hours=1)) * col(
            "last"
        )
        return views.where(col("last").isin(last_hours)).withColumn(
            "last_hour", last_hour
        )


class HourlyViews(WindowedLogJob):
    """Computes the maximum dwell per device, item and hour."""

    name = "stream-hourly-views"
    table = HOURLY_VIEWS

    def _summarise(self, views: DataFrame) -> DataFrame:
        return views.withColumnRenamed("last_hour", "folder_hour")


class SlidingDwell(WindowedLogJob):
    """Computes reader count and mean clamped dwell per item over the sliding scoring window."""

    name = "stream-sliding-dwell"
    table = SLIDING_DWELL
    window_hours = ScoringSchedule.window_hours

    def _summarise(self, views: DataFrame) -> DataFrame:
        per_item = aggregate_max_dwell(views, "last_hour").groupBy(
            "last_hour", "item_id"
        )
        return per_item.agg(
            count("*").alias("reader_count"),
            avg(clamp_dwell("dwell")).alias("mean_dwell"),
        )
