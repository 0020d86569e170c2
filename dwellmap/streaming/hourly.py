"""State for the hourly views already counted from a log stream.

Lateness depends only on the line itself, and files may be read in any order. Any hour can therefore
still receive lines, so views are never evicted from state. Each day's views are stored in a
separate table, and a batch reads only the hours it affects.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, when

from dwellmap.operators.keyed import union_all
from dwellmap.operators.log_entries import SCORING_RANGE, filter_valid_views
from dwellmap.operators.views import get_new_or_longer_views, aggregate_max_dwell
from dwellmap.sources.state import Run, Snapshot, StateTable
from dwellmap.streaming.base import is_late

VIEW_COLUMNS = (
    "device_id string",
    "item_id string",
    "dwell double",
    "previous_dwell double",
)


def daily_views_table(day: date) -> StateTable:
    """Return the state table for one day's counted views, keyed by ``hour``, device and item."""
    return StateTable(
        f"views_{day}", ("hour", "device_id", "item_id"), ("hour int", *VIEW_COLUMNS)
    )


def group_hours_by_day(hours: Collection[datetime]) -> dict[date, list[int]]:
    """Group hourly timestamps into a mapping from date to sorted hours of the day."""
    days = sorted({hour.date() for hour in hours})
    return {
        day: sorted(hour.hour for hour in hours if hour.date() == day) for day in days
    }


def counted_views(state: Snapshot, day: date, hours: Collection[int]) -> DataFrame:
    """Read the views already counted for the given hours of a day."""
    return state.read(daily_views_table(day)).where(col("hour").isin(list(hours)))


class LogBatch:
    """A micro-batch of log lines, with the ``hours`` of on-time lines and the last arrival time."""

    def __init__(self, lines: DataFrame, lateness: timedelta):
        late_condition = is_late(lateness)
        line_count, late_count, self.last_landed, self.hours = lines.agg(
            count("*"),
            count_if(late_condition),
            F.max("landed_at"),
            collect_set(when(~late_condition, col("folder_hour"))),
        ).first()
        self.report = {"line_count": line_count, "late_lines": late_count}
        self._in_time = lines.where(~late_condition)

    def count_views(self, run: Run) -> DataFrame:
        """Upsert views that are new or have a longer dwell; return them with ``previous_dwell``."""
        daily_updates = []
        for day, hours in group_hours_by_day(self.hours).items():
            lines = self._in_time.where(col("folder_hour").cast("date") == day)
            reads = filter_valid_views(lines, SCORING_RANGE)
            views = aggregate_max_dwell(
                reads.withColumn("hour", F.hour("folder_hour")), "hour"
            )
            updates = get_new_or_longer_views(views, counted_views(run, day, hours))
            daily_updates.append(run.upsert(daily_views_table(day), updates))
        return union_all(daily_updates)
