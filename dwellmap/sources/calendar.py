"""Select the daily and hourly partitions for a run. The run time is always passed explicitly."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from dwellmap.functions.times import EPOCH, as_utc


def lookback_days(today: date, count: int) -> list[date]:
    """Return the ``count`` full days before ``today``, oldest first."""
    return [today - timedelta(days=offset) for offset in range(count, 0, -1)]


def resolve_scan_days(
    requested: Iterable[date],
    today: date,
    padding: int = 0,
    outages: Iterable[date] = (),
) -> list[date]:
    """Return the sorted, deduplicated days to scan, excluding outage days.

    ``padding`` adds up to that many days after the latest requested day to capture late-arriving
    rows. Only completed days are added.
    """
    days = set(requested)
    if days:
        padding_days = [
            max(days) + timedelta(days=offset) for offset in range(1, padding + 1)
        ]
        days.update(day for day in padding_days if day < today)
    return sorted(days.difference(outages))


def hours_of_day(day: date, hours: Iterable[int] = ()) -> list[datetime]:
    """Return the start times of the given hours of a day, or of all 24 if ``hours`` is empty."""
    return [
        datetime.combine(day, time(hour)) for hour in sorted(set(hours)) or range(24)
    ]


@dataclass(frozen=True)
class ScoringSchedule:
    """The scoring job's schedule and the hourly partitions each run reads.

    A run reads ``window_hours`` partitions, ending with the hour that contains the run time minus
    ``lag``. The window never crosses midnight. Runs are numbered by intervals since the Unix epoch.
    """

    interval: timedelta = timedelta(minutes=30)
    lag: timedelta = timedelta(minutes=20)
    window_hours: int = 3

    def recent_hours(self, run_time: datetime) -> list[datetime]:
        """Return the hourly partitions in a run's window."""
        window_end = as_utc(run_time) - self.lag
        return hours_of_day(
            window_end.date(), range(window_end.hour + 1)[-self.window_hours :]
        )

    def run_numbers(self, start: datetime, end: datetime) -> range:
        """Return the numbers of the runs scheduled from ``start`` to ``end``, inclusive."""
        start, end = as_utc(start), as_utc(end)
        return range(
            -((EPOCH - start) // self.interval), (end - EPOCH) // self.interval + 1
        )

    def run_time(self, run_number: int) -> datetime:
        """Return the scheduled time of the given run."""
        return EPOCH + run_number * self.interval
