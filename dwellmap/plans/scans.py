"""Read processed events for analysis, for selected days or across a storage migration."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from dwellmap.operators.filters import filter_app
from dwellmap.sources.calendar import resolve_scan_days
from dwellmap.sources.events import EventSource, CutoverEventSource

# Processed events land in a daily partition up to this many days late.
PADDING_DAYS = 3


def scan_event_days(
    events: EventSource,
    days: Iterable[date],
    today: date,
    padding_days: int = PADDING_DAYS,
    outages: Iterable[date] = (),
) -> DataFrame:
    """Read events for the given days plus trailing padding days, excluding outage days."""
    return events.read(resolve_scan_days(days, today, padding_days, outages))


def scan_routed_history(
    legacy: EventSource, current: EventSource, cutover: date
) -> DataFrame:
    """Read all events, routing each day to the legacy or current source based on ``cutover``.

    Secondary apps are excluded where identifiable. ``source_root`` records each row's source.
    """
    return filter_app(CutoverEventSource(legacy, current, cutover).read()).drop(
        "app_recorded"
    )
