"""Cumulative popularity totals per article, updated incrementally by day."""

from datetime import date

from pyspark.sql.functions import max_by

from dwellmap.operators.engagement import compute_popularity_by_day
from dwellmap.operators.views import extract_views
from dwellmap.sources.events import EventSource
from dwellmap.sources.state import Report, Run, Snapshot, StateStore, StateTable

DAILY_POPULARITY = StateTable(
    "daily_popularity",
    ("item_id",),
    ("item_id string", "folder_day date", "total_dwell double", "total_count bigint"),
)


def add_popularity_days(
    events: EventSource, store: StateStore, end_date: date
) -> Snapshot:
    """Add unprocessed days up to and including ``end_date`` to the stored totals.

    The store tracks each processed day, so late-arriving days are included and none is read or
    added twice. The running totals after each day are saved as the run output ``by_day``.
    """
    days_by_run_id = {
        f"popularity-{day}": day for day in events.days() if day <= end_date
    }
    pending_ids = store.unfinished(list(days_by_run_id))
    days = [days_by_run_id[run_id] for run_id in pending_ids]

    def add_days(run: Run) -> Report:
        daily_views = extract_views(events.read(days), "folder_day")
        by_day = run.keep(
            "by_day", compute_popularity_by_day(daily_views, run.read(DAILY_POPULARITY))
        )
        latest_aggs = [
            max_by(name, "folder_day").alias(name)
            for name in ("folder_day", "total_dwell", "total_count")
        ]
        run.upsert(DAILY_POPULARITY, by_day.groupBy("item_id").agg(*latest_aggs))
        return {"days": [day.isoformat() for day in days]}

    *earlier_ids, run_id = pending_ids or ["popularity-of-no-day"]
    return store.run_once(run_id, add_days, also_covers=earlier_ids)
