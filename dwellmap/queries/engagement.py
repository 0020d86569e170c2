"""Engagement queries: article dwell statistics and high-dwell views."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dwellmap.operators import engagement
from dwellmap.operators.keyed import union_all
from dwellmap.plans.popularity import add_popularity_days
from dwellmap.queries.common import RUN_TIME, load_all_views
from dwellmap.sources.events import CachedEventSource
from dwellmap.sources.tables import Tables


def article_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's mean dwell, smoothed mean dwell and engagement threshold."""
    return engagement.compute_item_popularity(
        load_all_views(Tables(spark, folder))
    ).select(
        "item_id",
        "view_count",
        "dwell_sum",
        expr("dwell_sum / view_count").alias("mean_dwell"),
        "smoothed_mean",
        (engagement.ENGAGEMENT_FACTOR * col("smoothed_mean")).alias("engaged_above"),
    )


def popularity_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily running totals per item.

    The first run stores totals for completed days; the second incrementally adds the rest.
    """
    tables = Tables(spark, folder)
    events = CachedEventSource(tables.events)
    store = tables.empty_state()
    today = RUN_TIME.date()
    runs = [
        add_popularity_days(events, store, end_date)
        for end_date in (today - timedelta(days=1), max([today, *events.days()]))
    ]
    return union_all([run.output("by_day") for run in runs])


def engaged_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return views whose dwell exceeds 2.5 times the item's smoothed mean dwell."""
    return engagement.engaged_views(load_all_views(Tables(spark, folder)))


def interested_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return all views, flagging those above the item's unsmoothed mean dwell as interested."""
    return engagement.flag_interest(load_all_views(Tables(spark, folder)))
