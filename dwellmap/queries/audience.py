"""Audience queries: slices, cohorts, activity and reach."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import audience, retention, sketches
from dwellmap.plans import cohorts
from dwellmap.queries.common import MAIN_COHORT, RUN_TIME, load_all_views
from dwellmap.runtime import new_scratch_path
from dwellmap.sources.state import DEVICE_CLUSTERS
from dwellmap.sources.tables import Tables

GENERAL_FEEDS = ("my_feed", "top_stories", "trending")


def audience_slice_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Return reader count and mean dwell by item, platform and language for main app feeds."""
    return audience.slice_dwell(
        Tables(spark, folder).events.read(), "main", GENERAL_FEEDS
    )


def sample_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a cohort of engaged readers, save it for training and return its engaged views."""
    return cohorts.sample_cohort(
        load_all_views(Tables(spark, folder)), new_scratch_path(spark, "cohort")
    )


def top_up_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the main cohort's churned members with random active readers, preserving its size."""
    tables = Tables(spark, folder)
    path = new_scratch_path(spark, "cohort")
    return cohorts.top_up_cohort(
        tables.cohort_listings, MAIN_COHORT, tables.events, RUN_TIME.date(), path
    )


def compare_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return experiment metrics: daily audience size and dwell per reader for each cohort."""
    tables = Tables(spark, folder)
    return audience.compare_cohorts(tables.events.read(), tables.cohort_listings)


def reader_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each day's readers retained on each later day, per cohort."""
    tables = Tables(spark, folder)
    return retention.reader_retention(tables.events.read(), tables.cohort_listings)


def activity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, readers and items by day and month, handling mixed device timestamp units."""
    return audience.activity_by_period(Tables(spark, folder).events.read())


def event_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of event arrival lag in days, used to size partition scan padding."""
    return audience.arrival_lag(Tables(spark, folder).events.read())


def reader_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reader's first and last active day, tenure and number of active days."""
    return audience.reader_tenure(Tables(spark, folder).events.read(), RUN_TIME)


def category_dwell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of dwell time spent on cards rather than stories, per reader and feed."""
    return audience.category_dwell_profile(Tables(spark, folder).events.read())


def approx_article_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct readers per item. Cheap enough to run over the full history."""
    return sketches.estimate_article_reach(Tables(spark, folder).events.read())


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail dwell quantiles per item, for evaluating caps and thresholds."""
    return sketches.estimate_dwell_quantiles(load_all_views(Tables(spark, folder)))


def approx_active_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active readers per segment over rolling 1-, 7- and 14-day windows."""
    tables = Tables(spark, folder)
    return sketches.estimate_active_readers(
        tables.events.read(), tables.stored(DEVICE_CLUSTERS)
    )
