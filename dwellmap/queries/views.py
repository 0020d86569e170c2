"""Queries that aggregate events into views."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import filters, sampling, views
from dwellmap.plans.exports import export_view_matrix
from dwellmap.queries.common import (
    LOOKBACK_START,
    RUN_TIME,
    load_all_views,
    load_recent_activity,
)
from dwellmap.runtime import new_scratch_path
from dwellmap.sources.tables import Tables

# The rollout's hash bucket range, and the devices included regardless of their bucket.
ROLLOUT_BUCKETS = (6, 29)
ROLLOUT_ALLOW_LIST = ("00000000-0000-0000-0000-000000000000",)


def history_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return views across all days for the main apps' non-Hindi editions."""
    return views.extract_history_views(Tables(spark, folder).events.read())


def training_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible training views from three days of processed events and today's raw log."""
    return load_recent_activity(Tables(spark, folder)).views()


def returning_reader_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return training views for devices active a week ago, excluding idle-screen dwell outliers."""
    return filters.filter_dwell_outliers(
        load_recent_activity(Tables(spark, folder)).returning_views()
    )


def head_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10 engaged training views by ID, to preview the input before a long fit."""
    return views.head_views(
        load_recent_activity(Tables(spark, folder)).engaged(), count=10
    )


def rated_views(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an implicit rating of up to 5 per device and item from time spent on its card."""
    return views.compute_implicit_ratings(Tables(spark, folder).events.read())


def event_time_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last three days of views by device event time, regardless of arrival partition."""
    events = Tables(spark, folder).events.read()
    return views.extract_views(
        filters.filter_event_time(events, LOOKBACK_START, RUN_TIME)
    )


def bucket_slice_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return all views for devices in the staged rollout's stable hash buckets or allow list."""
    all_views = load_all_views(Tables(spark, folder))
    return filters.filter_hash_buckets(all_views, *ROLLOUT_BUCKETS, ROLLOUT_ALLOW_LIST)


def split_views(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split all views into four equally weighted chunks."""
    return sampling.split_views(load_all_views(Tables(spark, folder)), chunk_count=4)


def encode_view_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Export all views as a sparse integer matrix, then decode it using its index tables."""
    matrix = export_view_matrix(
        load_all_views(Tables(spark, folder)), new_scratch_path(spark, "matrix")
    )
    return matrix.decoded().select(
        "device_id", "item_id", "device_index", "item_index", "dwell"
    )
