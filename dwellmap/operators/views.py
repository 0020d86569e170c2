"""Build and filter views: one row per device and item, with the maximum dwell time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from dwellmap.functions.base import is_finite
from dwellmap.functions.dwell import dwell_rating, is_rated
from dwellmap.functions.ids import is_present, item_id_prefix, item_id_trim
from dwellmap.operators.filters import filter_app, filter_tenant
from dwellmap.operators.keyed import join_key_aggregates, lookup
from dwellmap.operators.log_entries import (
    TRAINING_RANGE,
    DwellRange,
    filter_valid_views,
)


def aggregate_max_dwell(reads: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate reads into views, taking the maximum dwell per device, item and ``group_cols``.

    Reads are partially aggregated before the shuffle, and the grouping key includes both ids, so
    neither a live story nor a very active device causes skew.
    """
    return reads.groupBy(*group_cols, "device_id", "item_id").agg(
        F.max("dwell").alias("dwell")
    )


def with_item_id(df: DataFrame) -> DataFrame:
    """Add an ``item_id`` column to processed events or catalog rows."""
    return df.withColumn("item_id", item_id_prefix("hash_id"))


def extract_reads(events: DataFrame) -> DataFrame:
    """Keep processed events with both ids and a finite time, adding ``item_id`` and ``dwell``."""
    is_valid = (
        isnotnull("device_id") & isnotnull("hash_id") & is_finite("overall_time_spent")
    )
    return with_item_id(events.where(is_valid)).withColumnRenamed(
        "overall_time_spent", "dwell"
    )


def extract_views(events: DataFrame, *group_cols: str) -> DataFrame:
    """Extract views from processed events."""
    return aggregate_max_dwell(extract_reads(events), *group_cols)


def extract_history_reads(events: DataFrame) -> DataFrame:
    """Extract the reads eligible for training: those from the main apps' non-Hindi editions."""
    return extract_reads(filter_tenant(filter_app(events), "en"))


def extract_history_views(events: DataFrame) -> DataFrame:
    """Extract views from the main apps' non-Hindi editions."""
    return aggregate_max_dwell(extract_history_reads(events))


def raw_views(lines: DataFrame, dwell_range: DwellRange = TRAINING_RANGE) -> DataFrame:
    """Extract views from raw log lines, skipping malformed and out-of-range records."""
    return aggregate_max_dwell(filter_valid_views(lines, dwell_range))


def compute_implicit_ratings(events: DataFrame) -> DataFrame:
    """Compute the maximum implicit ``rating`` per known device and item from card dwell time."""
    rated = filter_app(events).where(is_present("device_id") & is_rated("short_time"))
    return rated.groupBy("device_id", item_id_trim("hash_id").alias("item_id")).agg(
        F.max(dwell_rating("short_time")).alias("rating")
    )


def union_views(history: DataFrame, today: DataFrame) -> DataFrame:
    """Union both sets of views, tagged by ``origin``, without deduplicating device-item pairs."""
    return history.select(lit("history").alias("origin"), "*").unionByName(
        today.withColumn("origin", lit("today"))
    )


def restrict_to_items(views: DataFrame, items: DataFrame) -> DataFrame:
    """Filter views to the given items."""
    return lookup(views, items, "item_id")


def restrict_to_cohort(views: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter views to the cohort's devices, ignoring blank and duplicate ids in the cohort."""
    return lookup(views, cohort.where(is_present("device_id")), "device_id")


def exclude_cohort(views: DataFrame, cohort: DataFrame) -> DataFrame:
    """Drop views from the cohort's devices; the complement of ``restrict_to_cohort``."""
    cohort_ids = cohort.where(is_present("device_id")).select("device_id").distinct()
    return join_key_aggregates(views, cohort_ids, "device_id", "left_anti")


def restrict_to_returning(
    views: DataFrame, earlier_events: DataFrame, items: DataFrame
) -> DataFrame:
    """Filter views to devices that read at least one of ``items`` in ``earlier_events``."""
    return lookup(
        views,
        restrict_to_items(extract_history_reads(earlier_events), items),
        "device_id",
    )


def get_new_or_longer_views(views: DataFrame, existing_views: DataFrame) -> DataFrame:
    """Return views that are new or longer than in ``existing_views``, with ``previous_dwell``."""
    join_keys = [name for name in views.columns if name != "dwell"]
    previous = existing_views.select(*join_keys, col("dwell").alias("previous_dwell"))
    joined = views.join(previous, join_keys, "left")
    return joined.where("previous_dwell IS NULL OR dwell > previous_dwell")


def head_views(views: DataFrame, count: int = 1) -> DataFrame:
    """Return the first ``count`` views in id order, as a deterministic preview."""
    return views.orderBy("device_id", "item_id", "dwell").limit(count)
