"""Exact audience reports on readership, activity and dwell time."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, stddev_samp, when

from dwellmap.functions.base import guarded_ratio, is_finite
from dwellmap.functions.dwell import clamp_dwell
from dwellmap.functions.ids import is_present, item_id_prefix
from dwellmap.functions.times import (
    MIN_EPOCH_MILLIS,
    epoch_to_date,
    epoch_to_day,
    month_diff,
    month_of_day,
    to_epoch_millis,
)
from dwellmap.operators import filters
from dwellmap.operators.engagement import compute_dwell_totals
from dwellmap.operators.views import extract_views, restrict_to_cohort


def slice_dwell(
    events: DataFrame,
    app_name: str | None = None,
    categories: Collection[str] = (),
    platform: str | None = None,
    language: str | None = None,
) -> DataFrame:
    """Compute reader count and mean dwell per item, platform group and language group.

    All filters are optional; an empty filter keeps every row.
    """
    if app_name:
        events = filters.filter_app(events, app_name)
    events = filters.filter_category(events, categories)
    events = filters.filter_tenant(filters.filter_platform(events, platform), language)
    group_cols = {
        "platform_group": filters.platform_group(),
        "language_group": filters.language_group(),
    }
    views = extract_views(
        events.withColumns(group_cols).dropna(subset=list(group_cols)), *group_cols
    )
    return views.groupBy(*group_cols, "item_id").agg(
        count("*").alias("reader_count"), avg("dwell").alias("mean_dwell")
    )


def cohort_members(memberships: DataFrame) -> DataFrame:
    """Deduplicate by cohort and device, adding ``times_listed`` and an ``in_several`` cohorts flag."""
    members = (
        memberships.where(is_present("device_id"))
        .groupBy("cohort", "device_id")
        .agg(count("*").alias("times_listed"))
    )
    return members.withColumn(
        "in_several", count("*").over(Window.partitionBy("device_id")) > 1
    )


def compare_cohorts(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute each cohort's daily audience and the mean and stddev of clamped dwell per device."""
    views = extract_views(events, "folder_day").withColumn(
        "dwell", clamp_dwell("dwell")
    )
    # For small cohorts, Spark pushes the cohort filter down to the scan, but not the join.
    return (
        restrict_to_cohort(
            compute_dwell_totals(views, "device_id", "folder_day"), memberships
        )
        .join(cohort_members(memberships), "device_id")
        .groupBy("cohort", "folder_day")
        .agg(
            count("*").alias("device_count"),
            F.sum("view_count").alias("view_count"),
            avg("dwell_sum").alias("mean_device_dwell"),
            stddev_samp("dwell_sum").alias("stddev_device_dwell"),
        )
    )


def activity_by_period(events: DataFrame) -> DataFrame:
    """Count events, distinct devices and distinct items per day and month of device event time.

    Events are pre-aggregated by day and ID, then rolled up to months.
    """
    daily = (
        events.select(
            epoch_to_day("event_timestamp").alias("day"),
            col("device_id").alias("device"),
            item_id_prefix("hash_id").alias("item"),
        )
        .unpivot("day", ["device", "item"], "id_kind", "id")
        .groupBy("day", "id_kind", "id")
        .agg(count("*").alias("events"))
    )
    per_period = (
        daily.withColumn("month", month_of_day("day"))
        .unpivot(["id_kind", "id", "events"], ["day", "month"], "period_kind", "period")
        .groupBy("period_kind", "period", "id_kind", "id")
        .agg(F.sum("events").alias("events"))
    )
    return per_period.groupBy("period_kind", "period").agg(
        expr("sum(events) FILTER (WHERE id_kind = 'device')").alias("event_count"),
        expr("count(id) FILTER (WHERE id_kind = 'device')").alias("device_count"),
        expr("count(id) FILTER (WHERE id_kind = 'item')").alias("item_count"),
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Compute the distribution of event arrival lag, in days, for each daily partition."""
    lag_days = datediff("folder_day", epoch_to_date("event_timestamp")).alias(
        "lag_days"
    )
    counts = events.groupBy("folder_day", lag_days).agg(count("*").alias("event_count"))
    daily_total = F.sum("event_count").over(Window.partitionBy("folder_day"))
    return counts.withColumn("event_share", col("event_count") / daily_total)


def reader_tenure(events: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each device's first and last active day and its tenure.

    Only epoch-millisecond timestamps no later than ``run_time`` are used.
    """
    event_time = col("event_timestamp")
    is_valid_time = event_time.between(MIN_EPOCH_MILLIS, to_epoch_millis(run_time))
    device_days = (
        events.where(is_present("device_id") & is_valid_time)
        .groupBy("device_id", epoch_to_date(event_time).alias("day"))
        .agg(F.min(event_time).alias("earliest"), F.max(event_time).alias("latest"))
    )
    return device_days.groupBy("device_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        datediff(F.max("day"), F.min("day")).alias("tenure_days"),
        month_diff(F.max("latest"), F.min("earliest")).alias("tenure_months"),
        count("*").alias("active_days"),
    )


def category_dwell_profile(events: DataFrame) -> DataFrame:
    """Compute the ratio of time on cards to overall time per device and feed category.

    Equivalent to ``divide_maps`` on a device's two per-category sums, but kept in long format so
    that a device's categories need not fit in a single map value.
    """

    def sum_finite(col_name: str) -> Column:
        return F.sum(when(is_finite(col_name), col(col_name)))

    return (
        events.where("device_id IS NOT NULL AND category IS NOT NULL")
        .groupBy("device_id", "category")
        .agg(
            sum_finite("short_time").alias("short_sum"),
            sum_finite("overall_time_spent").alias("overall_sum"),
        )
        .where("short_sum IS NOT NULL AND overall_sum IS NOT NULL")
        .withColumn("ratio", guarded_ratio("short_sum", "overall_sum"))
    )
