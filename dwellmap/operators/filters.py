"""Audience filters. Unless noted otherwise, omitting an argument keeps all rows."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from dwellmap.functions.ids import hash_bucket
from dwellmap.functions.times import to_epoch_millis
from dwellmap.operators.keyed import distinct_keys, lookup
from dwellmap.runtime import materialize

# Tenant values that identify the Hindi edition in events.
HINDI_TENANTS = ("hi", "HINDI", "Hindi", "hindi")

# Maps each accepted language argument to its language group.
LANGUAGE_GROUPS = {"hi": "hi", "HINDI": "hi", "en": "en", "ENGLISH": "en"}

PLATFORM_GROUPS = ("ANDROID", "IOS")

# Apps whose events are excluded unless explicitly requested.
SECONDARY_APPS = ("mini", "crux")

# Views lasting at least this many seconds are treated as an idle screen.
IDLE_SCREEN_SECONDS = 58.0


def platform_group() -> Column:
    """Return ``ANDROID`` for an exact match, ``IOS`` for any other platform, or null if null."""
    is_android = col("platform") == "ANDROID"
    return when(is_android, "ANDROID").when(~is_android, "IOS")


def language_group() -> Column:
    """Return ``hi`` for the Hindi edition, ``en`` for any other, or null if the tenant is null."""
    is_hindi = col("tenant").isin(*HINDI_TENANTS)
    return when(is_hindi, "hi").when(~is_hindi, "en")


def filter_platform(events: DataFrame, platform: str | None = None) -> DataFrame:
    """Filter events to one platform group; an unrecognized value keeps all rows."""
    if platform not in PLATFORM_GROUPS:
        return events
    is_android = col("platform") == "ANDROID"
    return events.where(is_android if platform == "ANDROID" else ~is_android)


def filter_tenant(events: DataFrame, language: str | None = None) -> DataFrame:
    """Filter events to one language group; an unrecognized value keeps all rows."""
    if language not in LANGUAGE_GROUPS:
        return events
    is_hindi = col("tenant").isin(*HINDI_TENANTS)
    return events.where(is_hindi if LANGUAGE_GROUPS[language] == "hi" else ~is_hindi)


def filter_category(events: DataFrame, categories: Collection[str] = ()) -> DataFrame:
    """Filter events to the given feed categories, if any."""
    return events.where(col("category").isin(*categories)) if categories else events


def filter_app(events: DataFrame, app_name: str | None = None) -> DataFrame:
    """Filter events to one app, or by default to any non-null app not in ``SECONDARY_APPS``.

    Events from a source root that never recorded the app are always kept.
    """
    if "app_name" not in events.columns:
        return events
    app = col("app_name")
    condition = app == app_name if app_name else ~app.isin(*SECONDARY_APPS)
    if "app_recorded" in events.columns:
        condition = condition | ~col("app_recorded")
    return events.where(condition)


def filter_event_time(
    events: DataFrame, after: datetime, before: datetime
) -> DataFrame:
    """Keep events whose ``event_timestamp`` (epoch millis) is strictly between the two times."""
    timestamp = col("event_timestamp")
    return events.where(
        (timestamp > to_epoch_millis(after)) & (timestamp < to_epoch_millis(before))
    )


def filter_dwell_outliers(
    views: DataFrame, threshold: float = IDLE_SCREEN_SECONDS
) -> DataFrame:
    """Keep views with dwell below ``threshold``; longer ones are unlikely to be real reading."""
    return views.where(col("dwell") < threshold)


def filter_hash_buckets(
    df: DataFrame, min_bucket: int, max_bucket: int, allow_list: Collection[str] = ()
) -> DataFrame:
    """Keep devices in the inclusive bucket range or on the allow-list, adding ``hash_bucket``.

    Hashing is much more expensive than reading a row, so it is done once per device.
    """
    devices = distinct_keys(df, "device_id")
    buckets = materialize(
        devices.withColumn("hash_bucket", hash_bucket("device_id")), "buckets"
    )
    is_selected = col("hash_bucket").between(min_bucket, max_bucket) | col(
        "device_id"
    ).isin(list(allow_list))
    selected_devices = buckets.where(is_selected)
    # When few devices are selected, Spark pushes the semi join down to the scan, unlike the join.
    return lookup(df, selected_devices, "device_id").join(selected_devices, "device_id")
