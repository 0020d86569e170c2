"""Daily reader retention per experiment cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
)

from dwellmap.functions.ids import is_present
from dwellmap.functions.times import day_diff, day_text
from dwellmap.operators.audience import cohort_members
from dwellmap.runtime import materialize


def reader_retention(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute retention per cohort, ``start_day`` and later ``return_day`` with any activity.

    Devices in no cohort are grouped under a null cohort. Days are ``yyyy/MM/dd`` strings. Devices
    with the same set of active days are pre-aggregated before exploding into day pairs. Each set
    is bounded by the number of calendar days, regardless of the device's event count.
    """
    active = events.where(is_present("device_id")).groupBy("device_id")
    active = active.agg(sort_array(collect_set("folder_day")).alias("days"))
    grouped = active.join(cohort_members(listings), "device_id", "left").groupBy(
        "cohort", "days"
    )
    pair_counts = (
        grouped.count()
        .select(
            "cohort", "count", "days", posexplode("days").alias("place", "start_day")
        )
        .withColumn("return_day", expr("explode(slice(days, place + 1, size(days)))"))
        .groupBy("cohort", "start_day", "return_day")
        .agg(F.sum("count").alias("devices"))
    )
    pair_counts = materialize(pair_counts, "retention")
    active_days = pair_counts.agg(collect_set("start_day")).scalar()
    counts_by_return_day = map_from_entries(
        collect_list(struct("return_day", "devices"))
    )
    retention_counts = (
        pair_counts.groupBy("cohort", "start_day")
        .agg(counts_by_return_day.alias("devices"))
        .withColumn("calendar", active_days)
        .withColumn("return_day", explode("calendar"))
        .where("return_day > start_day")
        .select(
            "cohort",
            day_text("start_day").alias("start_day"),
            day_text("return_day").alias("return_day"),
            expr("devices[start_day]").alias("device_count"),
            expr("coalesce(devices[return_day], 0)").alias("returned_count"),
        )
    )
    return retention_counts.select(
        "cohort",
        "start_day",
        "return_day",
        day_diff("return_day", "start_day").alias("days_later"),
        "device_count",
        "returned_count",
        expr("returned_count / device_count").alias("retention"),
    )
