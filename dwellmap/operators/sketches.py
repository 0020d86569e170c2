"""Approximate reports built on sketches, whose size does not grow with the input row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
)

from dwellmap.functions.ids import is_present
from dwellmap.operators.segments import attach_cluster
from dwellmap.operators.views import with_item_id

# HyperLogLog precision (log2 of the bucket count). Standard error is 1.6% at 12 and 0.8% at 14.
ITEM_SKETCH_BITS = 12
SEGMENT_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_article_reach(events: DataFrame) -> DataFrame:
    """Return each item's exact ``event_count`` and approximate distinct reader count."""
    reads = with_item_id(events.where(is_present("device_id") & isnotnull("hash_id")))
    reader_estimate = hll_sketch_estimate(hll_sketch_agg("device_id", ITEM_SKETCH_BITS))
    return reads.groupBy("item_id").agg(
        count("*").alias("event_count"), reader_estimate.alias("reader_estimate")
    )


def estimate_dwell_quantiles(
    views: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each item's exact ``view_count`` and approximate dwell percentiles, e.g. ``p50``."""
    quantiles = percentile_approx(
        "dwell", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return views.groupBy("item_id").agg(
        count("*").alias("view_count"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def estimate_active_readers(
    events: DataFrame, clusters: DataFrame, window_days: Sequence[int] = (1, 7, 14)
) -> DataFrame:
    """Estimate distinct readers per day and stored cluster over each trailing window.

    Sketches are built once per day, then unioned across the days in each window.
    """
    visits = (
        events.where(is_present("device_id"))
        .select("folder_day", "device_id")
        .distinct()
    )
    daily = (
        attach_cluster(visits, clusters, "left")
        .groupBy("folder_day", "cluster_no")
        .agg(hll_sketch_agg("device_id", SEGMENT_SKETCH_BITS).alias("sketch"))
        .withColumn("age", expr(f"explode(sequence(0, {max(window_days) - 1}))"))
    )
    reader_estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL), true))"
        ).alias(f"readers_{days}d")
        for days in window_days
    ]
    return (
        daily.groupBy(date_add("folder_day", "age").alias("folder_day"), "cluster_no")
        .agg(F.min("age").alias("days_idle"), *reader_estimates)
        .where("days_idle = 0")
        .drop("days_idle")
    )
