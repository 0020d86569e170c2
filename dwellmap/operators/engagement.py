"""Per-item dwell statistics and detection of engaged views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, isnotnull, lit

from dwellmap.operators.keyed import join_key_aggregates


@dataclass(frozen=True)
class Prior:
    """Pseudo-observations that smooth the mean dwell when there are few real views."""

    dwell_sum: float
    view_count: int = 1


POPULARITY_PRIOR = Prior(7.0)

# A view is engaged if its dwell exceeds this multiple of the item's smoothed mean dwell.
ENGAGEMENT_FACTOR = 2.5

# Number of item hash buckets (a power of two). Bounds the broadcast of minimum thresholds.
FLOOR_GROUPS = 65_536


def compute_dwell_totals(views: DataFrame, *key: str) -> DataFrame:
    """Aggregate views into ``dwell_sum`` and ``view_count`` by key."""
    return views.groupBy(*key).agg(
        F.sum("dwell").alias("dwell_sum"), F.count("*").alias("view_count")
    )


def compute_item_mean_dwell(views: DataFrame) -> DataFrame:
    """Compute each item's unsmoothed ``mean_dwell``."""
    return views.groupBy("item_id").agg(avg("dwell").alias("mean_dwell"))


def update_popularity(
    deltas: DataFrame,
    previous_totals: DataFrame | None = None,
    prior: Prior = POPULARITY_PRIOR,
) -> DataFrame:
    """Add ``compute_dwell_totals`` output to each item's previous totals, or else to the prior.

    Adds the columns ``total_dwell``, ``total_count`` and their ratio, ``smoothed_mean``.
    """
    dwell = lit(prior.dwell_sum)
    count = lit(prior.view_count)
    if previous_totals is not None:
        previous_totals = previous_totals.select(
            "item_id", "total_dwell", "total_count"
        )
        deltas = deltas.join(previous_totals, "item_id", "left")
        dwell = coalesce("total_dwell", dwell)
        count = coalesce("total_count", count)
    return deltas.withColumns(
        {
            "total_dwell": dwell + col("dwell_sum"),
            "total_count": count + col("view_count"),
        }
    ).withColumn("smoothed_mean", expr("total_dwell / total_count"))


def compute_item_popularity(
    views: DataFrame,
    previous_totals: DataFrame | None = None,
    prior: Prior = POPULARITY_PRIOR,
) -> DataFrame:
    """Compute the totals and smoothed mean dwell of each viewed item."""
    return update_popularity(
        compute_dwell_totals(views, "item_id"), previous_totals, prior
    )


def compute_popularity_by_day(
    daily_views: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute each item's running totals through every ``folder_day`` on which it was viewed."""
    cumulative_window = Window.partitionBy("item_id").orderBy("folder_day")
    running_totals = compute_dwell_totals(
        daily_views, "item_id", "folder_day"
    ).withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("dwell_sum", "view_count")
        }
    )
    return update_popularity(running_totals, previous_totals).drop(
        "dwell_sum", "view_count"
    )


def _prefilter_by_min_threshold(
    views: DataFrame, thresholds: DataFrame, key: list[str]
) -> DataFrame:
    """Keep views above the minimum threshold of their hash bucket; the rest cannot be engaged.

    The thresholds table grows with the catalog, but one minimum per bucket can always be broadcast.
    """
    # Spark reuses the views' shuffle only if every branch has the same filters. So drop null keys
    # here as the join does, and bucket with a bitmask, since modulo would add a null check.
    for name in key:
        thresholds = thresholds.where(isnotnull(name))
    bucket = F.hash(*key).bitwiseAND(FLOOR_GROUPS - 1).alias("_group")
    min_thresholds = thresholds.groupBy(bucket).agg(F.min("threshold").alias("_floor"))
    joined = views.select("*", bucket).join(broadcast(min_thresholds), "_group")
    return joined.where("dwell > _floor").select(views.columns)


def engaged_views(
    views: DataFrame,
    *per: str,
    among: DataFrame | None = None,
    factor: float = ENGAGEMENT_FACTOR,
    prior: Prior = POPULARITY_PRIOR,
) -> DataFrame:
    """Return views whose dwell exceeds ``threshold``: ``factor`` times the item's smoothed mean.

    Means are computed separately for each value of the ``per`` columns. They are aggregated and
    joined back because a window would send all views of a hot item to one task. Most views are
    too short to be engaged and are dropped before the join's shuffle. If ``among`` is given, only
    that subset of the views is joined, but the means are still computed over all views.
    """
    key = [*per, "item_id"]
    thresholds = update_popularity(
        compute_dwell_totals(views, *key), prior=prior
    ).select(
        *key, (factor * col("total_dwell") / col("total_count")).alias("threshold")
    )
    candidates = (
        _prefilter_by_min_threshold(views, thresholds, key) if among is None else among
    )
    engaged = join_key_aggregates(candidates, thresholds, key).where(
        "dwell > threshold"
    )
    return engaged.select(*views.columns, "threshold")


def flag_interest(views: DataFrame) -> DataFrame:
    """Add the item's ``mean_dwell`` and an ``interested`` flag: 1 if dwell exceeds it, else 0."""
    return join_key_aggregates(
        views, compute_item_mean_dwell(views), "item_id"
    ).selectExpr(
        *views.columns, "mean_dwell", "CAST(dwell > mean_dwell AS int) AS interested"
    )


def filter_interested_views(views: DataFrame) -> DataFrame:
    """Keep views whose dwell exceeds their item's unsmoothed mean."""
    return flag_interest(views).where("interested = 1").select(views.columns)
