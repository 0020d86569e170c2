"""Backtest per-reader article rankings from trained segments against baseline segmentations.

A cell's score on a given day comes from running sums over earlier days, so all days and schemes
are scored in one pass instead of replaying history day by day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    row_number,
    struct,
    zeroifnull,
)

from dwellmap.functions.dwell import clamp_dwell
from dwellmap.functions.ids import hash_slot, is_present
from dwellmap.operators.cells import CELL_PRIOR
from dwellmap.operators.engagement import compute_dwell_totals
from dwellmap.operators.keyed import distinct_keys, join_key_aggregates
from dwellmap.operators.segments import resolve_clusters
from dwellmap.operators.views import extract_reads, aggregate_max_dwell
from dwellmap.runtime import materialize

SCHEMES = ("stored", "hash", "single")


def backtest_ranking(
    events: DataFrame, clusters: DataFrame, cluster_count: int
) -> DataFrame:
    """Compute mean NDCG per scheme and day, ranking each reader's views by earlier days' scores.

    The schemes are stored segments, hash-based segments and a single global segment. A reader-day
    is evaluated only if it has multiple views and positive dwell.
    """
    views = _materialize_segmented_views(events, clusters, cluster_count)
    scored = join_key_aggregates(
        views, _compute_prior_scores(views), ["item_id", "folder_day"]
    )

    def discounted_gain(score: Column) -> Column:
        reader_day = Window.partitionBy("reader", "folder_day")
        rank = row_number().over(reader_day.orderBy(score.desc(), "item_id"))
        return col("dwell") / log2(1 + rank)

    scores = {name: expr(f"scores[{name}]") for name in SCHEMES}
    gains = {name: discounted_gain(col(name)) for name in SCHEMES} | {
        "ideal": discounted_gain(col("dwell"))
    }
    reader_dcg = (
        scored.withColumns(scores)
        .withColumns(gains)
        .groupBy("reader", "folder_day")
        .agg(F.count("*").alias("views"), *(F.sum(name).alias(name) for name in gains))
        .where("views > 1 AND ideal > 0")
    )
    daily_ndcg = reader_dcg.groupBy("folder_day").agg(
        F.count("*").alias("device_count"),
        F.sum("views").alias("view_count"),
        *(avg(col(name) / col("ideal")).alias(name) for name in SCHEMES),
    )
    id_cols = ["folder_day", "device_count", "view_count"]
    by_scheme = daily_ndcg.unpivot(id_cols, list(SCHEMES), "scheme", "mean_ndcg")
    return by_scheme.select("scheme", *id_cols, "mean_ndcg")


def _materialize_segmented_views(
    events: DataFrame, clusters: DataFrame, cluster_count: int
) -> DataFrame:
    """Materialize daily views with their segment under each scheme.

    Device IDs dominate the row size, so they are shuffled only once, for both the join and the
    aggregation to views, and then replaced by the numeric surrogate key ``reader``.
    """
    reads = extract_reads(events.where(is_present("device_id")))
    devices = resolve_clusters(
        distinct_keys(reads, "device_id"), clusters, cluster_count
    )
    # Offset segment IDs so that they are unique across schemes.
    devices = devices.select(
        "device_id",
        monotonically_increasing_id().alias("reader"),
        col("cluster_no").alias("stored"),
        (hash_slot("device_id", cluster_count) + cluster_count).alias("hash"),
    )
    reads = reads.join(materialize(devices, "devices"), "device_id")
    views = aggregate_max_dwell(reads, "folder_day", "reader", "stored", "hash").drop(
        "device_id"
    )
    views = materialize(views.withColumn("dwell", clamp_dwell("dwell")), "views")
    return views.withColumn("single", lit(2 * cluster_count))


def _compute_prior_scores(segmented_views: DataFrame) -> DataFrame:
    """For each item and day, map every segment that viewed it to its score from earlier days."""
    views = segmented_views.withColumn("segment", explode(array(*SCHEMES)))
    cells = compute_dwell_totals(views, "item_id", "segment", "folder_day").repartition(
        "item_id"
    )
    window = Window.partitionBy("item_id", "segment").orderBy("folder_day")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    dwell, count = (
        zeroifnull(F.sum(name).over(window)) for name in ("dwell_sum", "view_count")
    )
    score = F.round((CELL_PRIOR.dwell_sum + dwell) / (CELL_PRIOR.view_count + count), 9)
    scores = map_from_entries(collect_list(struct("segment", "score"))).alias("scores")
    return cells.withColumn("score", score).groupBy("item_id", "folder_day").agg(scores)
