"""Ranked article lists from published scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    row_number,
    size,
)

from dwellmap.functions.base import is_finite
from dwellmap.operators.keyed import distinct_keys, join_key_aggregates, lookup
from dwellmap.operators.numbering import number_rows
from dwellmap.operators.scores import explode_scores, unpack_scores
from dwellmap.operators.segments import attach_cluster
from dwellmap.runtime import materialize

# Ranking page size, as a multiple of the feed length.
PAGE_SIZE_IN_FEEDS = 4


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("item_id")]


def get_top_articles(scores: DataFrame, cluster_count: int, length: int) -> DataFrame:
    """Return the top ``length`` items by score in each cluster, with their ``score_rank``.

    Spark applies the rank limit in every task before the shuffle, so no task sees a whole cluster.
    """
    candidates = unpack_scores(scores).where(
        (col("cluster_no") < cluster_count) & is_finite("score")
    )
    rank = row_number().over(
        Window.partitionBy("cluster_no").orderBy(*_ranking_order())
    )
    ranked = candidates.select(
        "cluster_no", rank.alias("score_rank"), "item_id", "score"
    )
    return ranked.where(col("score_rank") <= length)


def _rank_items_by_cluster(scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign a rank (``place``) to items with a finite score in each cluster that has devices."""
    active_clusters = distinct_keys(clusters, "cluster_no").selectExpr(
        "cluster_no", "CAST(cluster_no AS string) AS cluster_key"
    )
    finite_scores = explode_scores(scores).where(is_finite("score"))
    candidates = join_key_aggregates(finite_scores, active_clusters, "cluster_key")
    return number_rows(
        candidates.select("cluster_no", "item_id", "score"),
        _ranking_order(),
        "place",
        ["cluster_no"],
    )


def _get_top_unread_ranks(
    devices: DataFrame, read_ranks: DataFrame, length: int
) -> DataFrame:
    """Return candidate unread ranks per device, including at least the top ``length``.

    The ranking is paginated so that each group holds at most one page of a device's reads.
    Candidates come from the first page and from any page that follows one with fewer than
    ``length`` unread ranks.
    """
    page_size = PAGE_SIZE_IN_FEEDS * length
    pages = read_ranks.groupBy(
        "device_id", "cluster_no", expr(f"(place - 1) div {page_size}").alias("page")
    ).agg(collect_set("place").alias("seen"))
    exhausted_pages = pages.where(size("seen") > page_size - length)
    candidate_pages = devices.selectExpr("device_id", "cluster_no", "0L AS page").union(
        exhausted_pages.selectExpr("device_id", "cluster_no", "page + 1")
    )
    page_ranks = expr(f"sequence(page * {page_size} + 1, (page + 1) * {page_size})")
    unread_ranks = F.slice(
        array_except(page_ranks, coalesce("seen", array())), 1, length
    )
    return candidate_pages.join(
        pages, ["device_id", "cluster_no", "page"], "left"
    ).select("device_id", "cluster_no", explode(unread_ranks).alias("place"))


def reader_feed(
    clusters: DataFrame,
    scores: DataFrame,
    items: DataFrame,
    reads: DataFrame,
    length: int,
) -> DataFrame:
    """Return each device's top ``length`` unread ``items``, ranked by its cluster's scores.

    To avoid a cross join of devices and candidates, each cluster is ranked once and a feed takes
    the first ranks the device has not read. This costs one row per read and one per feed entry,
    and the result is exact even for the most active devices.
    """
    rankings = _rank_items_by_cluster(lookup(scores, items, "item_id"), clusters)
    rankings = materialize(rankings, "rankings")
    read_pairs = lookup(
        reads.select("device_id", "item_id").distinct(), rankings, "item_id"
    )
    read_ranks = attach_cluster(read_pairs, clusters).join(
        rankings, ["cluster_no", "item_id"]
    )
    rank = row_number().over(Window.partitionBy("device_id").orderBy("place"))
    return (
        _get_top_unread_ranks(clusters, read_ranks, length)
        .withColumn("feed_rank", rank)
        .where(col("feed_rank") <= length)
        .join(rankings, ["cluster_no", "place"])
        .select("device_id", "feed_rank", "cluster_no", "item_id", "score")
    )
