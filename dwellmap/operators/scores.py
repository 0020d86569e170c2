"""Scores (mean dwell per item and cluster), with drift and prediction error metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
)

from dwellmap.functions.base import is_finite
from dwellmap.functions.dwell import clamp_dwell
from dwellmap.functions.maps import cluster_from_key, divide_maps, pack_cluster_map
from dwellmap.functions.times import time_literal
from dwellmap.operators.segments import attach_cluster
from dwellmap.operators.views import extract_reads, aggregate_max_dwell

# Score publication time: one timestamp for all items, or a DataFrame of item_id and updated_at.
UpdateTime = datetime | DataFrame


def cell_score() -> Column:
    """Return an item-cluster cell's mean dwell, or null if it has one view or only its prior."""
    return expr("if(view_count > 1, dwell_sum / view_count, NULL)")


def with_score(cells: DataFrame) -> DataFrame:
    """Add each cell's ``score``."""
    return cells.withColumn("score", cell_score())


def build_score_maps(cells: DataFrame) -> DataFrame:
    """Build one ``scores`` map per item; it is empty if none of the item's cells has a score."""
    scores = pack_cluster_map("cluster_no", "score", where=isnotnull("score"))
    return with_score(cells).groupBy("item_id").agg(scores.alias("scores"))


def build_timestamped_scores(cells: DataFrame, updated_at: UpdateTime) -> DataFrame:
    """Build per-item score maps with an ``updated_at`` timestamp, ready for publishing."""
    if isinstance(updated_at, datetime):
        return build_score_maps(cells).withColumn(
            "updated_at", time_literal(updated_at)
        )
    return build_score_maps(cells).join(updated_at, "item_id")


def explode_scores(scores: DataFrame) -> DataFrame:
    """Return one row per map entry, keeping string keys; an empty map yields one null entry."""
    entry = explode_outer("scores").alias("cluster_key", "score")
    return scores.select("item_id", entry, "updated_at")


def unpack_scores(scores: DataFrame) -> DataFrame:
    """Return one row per item and ``cluster_no``, skipping keys that are not cluster numbers."""
    return (
        explode_scores(scores)
        .withColumn("cluster_no", cluster_from_key("cluster_key"))
        .select("item_id", "cluster_no", "score", "updated_at")
        .where(isnotnull("cluster_no"))
    )


def score_drift(stats: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the ratio of the current score to the published score per item and cluster."""
    current = build_score_maps(stats).withColumnRenamed("scores", "current")
    ratios = explode(divide_maps("current", "scores")).alias("cluster_key", "drift")
    return current.join(scores, "item_id").select("item_id", ratios, "updated_at")


def compute_prediction_error(
    events: DataFrame, clusters: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute per-cluster MAE and RMSE of published scores against clamped dwell on later days."""
    published = scores.selectExpr("item_id", "CAST(updated_at AS date) AS published_on")
    holdout = (
        extract_reads(events)
        .join(published, "item_id")
        .where("folder_day > published_on")
    )
    views = attach_cluster(aggregate_max_dwell(holdout), clusters).withColumns(
        {"cluster_key": col("cluster_no").cast("string"), "dwell": clamp_dwell("dwell")}
    )
    return (
        views.join(
            explode_scores(scores).where(is_finite("score")), ["item_id", "cluster_key"]
        )
        .withColumn("error", expr("dwell - score"))
        .groupBy("cluster_no")
        .agg(
            count("*").alias("view_count"),
            avg("score").alias("mean_score"),
            avg("dwell").alias("mean_dwell"),
            expr("avg(abs(error))").alias("mean_abs_error"),
            expr("sqrt(avg(error * error))").alias("rms_error"),
        )
    )
