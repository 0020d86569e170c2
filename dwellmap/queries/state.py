"""Queries that look up, repair and export the stored state."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.operators import scores
from dwellmap.operators.segments import get_device_state
from dwellmap.operators.vectors import count_vectors_by_status
from dwellmap.operators.views import compute_implicit_ratings, with_item_id
from dwellmap.plans import exports, maintenance
from dwellmap.queries.common import RUN_TIME
from dwellmap.runtime import new_scratch_path
from dwellmap.sources.state import (
    ARTICLE_SCORES,
    ARTICLE_STATS,
    ARTICLE_VECTORS,
    DEVICE_CLUSTERS,
    DEVICE_VECTORS,
)
from dwellmap.sources.tables import Tables


def repair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reset corrupt article stats to the prior and return all stats rows with their scores."""
    run = maintenance.repair_stats(Tables(spark, folder).trial_state(), RUN_TIME)
    repaired_keys = run.output("corrupt").selectExpr(
        "item_id", "cluster_no", "true AS repaired"
    )
    stats = scores.with_score(run.read(ARTICLE_STATS))
    return stats.join(repaired_keys, ["item_id", "cluster_no"], "left").fillna(False)


def publish_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert scores computed from all stored stats and return the exploded score table."""
    run = maintenance.publish_scores(Tables(spark, folder).trial_state(), RUN_TIME)
    return scores.explode_scores(run.read(ARTICLE_SCORES))


def export_stats_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export and validate one stats document per item for the serving store."""
    stats = Tables(spark, folder).stored(ARTICLE_STATS)
    return exports.export_stats_documents(stats, new_scratch_path(spark, "documents"))


def lookup_article_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Look up published scores for all items in the events, one row per item and segment."""
    tables = Tables(spark, folder)
    return scores.unpack_scores(
        tables.stored(ARTICLE_SCORES, with_item_id(tables.events.read()))
    )


def lookup_article_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Look up stored vectors for all items in the events, including invalid vectors."""
    tables = Tables(spark, folder)
    return tables.stored(ARTICLE_VECTORS, with_item_id(tables.events.read()))


def lookup_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored vector and segment of every cohort device that has either."""
    tables = Tables(spark, folder)
    vectors = tables.stored(DEVICE_VECTORS)
    clusters = tables.stored(DEVICE_CLUSTERS)
    return get_device_state(vectors, clusters, tables.cohort_listings)


def init_device_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active device's stored vector, initializing it if missing or invalid."""
    tables = Tables(spark, folder)
    events = tables.events.read()
    store = tables.trial_state()
    return maintenance.init_vectors(events, DEVICE_VECTORS, store, RUN_TIME).output(
        "vectors"
    )


def init_article_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each viewed item's stored vector, initializing it if missing or invalid."""
    tables = Tables(spark, folder)
    events = with_item_id(tables.events.read())
    store = tables.trial_state()
    return maintenance.init_vectors(events, ARTICLE_VECTORS, store, RUN_TIME).output(
        "vectors"
    )


def vector_reset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and percentage of active devices and items by vector validation status."""
    tables = Tables(spark, folder)
    events = with_item_id(tables.events.read())
    devices = count_vectors_by_status(
        events, tables.stored(DEVICE_VECTORS), "device_id"
    )
    items = count_vectors_by_status(events, tables.stored(ARTICLE_VECTORS), "item_id")
    return devices.selectExpr("'device' AS key_kind", "*").union(
        items.selectExpr("'item'", "*")
    )


def factorize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Factorize implicit ratings, then store and return the device and article vectors."""
    tables = Tables(spark, folder)
    ratings = compute_implicit_ratings(tables.events.read())
    return maintenance.factorize_ratings(
        ratings, tables.trial_state(), RUN_TIME
    ).output("factors")
