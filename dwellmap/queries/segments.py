"""Queries that derive segments from stored device vectors."""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.functions.ids import string_hash
from dwellmap.operators import segments
from dwellmap.operators.keyed import distinct_keys
from dwellmap.plans import maintenance
from dwellmap.queries.common import RUN_TIME, SEGMENT_COUNT
from dwellmap.sources.state import DEVICE_CLUSTERS, DEVICE_VECTORS
from dwellmap.sources.tables import Tables


def _load_topics_and_clusters(tables: Tables) -> tuple[DataFrame, DataFrame]:
    topics = segments.get_device_topics(tables.stored(DEVICE_VECTORS), SEGMENT_COUNT)
    return topics, tables.stored(DEVICE_CLUSTERS)


def dominant_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored vector's dominant topic and its margin over the second-highest weight."""
    return segments.label_vectors(Tables(spark, folder).stored(DEVICE_VECTORS))


def cluster_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sizes, shared device counts and overlap between new topics and stored segments."""
    return segments.cluster_overlap(
        *_load_topics_and_clusters(Tables(spark, folder)), SEGMENT_COUNT
    )


def align_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each new topic to a stored segment number."""
    return segments.align_clusters(
        *_load_topics_and_clusters(Tables(spark, folder)), SEGMENT_COUNT
    )


def align_clusters_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Align the largest topics first, so a small topic cannot take a larger one's best match."""
    topics, stored_clusters = _load_topics_and_clusters(Tables(spark, folder))
    rule = segments.AlignmentRule(largest_first=True)
    return segments.align_clusters(topics, stored_clusters, SEGMENT_COUNT, rule)


def cluster_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices that are new or change segment after topic alignment."""
    topics, stored_clusters = _load_topics_and_clusters(Tables(spark, folder))
    mapping = segments.align_clusters(topics, stored_clusters, SEGMENT_COUNT)
    assignments = segments.relabel_devices(topics, mapping)
    return segments.compute_cluster_churn(
        segments.compare_clusters(assignments, stored_clusters)
    )


def refresh_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh segments from the stored vectors and return each device's segment and outcome."""
    run = maintenance.refresh_segments(
        Tables(spark, folder).trial_state(), RUN_TIME, SEGMENT_COUNT
    )
    outcomes = run.output("assignments").select("device_id", "outcome")
    return (
        run.read(DEVICE_CLUSTERS)
        .join(outcomes, "device_id", "left")
        .fillna("absent", "outcome")
    )


def resolve_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's stored segment if valid, falling back to a hash of its ID."""
    tables = Tables(spark, folder)
    devices = distinct_keys(tables.events.read(), "device_id")
    hashed_devices = devices.withColumn("id_hash", string_hash("device_id"))
    return segments.resolve_clusters(
        hashed_devices, tables.stored(DEVICE_CLUSTERS), SEGMENT_COUNT
    )
