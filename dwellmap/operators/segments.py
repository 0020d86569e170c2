"""Reader segments: map topics to stable cluster numbers and assign a cluster to every device."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dwellmap.functions.base import rounded_ratio
from dwellmap.functions.ids import hash_slot, is_present
from dwellmap.functions.times import time_literal
from dwellmap.functions.vectors import all_finite, dominant_topic, dominant_topic_margin
from dwellmap.operators.keyed import lookup

_MAPPING_ROW = (
    "struct<topic: int, cluster_no: int, topic_size: bigint, overlap_pct: double>"
)


@dataclass(frozen=True)
class AlignmentRule:
    """Options for greedily matching topics to stored cluster numbers.

    By default topics are matched in ascending order, so a tiny topic can take a large topic's best
    match; ``largest_first`` prevents that. With ``merge_collisions``, a topic with no stored number
    available keeps its own even if it is already assigned, merging two topics into one segment.
    """

    largest_first: bool = False
    merge_collisions: bool = False


def label_vectors(vectors: DataFrame) -> DataFrame:
    """Replace each ``vector`` with its dominant topic, top weight and margin; nulls if invalid."""
    valid_vector = when((size("vector") > 0) & all_finite("vector"), col("vector"))
    labels = {
        "topic": dominant_topic("vector"),
        "top_weight": array_max("vector"),
        "margin": dominant_topic_margin("vector"),
    }
    return vectors.withColumn("vector", valid_vector).withColumns(labels).drop("vector")


def get_device_topics(vectors: DataFrame, topic_count: int) -> DataFrame:
    """Return the dominant ``topic`` of each device with ``topic_count`` finite topic weights."""
    mixtures = vectors.where((size("vector") == topic_count) & all_finite("vector"))
    return mixtures.select("device_id", dominant_topic("vector").alias("topic"))


def _build_overlap_matrix(
    topics: DataFrame, stored: DataFrame, topic_count: int
) -> DataFrame:
    """Build the ``cluster_overlap`` rows, plus null-cluster rows for devices that are not stored.

    Only one join and one aggregation run at device level; later steps are per topic and cluster.
    """
    counts_sql = ", ".join(f"count_if(topic = {topic})" for topic in range(topic_count))
    return (
        topics.select("device_id", "topic")
        .join(stored.select("device_id", "cluster_no"), "device_id", "full")
        .groupBy("cluster_no")
        .agg(
            count("*").alias("cluster_size"),
            expr(f"array({counts_sql})").alias("shared"),
        )
        .select(
            "cluster_no",
            "cluster_size",
            posexplode("shared").alias("topic", "shared_count"),
        )
        .select(
            "topic",
            "cluster_no",
            F.sum("shared_count").over(Window.partitionBy("topic")).alias("topic_size"),
            "cluster_size",
            "shared_count",
            rounded_ratio(100 * col("shared_count"), "cluster_size", 3).alias(
                "overlap_pct"
            ),
        )
        .where("topic_size > 0")
    )


def cluster_overlap(
    topics: DataFrame, stored: DataFrame, topic_count: int
) -> DataFrame:
    """Compute sizes, shared device count and overlap percentage per topic and stored cluster.

    The percentage is relative to the stored cluster, including devices with no topic in this run.
    """
    return _build_overlap_matrix(topics, stored, topic_count).where(
        isnotnull("cluster_no")
    )


def _mapping_row(cluster_no: Column, overlap_pct: Column) -> Column:
    return struct("topic", cluster_no, "topic_size", overlap_pct).cast(_MAPPING_ROW)


def _build_preference_lists(overlap_matrix: DataFrame, topic_count: int) -> DataFrame:
    """Rank each topic's candidates: stored clusters by overlap, its own number, then any other.

    Other topics take fewer than ``topic_count`` numbers, so truncating each list of stored
    clusters to ``topic_count`` entries does not change the result.
    """
    rank_window = Window.partitionBy("topic").orderBy(
        isnull("cluster_no"), desc("overlap_pct"), "cluster_no"
    )
    top_overlaps = overlap_matrix.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= topic_count)
    stored = when(isnotnull("cluster_no"), struct("place", "cluster_no", "overlap_pct"))
    fallbacks = expr(f"array_prepend(sequence(0, {topic_count - 1}), topic)")
    candidates = concat(
        transform(
            "stored", lambda entry: _mapping_row(entry.cluster_no, entry.overlap_pct)
        ),
        transform(fallbacks, lambda cluster_no: _mapping_row(cluster_no, lit(None))),
    )
    return (
        top_overlaps.groupBy("topic", "topic_size")
        .agg(sort_array(collect_list(stored)).alias("stored"))
        .select("topic", "topic_size", candidates.alias("wishes"))
    )


def align_clusters(
    topics: DataFrame,
    stored: DataFrame,
    topic_count: int,
    rule: AlignmentRule = AlignmentRule(),
) -> DataFrame:
    """Map new topics to stored cluster numbers, so that segments stay stable across runs.

    Each topic is greedily matched to the unassigned stored number with the highest overlap. If none
    remains, it keeps its own number or, if that is taken, gets the lowest available one. Returns
    one row per non-empty topic. Matching runs on a single row holding one short list per topic.
    """

    def assign_first_available(mapping: Column, candidates: Column) -> Column:
        def is_available(entry: Column) -> Column:
            unassigned = ~array_contains(mapping.cluster_no, entry.cluster_no)
            return (
                unassigned | entry.overlap_pct.isNull()
                if rule.merge_collisions
                else unassigned
            )

        return array_append(mapping, get(F.filter(candidates, is_available), 0))

    sort_cols = [-col("topic_size"), "topic"] if rule.largest_first else ["topic"]
    prefs = _build_preference_lists(
        _build_overlap_matrix(topics, stored, topic_count), topic_count
    )
    ordered = prefs.agg(
        sort_array(collect_list(struct(*sort_cols, "wishes"))).alias("turns")
    )
    initial = array().cast(f"array<{_MAPPING_ROW}>")
    return ordered.select(
        inline(aggregate("turns.wishes", initial, assign_first_available))
    )


def relabel_devices(topics: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of each device's topic. The mapping has at most one row per topic."""
    clusters = broadcast(mapping.select("topic", "cluster_no"))
    return topics.join(clusters, "topic").select(*topics.columns, "cluster_no")


def compare_clusters(assigned: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each device's ``outcome`` relative to its stored cluster: new, moved or same."""
    previous = stored.selectExpr("device_id", "cluster_no AS previous")
    return assigned.join(previous, "device_id", "left").selectExpr(
        *assigned.columns,
        """CASE WHEN previous IS NULL THEN 'new' WHEN previous = cluster_no THEN 'same'
                ELSE 'moved' END AS outcome""",
    )


def get_changed_assignments(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the rows to store: new and moved devices, with the run time as ``updated_at``."""
    return outcomes.where("outcome != 'same'").select(
        "device_id", "cluster_no", time_literal(run_time).alias("updated_at")
    )


def compute_cluster_churn(outcomes: DataFrame) -> DataFrame:
    """Return one row with a run's total, new and moved device counts and churn percentage."""
    counts = outcomes.selectExpr(
        "count(*) AS device_count",
        "count_if(outcome = 'new') AS new_count",
        "count_if(outcome = 'moved') AS moved_count",
    )
    changed = expr("100 * (new_count + moved_count)")
    return counts.withColumn("churn_pct", rounded_ratio(changed, "device_count", 1))


def get_device_state(
    vectors: DataFrame, clusters: DataFrame, devices: DataFrame | None = None
) -> DataFrame:
    """Full outer join the stored vectors and clusters, optionally filtered to ``devices``."""
    device_ids = None if devices is None else devices.where(is_present("device_id"))
    vectors, clusters = (
        lookup(table, device_ids, "device_id") for table in (vectors, clusters)
    )
    return vectors.join(clusters, "device_id", "full")


def attach_cluster(df: DataFrame, clusters: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``cluster_no`` by joining on ``device_id``; unmatched rows are dropped by default."""
    return df.join(clusters.select("device_id", "cluster_no"), "device_id", how)


def resolve_clusters(
    df: DataFrame, stored: DataFrame | None, cluster_count: int
) -> DataFrame:
    """Assign every row a ``cluster_no`` below ``cluster_count`` and a ``from_store`` flag.

    A device without a valid stored number falls back to a deterministic hash of its id. If
    ``stored`` is None, all devices use the fallback.
    """
    hashed = hash_slot("device_id", cluster_count)
    if stored is None:
        return df.withColumns({"cluster_no": hashed, "from_store": lit(False)})
    valid_clusters = stored.where(col("cluster_no").between(0, cluster_count - 1))
    return attach_cluster(df, valid_clusters, "left").withColumns(
        {
            "cluster_no": coalesce("cluster_no", hashed),
            "from_store": isnotnull("cluster_no"),
        }
    )
