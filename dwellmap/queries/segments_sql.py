"""DuckDB SQL for the queries that derive segments from stored device vectors."""

from dwellmap.queries.common_sql import DEVICE_HASH, RUN_TIME, round_half_even_sql

FINITE_NUMBERS = "len([x FOR x IN vector IF isfinite(x)])"

DOMINANT_TOPIC = f"""
SELECT device_id, (list_position(usable, list_max(usable)) - 1)::INT AS topic,
       list_max(usable) AS top_weight, top_weight - list_reverse_sort(usable)[2] AS margin
FROM (SELECT *, if({FINITE_NUMBERS} = len(vector), vector, NULL) AS usable FROM device_vectors)
"""

DEVICE_TOPICS = f"""
SELECT device_id, (list_position(vector, list_max(vector)) - 1)::INT AS topic
FROM device_vectors
WHERE len(vector) = 10 AND {FINITE_NUMBERS} = 10
"""

TOPIC_SIZES = (
    f"SELECT topic, count(*) AS topic_size FROM ({DEVICE_TOPICS}) GROUP BY topic"
)

CLUSTER_OVERLAP = f"""
WITH grid AS (
    SELECT cluster_no, count(*) AS cluster_size, unnest(range(10))::INT AS topic
    FROM device_clusters
    GROUP BY cluster_no
), shared AS (
    SELECT topic, cluster_no, count(*) AS devices
    FROM ({DEVICE_TOPICS}) JOIN device_clusters USING (device_id)
    GROUP BY ALL
)
SELECT topic, cluster_no, topic_size, cluster_size, coalesce(devices, 0) AS shared_count,
       {round_half_even_sql("100 * shared_count", "cluster_size", 3)} AS overlap_pct
FROM grid JOIN ({TOPIC_SIZES}) USING (topic) LEFT JOIN shared USING (topic, cluster_no)
"""


def align_clusters_sql(order_by: str) -> str:
    """Build SQL that greedily assigns a cluster to each topic in ``order_by`` order."""
    return f"""
    WITH RECURSIVE overlap AS ({CLUSTER_OVERLAP}), queue AS (
        SELECT topic, topic_size, row_number() OVER (ORDER BY {order_by}) AS turn,
               ARRAY(
                   SELECT cluster_no FROM overlap WHERE overlap.topic = sizes.topic
                   ORDER BY overlap_pct DESC, cluster_no
               ) || [topic] || range(10)::INT[] AS wishes
        FROM ({TOPIC_SIZES}) AS sizes
    ), turns(turn, taken) AS (
        SELECT 0::BIGINT, []::INT[]
        UNION ALL
        SELECT queue.turn,
               list_append(taken, [w FOR w IN wishes IF NOT list_contains(taken, w)][1])
        FROM turns JOIN queue ON queue.turn = turns.turn + 1
    ), mapping AS (
        SELECT topic, taken[-1] AS cluster_no, topic_size FROM turns JOIN queue USING (turn)
    )
    SELECT mapping.*, overlap_pct FROM mapping LEFT JOIN overlap USING (topic, cluster_no)
    """


ALIGN_CLUSTERS = align_clusters_sql("topic")

ALIGN_CLUSTERS_BY_SIZE = align_clusters_sql("topic_size DESC, topic")

REFRESH_SEGMENTS = f"""
WITH compared AS (
    SELECT device_id, coalesce(fresh, cluster_no) AS cluster_no, updated_at, CASE
        WHEN fresh IS NULL THEN 'absent' WHEN device_clusters.cluster_no IS NULL THEN 'new'
        WHEN fresh = device_clusters.cluster_no THEN 'same' ELSE 'moved' END AS outcome
    FROM (
        SELECT device_id, cluster_no AS fresh
        FROM ({DEVICE_TOPICS}) JOIN ({ALIGN_CLUSTERS}) USING (topic)
    ) FULL JOIN device_clusters USING (device_id)
)
SELECT * REPLACE (if(outcome IN ('new', 'moved'), {RUN_TIME}, updated_at) AS updated_at)
FROM compared
"""

CLUSTER_CHURN = f"""
SELECT count(*) AS device_count, count(*) FILTER (outcome = 'new') AS new_count,
       count(*) FILTER (outcome = 'moved') AS moved_count,
       {round_half_even_sql("100 * (new_count + moved_count)", "device_count", 1)} AS churn_pct
FROM ({REFRESH_SEGMENTS})
WHERE outcome != 'absent'
"""


def resolve_clusters_sql(
    source_sql: str, cluster_count: int = 10, use_store: bool = True
) -> str:
    """Build SQL that adds each device's stored cluster, falling back to a hash of its ID."""
    return f"""
    SELECT * EXCLUDE (stored),
           coalesce(stored, abs({DEVICE_HASH}) % {cluster_count})::INT AS cluster_no,
           stored IS NOT NULL AS from_store
    FROM ({source_sql}) LEFT JOIN (
        SELECT device_id, cluster_no AS stored FROM device_clusters
        WHERE {use_store} AND cluster_no >= 0 AND cluster_no < {cluster_count}
    ) USING (device_id)
    """


RESOLVE_CLUSTERS = resolve_clusters_sql(
    f"""SELECT device_id, {DEVICE_HASH}::INT AS id_hash
        FROM (SELECT DISTINCT device_id FROM dwell_events WHERE device_id IS NOT NULL)"""
)
