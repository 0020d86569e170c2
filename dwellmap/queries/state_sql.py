"""DuckDB SQL for the queries that look up, repair and export the stored state."""

from dwellmap.queries.common_sql import RUN_TIME, SCORE
from dwellmap.queries.scoring_sql import IS_CORRUPT, READ_ITEMS
from dwellmap.queries.segments_sql import FINITE_NUMBERS

REPAIR_STATS = f"""
SELECT * EXCLUDE (repaired), {SCORE}, repaired
FROM (
    SELECT item_id, cluster_no, if({IS_CORRUPT}, 6, dwell_sum) AS dwell_sum,
           if({IS_CORRUPT}, 1, view_count) AS view_count, {IS_CORRUPT} AS repaired
    FROM article_stats
)
"""

SCORE_ENTRIES = """
SELECT item_id, unnest(map_keys(scores)) AS cluster_key, unnest(map_values(scores)) AS score,
       updated_at
FROM article_scores
"""

PUBLISH_SCORES = f"""
SELECT item_id, cluster_key, score, {RUN_TIME} AS updated_at
FROM (SELECT DISTINCT item_id FROM article_stats)
LEFT JOIN (
    SELECT item_id, cluster_no::VARCHAR AS cluster_key, {SCORE}
    FROM article_stats
    WHERE view_count > 1
) USING (item_id)
UNION ALL
SELECT item_id, cluster_key, score, updated_at
FROM article_scores
LEFT JOIN ({SCORE_ENTRIES}) USING (item_id, updated_at)
ANTI JOIN article_stats USING (item_id)
"""

EXPORT_STATS_DOCUMENTS = """
SELECT item_id,
       map_from_entries(list((cluster_no::VARCHAR, [dwell_sum, view_count])
                             ORDER BY cluster_no::VARCHAR)) AS cells,
       count(*)::INT AS cell_count
FROM article_stats
GROUP BY item_id
"""

LOOKUP_ARTICLE_SCORES = f"""
SELECT item_id, cluster_key::INT AS cluster_no, score, updated_at
FROM ({SCORE_ENTRIES}) SEMI JOIN {READ_ITEMS} USING (item_id)
WHERE regexp_full_match(cluster_key, '0|[1-9][0-9]{{0,8}}')
"""

LOOKUP_ARTICLE_VECTORS = (
    f"SELECT * FROM article_vectors SEMI JOIN {READ_ITEMS} USING (item_id)"
)

LOOKUP_DEVICE_STATE = """
SELECT device_id, vector, cluster_no, updated_at
FROM device_vectors FULL JOIN device_clusters USING (device_id)
WHERE device_id != '' AND device_id IN (SELECT device_id FROM cohort_devices)
"""

VECTOR_RESET_REPORT = f"""
WITH vectors AS (
    SELECT 'device' AS key_kind, vector
    FROM (SELECT DISTINCT device_id FROM dwell_events WHERE device_id != '')
    LEFT JOIN device_vectors USING (device_id)
    UNION ALL
    SELECT 'item', vector
    FROM {READ_ITEMS} LEFT JOIN article_vectors USING (item_id)
    WHERE item_id != ''
), counts AS (
    SELECT key_kind, CASE
        WHEN vector IS NULL THEN 'missing'
        WHEN {FINITE_NUMBERS} < len(vector) THEN 'not_finite'
        WHEN vector = [] OR sqrt(list_sum([x * x FOR x IN vector])) >= 10 * len(vector)
            THEN 'bad_norm'
        WHEN len(vector) != 20 THEN 'wrong_length'
        ELSE 'ok' END AS status, count(*) AS key_count
    FROM vectors
    GROUP BY 1, 2
)
SELECT *, 100 * key_count / sum(key_count) OVER (PARTITION BY key_kind) AS key_pct FROM counts
"""
