"""DuckDB reference SQL for the feed and score evaluation queries."""

from dwellmap.queries.catalog_sql import ELIGIBLE_ARTICLES
from dwellmap.queries.common_sql import CLAMPED_DWELL, DEVICE_HASH, ITEM_ID, READS
from dwellmap.queries.state_sql import SCORE_ENTRIES

TOP_ARTICLES_PER_SEGMENT = f"""
SELECT cluster_key::INT AS cluster_no,
       row_number() OVER (PARTITION BY cluster_key ORDER BY score DESC, item_id)::INT AS score_rank,
       item_id, score
FROM ({SCORE_ENTRIES})
WHERE regexp_full_match(cluster_key, '[0-9]') AND isfinite(score)
QUALIFY score_rank <= 20
"""

READER_FEED = f"""
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY score DESC, item_id))::INT AS feed_rank,
       cluster_no, item_id, score
FROM device_clusters
JOIN ({SCORE_ENTRIES}) ON cluster_key = cluster_no::VARCHAR AND isfinite(score)
SEMI JOIN ({ELIGIBLE_ARTICLES}) USING (item_id)
ANTI JOIN (SELECT device_id, {ITEM_ID} AS item_id FROM dwell_events) USING (device_id, item_id)
QUALIFY feed_rank <= 10
"""

SCORE_PREDICTION_ERROR = f"""
WITH views AS (
    SELECT device_id, item_id, max(overall_time_spent) AS dwell
    FROM ({READS}) JOIN article_scores USING (item_id)
    WHERE folder_day > updated_at::DATE
    GROUP BY ALL
), predictions AS (
    SELECT cluster_no, score, {CLAMPED_DWELL} AS dwell
    FROM views JOIN device_clusters USING (device_id) JOIN ({SCORE_ENTRIES}) USING (item_id)
    WHERE cluster_key = cluster_no::VARCHAR AND isfinite(score)
)
SELECT cluster_no, count(*) AS view_count, avg(score) AS mean_score, avg(dwell) AS mean_dwell,
       avg(abs(dwell - score)) AS mean_abs_error, sqrt(avg((dwell - score) ** 2)) AS rms_error
FROM predictions
GROUP BY cluster_no
"""

SCORE_DRIFT = f"""
SELECT item_id, cluster_key, dwell_sum / view_count / nullif(score + 1e-10, 0) AS drift, updated_at
FROM article_stats JOIN ({SCORE_ENTRIES}) USING (item_id)
WHERE cluster_key = cluster_no::VARCHAR AND view_count > 1
"""

_IS_MIXTURE = (
    "len(v) = 10 AND len([x FOR x IN v IF x BETWEEN 0 AND 1]) = 10 AND list_max(v) > 0"
)

MATCH_ARTICLES_TO_SEGMENTS = f"""
WITH centres AS (
    SELECT cluster_no, [{", ".join(f"avg(v[{i}])" for i in range(1, 11))}] AS centre
    FROM (SELECT device_id, vector AS v FROM device_vectors) JOIN device_clusters USING (device_id)
    WHERE {_IS_MIXTURE}
    GROUP BY cluster_no
), items AS MATERIALIZED (
    SELECT item_id, mixture AS v FROM article_mixtures
    WHERE inference_id IN (SELECT max(inference_id) FROM article_mixtures GROUP BY item_id)
      AND {_IS_MIXTURE}
), candidates AS (
    SELECT cluster_no, item_id, list_cosine_similarity(centre, v) AS similarity
    FROM centres CROSS JOIN items
    ANTI JOIN (
        SELECT cluster_no, {ITEM_ID} AS item_id
        FROM dwell_events JOIN device_clusters USING (device_id)
    ) USING (cluster_no, item_id)
)
SELECT cluster_no, (row_number() OVER best_first)::INT AS match_rank, item_id, similarity
FROM candidates
WINDOW best_first AS (PARTITION BY cluster_no ORDER BY round(similarity, 9) DESC, item_id)
QUALIFY match_rank <= 20
"""

BACKTEST_SEGMENT_RANKING = f"""
WITH views AS (
    SELECT folder_day, device_id, item_id, max(overall_time_spent) AS dwell
    FROM ({READS}) WHERE device_id != '' GROUP BY ALL
), placed AS (
    SELECT folder_day, device_id, item_id, {CLAMPED_DWELL} AS gain, scheme,
           CASE WHEN scheme = 'single' THEN 0
                WHEN scheme = 'stored' AND cluster_no BETWEEN 0 AND 9 THEN cluster_no
                ELSE abs({DEVICE_HASH}) % 10 END AS segment
    FROM views LEFT JOIN device_clusters USING (device_id)
    CROSS JOIN (SELECT unnest(['stored', 'hash', 'single']) AS scheme)
), scored AS (
    SELECT *, (6 + coalesce(sum(gain) OVER earlier, 0)) / (1 + count(*) OVER earlier) AS score
    FROM placed
    WINDOW earlier AS (PARTITION BY scheme, segment, item_id ORDER BY folder_day
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), ranked AS (
    SELECT *, row_number() OVER (reader ORDER BY round(score, 9) DESC, item_id) AS place,
           row_number() OVER (reader ORDER BY gain DESC) AS ideal_place
    FROM scored
    WINDOW reader AS (PARTITION BY scheme, device_id, folder_day)
), judged AS (
    SELECT scheme, folder_day, count(*) AS views,
           sum(gain / log2(1 + place)) / sum(gain / log2(1 + ideal_place)) AS ndcg
    FROM ranked GROUP BY scheme, folder_day, device_id HAVING count(*) > 1 AND max(gain) > 0
)
SELECT scheme, folder_day, count(*) AS device_count, sum(views)::BIGINT AS view_count,
       avg(ndcg) AS mean_ndcg
FROM judged GROUP BY ALL
"""
