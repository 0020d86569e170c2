"""DuckDB reference SQL for the scoring queries."""

from dwellmap.queries.catalog_sql import ELIGIBLE_ARTICLES
from dwellmap.queries.common_sql import (
    CLAMPED_DWELL,
    ITEM_ID,
    SCORE,
    round_half_even_sql,
)
from dwellmap.queries.log_sql import RUN_TIMES_PER_LINE, RECENT_VIEWS, SCORED_ENTRIES
from dwellmap.queries.segments_sql import resolve_clusters_sql

EMPTY_STATS = "(SELECT * FROM article_stats WHERE false)"

# Avoid isnan: DuckDB evaluates it using Parquet statistics, which exclude NaN.
IS_CORRUPT = "(dwell_sum::VARCHAR LIKE '%nan' OR dwell_sum < 0)"


def seeded(items: str, cluster_count: int = 10, stats: str = "article_stats") -> str:
    """Build SQL for the stored stats of ``items``, filling missing clusters with the prior."""
    return f"""
    SELECT *, false AS seeded FROM {stats} WHERE item_id IN (SELECT item_id FROM {items})
    UNION ALL
    SELECT item_id, cluster_no, 6, 1, true
    FROM (SELECT DISTINCT item_id, unnest(range({cluster_count}))::INT AS cluster_no FROM {items})
    ANTI JOIN {stats} USING (item_id, cluster_no)
    """


def merge_stats_sql(
    clustered_views_sql: str, cluster_count: int = 10, stats: str = "article_stats"
) -> str:
    """Build SQL for all stats and scores after merging in views with cluster assignments."""
    return f"""
    WITH added AS (
        SELECT item_id, cluster_no, sum({CLAMPED_DWELL}) AS dwell, count(*) AS views
        FROM ({clustered_views_sql})
        GROUP BY ALL
    ), cells AS (
        SELECT item_id, cluster_no,
               if(views > 0 AND {IS_CORRUPT}, 6, dwell_sum) + coalesce(dwell, 0) AS dwell_sum,
               if(views > 0 AND {IS_CORRUPT}, 1, view_count) + coalesce(views, 0) AS view_count
        FROM ({seeded("added", cluster_count, stats)}) LEFT JOIN added USING (item_id, cluster_no)
        UNION ALL
        SELECT * FROM {stats} ANTI JOIN added USING (item_id)
    )
    SELECT *, {SCORE} FROM cells
    """


BACKLOG_VIEWS = f"""
SELECT device_id, item_id, max(time_spent) AS dwell FROM ({SCORED_ENTRIES}) GROUP BY ALL
"""

REPLAYED_VIEWS = f"""
SELECT run_time, device_id, item_id, max(time_spent) AS dwell
FROM (SELECT *, unnest({RUN_TIMES_PER_LINE}) AS run_time FROM ({SCORED_ENTRIES}))
WHERE run_time BETWEEN '2019-07-11 20:30' AND '2019-07-12 13:00'
GROUP BY ALL
"""

SCORE_ARTICLES = merge_stats_sql(resolve_clusters_sql(RECENT_VIEWS))

SCORE_ARTICLES_BY_HASH = merge_stats_sql(
    resolve_clusters_sql(RECENT_VIEWS, use_store=False)
)

SCORE_ELIGIBLE_ARTICLES = merge_stats_sql(
    resolve_clusters_sql(
        f"SELECT * FROM ({RECENT_VIEWS}) SEMI JOIN ({ELIGIBLE_ARTICLES}) USING (item_id)"
    )
)

SCORE_ARTICLES_COLD_START = f"""
SELECT item_id, cluster_no, 6 + sum({CLAMPED_DWELL}) AS dwell_sum, 1 + count(*) AS view_count,
       dwell_sum / view_count AS score
FROM ({resolve_clusters_sql(BACKLOG_VIEWS, use_store=False)})
GROUP BY item_id, cluster_no
"""

SCORE_EXPERIMENT_ARMS = f"""
SELECT 'a' AS arm, * FROM ({merge_stats_sql(resolve_clusters_sql(RECENT_VIEWS, 14), 14)})
UNION ALL
SELECT 'b', * FROM ({SCORE_ARTICLES})
"""

SCORE_IN_CHUNKS = merge_stats_sql(resolve_clusters_sql(BACKLOG_VIEWS))

BACKFILL_SCORING_RUNS = merge_stats_sql(
    resolve_clusters_sql(REPLAYED_VIEWS), stats=EMPTY_STATS
)

SCORING_RUN_METRICS = f"""
WITH counts AS (
    SELECT count(*) AS view_count, count(DISTINCT device_id) AS device_count,
           count(DISTINCT item_id) AS item_count,
           count(DISTINCT device_id) FILTER (NOT from_store) AS fallback_devices,
           count(DISTINCT (item_id, cluster_no)) FILTER ({IS_CORRUPT}) AS repaired_cells
    FROM ({resolve_clusters_sql(RECENT_VIEWS)}) LEFT JOIN article_stats USING (item_id, cluster_no)
)
SELECT *, {round_half_even_sql("view_count", "device_count", 3)} AS views_per_device,
       {round_half_even_sql("100 * repaired_cells", "view_count", 3)} AS repaired_pct
FROM counts
"""

READ_ITEMS = f"(SELECT DISTINCT {ITEM_ID} AS item_id FROM dwell_events WHERE hash_id IS NOT NULL)"

SEED_STATS_GRID = seeded(READ_ITEMS)
