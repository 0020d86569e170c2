"""DuckDB reference SQL for the article catalog queries."""

from dwellmap.queries.common_sql import ALL_VIEWS, ITEM_ID, LATEST_ARTICLES, RUN_TIME


def eligible_versions_sql(days: int) -> str:
    """Build SQL for eligible catalog rows created within ``days`` days before the run time."""
    return f"""
    SELECT *, {ITEM_ID} AS item_id
    FROM articles
    WHERE created_at > {RUN_TIME} - INTERVAL {days} DAY AND created_at < {RUN_TIME}
      AND news_language = 'english' AND publish_groups[1].country_code = 'IN'
    """


ELIGIBLE_ARTICLES = f"""
SELECT item_id, max(hash_id) AS hash_id, arg_max(created_at, hash_id) AS created_at,
       count(*) AS version_count
FROM ({eligible_versions_sql(3)})
GROUP BY item_id
"""

CATALOG_SINCE = f"""
SELECT hash_id, created_at, categories, internal_categories, title, content
FROM articles
WHERE created_at > {RUN_TIME} - INTERVAL 3 DAY
"""

CATALOG_BY_IDS = (
    "SELECT * FROM articles WHERE hash_id IN (SELECT hash_id FROM dwell_events)"
)

VIEWS_WITH_CONTENT = f"""
SELECT device_id, item_id, dwell, title, content
FROM ({ALL_VIEWS}) JOIN ({LATEST_ARTICLES}) USING (item_id)
"""

ITEM_ID_RULE_MISMATCHES = f"""
WITH ids AS (
    SELECT hash_id, {ITEM_ID} AS prefix_id, left(hash_id, -2) AS trimmed_id,
           count(*) AS event_count
    FROM dwell_events
    GROUP BY hash_id
), items AS (SELECT {ITEM_ID} FROM articles)
SELECT *, prefix_id IN (FROM items) AS prefix_known, trimmed_id IN (FROM items) AS trimmed_known
FROM ids
WHERE prefix_id != trimmed_id
"""
