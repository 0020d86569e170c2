"""DuckDB reference SQL for the engagement queries."""

from dwellmap.queries.common_sql import ALL_VIEWS, READS, engaged

ARTICLE_POPULARITY = f"""
SELECT item_id, count(*) AS view_count, sum(dwell) AS dwell_sum, avg(dwell) AS mean_dwell,
       (7 + dwell_sum) / (1 + view_count) AS smoothed_mean, 2.5 * smoothed_mean AS engaged_above
FROM ({ALL_VIEWS})
GROUP BY item_id
"""

POPULARITY_INCREMENT = f"""
WITH daily_views AS (
    SELECT folder_day, device_id, item_id, max(overall_time_spent) AS dwell
    FROM ({READS})
    GROUP BY ALL
)
SELECT DISTINCT item_id, folder_day,
       7 + sum(dwell) OVER so_far AS total_dwell, 1 + count(*) OVER so_far AS total_count,
       total_dwell / total_count AS smoothed_mean
FROM daily_views
WINDOW so_far AS (PARTITION BY item_id ORDER BY folder_day)
"""

ENGAGED_VIEWS = engaged(ALL_VIEWS)

INTERESTED_VIEWS = f"""
SELECT *, avg(dwell) OVER (PARTITION BY item_id) AS mean_dwell,
       (dwell > mean_dwell)::INT AS interested
FROM ({ALL_VIEWS})
"""
