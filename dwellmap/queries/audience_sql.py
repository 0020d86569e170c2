"""DuckDB reference SQL for the audience queries."""

from dwellmap.queries.common_sql import CLAMPED_DWELL, ITEM_ID, READS

AUDIENCE_SLICE_DWELL = f"""
WITH views AS (
    SELECT if(platform = 'ANDROID', 'ANDROID', 'IOS') AS platform_group,
           if(tenant IN ('hi', 'HINDI', 'Hindi', 'hindi'), 'hi', 'en') AS language_group,
           item_id, device_id, max(overall_time_spent) AS dwell
    FROM ({READS})
    WHERE app_name = 'main' AND category IN ('my_feed', 'top_stories', 'trending')
      AND platform IS NOT NULL AND tenant IS NOT NULL
    GROUP BY ALL
)
SELECT platform_group, language_group, item_id, count(*) AS reader_count, avg(dwell) AS mean_dwell
FROM views
GROUP BY ALL
"""

COMPARE_COHORTS = f"""
WITH daily_views AS (
    SELECT folder_day, device_id, item_id, max(overall_time_spent) AS dwell
    FROM ({READS})
    GROUP BY ALL
), device_days AS (
    SELECT folder_day, device_id, count(*) AS views, sum({CLAMPED_DWELL}) AS dwell
    FROM daily_views
    GROUP BY ALL
)
SELECT cohort, folder_day, count(*) AS device_count, sum(views)::BIGINT AS view_count,
       avg(dwell) AS mean_device_dwell, stddev_samp(dwell) AS stddev_device_dwell
FROM device_days
JOIN (SELECT DISTINCT * FROM cohort_devices WHERE device_id != '') USING (device_id)
GROUP BY ALL
"""

DATED_EVENTS = """
SELECT *, CASE
    WHEN event_timestamp NOT BETWEEN -62135596800 AND 253402300799999 THEN NULL
    WHEN event_timestamp < 15000000000 THEN epoch_ms(event_timestamp * 1000)::DATE
    ELSE epoch_ms(event_timestamp)::DATE END AS event_day
FROM dwell_events
"""

ACTIVITY_BY_PERIOD = f"""
WITH periods AS (
    SELECT *, coalesce(event_day, DATE '1970-01-01') AS day,
           unnest(['day', 'month']) AS period_kind,
           unnest([strftime(day, '%Y/%m/%d'), strftime(day, '%Y/%m')]) AS period
    FROM ({DATED_EVENTS})
)
SELECT period_kind, period, count(*) AS event_count, count(DISTINCT device_id) AS device_count,
       count(DISTINCT {ITEM_ID}) AS item_count
FROM periods
GROUP BY ALL
"""

EVENT_ARRIVAL_LAG = f"""
SELECT *, event_count / sum(event_count) OVER (PARTITION BY folder_day) AS event_share
FROM (
    SELECT folder_day, (folder_day - event_day)::INT AS lag_days, count(*) AS event_count
    FROM ({DATED_EVENTS})
    GROUP BY ALL
)
"""

READER_TENURE = f"""
SELECT device_id, min(event_day) AS first_day, max(event_day) AS last_day,
       (last_day - first_day)::INT AS tenure_days,
       (max(event_timestamp) - min(event_timestamp)) / 2592000000 AS tenure_months,
       count(DISTINCT event_day) AS active_days
FROM ({DATED_EVENTS})
WHERE device_id != '' AND event_timestamp BETWEEN 15000000000 AND 1562932800000
GROUP BY device_id
"""

CATEGORY_DWELL_PROFILE = """
SELECT device_id, category,
       sum(short_time) FILTER (isfinite(short_time)) AS short_sum,
       sum(overall_time_spent) FILTER (isfinite(overall_time_spent)) AS overall_sum,
       short_sum / nullif(overall_sum + 1e-10, 0) AS ratio
FROM dwell_events
WHERE device_id IS NOT NULL AND category IS NOT NULL
GROUP BY device_id, category
HAVING short_sum IS NOT NULL AND overall_sum IS NOT NULL
"""

READER_RETENTION = """
WITH active AS (
    SELECT DISTINCT device_id, folder_day FROM dwell_events WHERE device_id != ''
)
SELECT cohort, strftime(first.folder_day, '%Y/%m/%d') AS start_day,
       strftime(days.folder_day, '%Y/%m/%d') AS return_day,
       (days.folder_day - first.folder_day)::INT AS days_later, count(*) AS device_count,
       count(again.device_id) AS returned_count, count(again.device_id) / count(*) AS retention
FROM active AS first
LEFT JOIN (SELECT DISTINCT * FROM cohort_devices) USING (device_id)
JOIN (SELECT DISTINCT folder_day FROM active) AS days ON days.folder_day > first.folder_day
LEFT JOIN active AS again
    ON again.device_id = first.device_id AND again.folder_day = days.folder_day
GROUP BY cohort, first.folder_day, days.folder_day
"""
