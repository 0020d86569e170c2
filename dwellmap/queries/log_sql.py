"""DuckDB reference SQL for the raw event log queries."""

from dwellmap.queries.common_sql import RUN_TIME

LOG_BATCHES = """
SELECT *, CASE WHEN json_valid(raw_line) THEN
    CASE WHEN json_type(raw_line, '$.batch') = 'ARRAY' THEN json_extract(raw_line, '$.batch[*]')
         ELSE [] END
END AS batch
FROM raw_log
"""

LOG_ENTRIES = f"""
SELECT folder_hour, landed_at,
       entry ->> '$.event' AS event_name,
       entry ->> '$.properties.deviceId' AS device_id,
       entry ->> '$.properties.hashId' AS hash_id,
       left(hash_id, -2) AS item_id,
       try_cast(entry ->> '$.properties.timeSpent' AS DOUBLE) AS logged,
       CASE WHEN isfinite(logged) THEN logged END AS time_spent
FROM (SELECT folder_hour, landed_at, unnest(batch) AS entry FROM ({LOG_BATCHES}))
"""

SCORED_ENTRIES = f"""
SELECT * FROM ({LOG_ENTRIES})
WHERE lower(event_name) = 'timespent-front' AND device_id != '' AND hash_id IS NOT NULL
  AND time_spent < 101
"""

TRAINED_ENTRIES = f"SELECT * FROM ({SCORED_ENTRIES}) WHERE time_spent > -1"

RAW_LOG_QUALITY = f"""
WITH outcomes AS (
    SELECT folder_hour, if(batch IS NULL, 'malformed_line', 'no_batch') AS outcome
    FROM ({LOG_BATCHES})
    WHERE coalesce(len(batch), 0) = 0
    UNION ALL
    SELECT folder_hour, CASE
        WHEN lower(event_name) IS DISTINCT FROM 'timespent-front' THEN 'other_event'
        WHEN coalesce(device_id, '') = '' THEN 'no_device'
        WHEN hash_id IS NULL THEN 'no_article'
        WHEN time_spent IS NULL THEN 'bad_dwell'
        WHEN time_spent <= -1 OR time_spent >= 101 THEN 'out_of_range'
        ELSE 'accepted' END
    FROM ({LOG_ENTRIES})
)
SELECT folder_hour, outcome, count(*) AS record_count FROM outcomes GROUP BY ALL
"""

RAW_VIEWS = f"""
SELECT device_id, item_id, max(time_spent) AS dwell FROM ({TRAINED_ENTRIES}) GROUP BY ALL
"""

RECENT_VIEWS = f"""
SELECT device_id, item_id, max(time_spent) AS dwell
FROM ({SCORED_ENTRIES})
WHERE folder_hour BETWEEN '2019-07-12 09:00' AND '2019-07-12 11:00' AND landed_at <= {RUN_TIME}
GROUP BY ALL
"""

# Half-hourly run times in the four hours from a line's partition hour, filtered to runs that read it.
RUN_TIMES_PER_LINE = """[
    run FOR run IN range(folder_hour, folder_hour + INTERVAL 4 HOUR, INTERVAL 30 MINUTE)
    IF landed_at <= run
       AND (run - INTERVAL 20 MINUTE)::DATE = folder_hour::DATE
       AND hour(run - INTERVAL 20 MINUTE) - hour(folder_hour) BETWEEN 0 AND 2
]"""

SCORING_SCHEDULE_COVERAGE = f"""
SELECT folder_hour, times_read, count(*) AS line_count, count(DISTINCT file_path) AS file_count
FROM (SELECT *, len({RUN_TIMES_PER_LINE})::INT AS times_read FROM raw_log)
GROUP BY ALL
"""
