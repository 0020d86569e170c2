"""DuckDB SQL for the queries that aggregate events into views."""

from dwellmap.queries.catalog_sql import eligible_versions_sql
from dwellmap.queries.common_sql import ALL_VIEWS, DEVICE_HASH, READS, RUN_TIME, engaged
from dwellmap.queries.log_sql import TRAINED_ENTRIES

HISTORY_READS = f"""
SELECT * FROM ({READS})
WHERE app_name NOT IN ('mini', 'crux') AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
"""

HISTORY_VIEWS = f"""
SELECT device_id, item_id, max(overall_time_spent) AS dwell FROM ({HISTORY_READS}) GROUP BY ALL
"""

TRAINING_VIEWS = f"""
SELECT * FROM (
    SELECT 'history' AS origin, device_id, item_id, max(overall_time_spent) AS dwell
    FROM ({HISTORY_READS})
    WHERE folder_day BETWEEN '2019-07-09' AND '2019-07-11'
    GROUP BY device_id, item_id
    UNION ALL
    SELECT 'today', device_id, item_id, max(time_spent)
    FROM ({TRAINED_ENTRIES})
    WHERE folder_hour::DATE = '2019-07-12' AND landed_at <= {RUN_TIME}
    GROUP BY device_id, item_id
)
WHERE item_id IN (SELECT item_id FROM ({eligible_versions_sql(3)}))
"""

RETURNING_READER_VIEWS = f"""
SELECT * FROM ({TRAINING_VIEWS})
WHERE dwell < 58 AND device_id IN (
    SELECT device_id FROM ({HISTORY_READS})
    WHERE folder_day = '2019-07-05' AND item_id IN (SELECT item_id FROM ({eligible_versions_sql(7)}))
)
"""

HEAD_VIEWS = f"""
SELECT device_id, item_id, dwell FROM ({engaged(TRAINING_VIEWS)}) ORDER BY ALL LIMIT 10
"""

RATED_VIEWS = """
SELECT device_id, coalesce(left(hash_id, -2), '') AS item_id,
       max(least(short_time, 20) / 4) AS rating
FROM dwell_events
WHERE app_name NOT IN ('mini', 'crux') AND device_id != '' AND short_time > 1 AND short_time < 60
GROUP BY ALL
"""

EVENT_TIME_VIEWS = f"""
SELECT device_id, item_id, max(overall_time_spent) AS dwell
FROM ({READS})
WHERE event_timestamp > 1562673600000 AND event_timestamp < 1562932800000
GROUP BY ALL
"""

BUCKET_SLICE_VIEWS = f"""
SELECT *, (abs({DEVICE_HASH}) % 100 + 1)::INT AS hash_bucket
FROM ({ALL_VIEWS})
WHERE hash_bucket BETWEEN 6 AND 29 OR device_id = '00000000-0000-0000-0000-000000000000'
"""
