"""DuckDB SQL for the part of training that does not require a model."""

from dwellmap.queries.common_sql import SCORE, engaged
from dwellmap.queries.views_sql import TRAINING_VIEWS

REBUILD_SEGMENT_SCORES = f"""
WITH fresh AS (
    SELECT item_id, cluster_no, sum(dwell) AS dwell_sum, count(*) AS view_count
    FROM ({engaged(TRAINING_VIEWS)}) JOIN device_clusters USING (device_id)
    WHERE device_id != '' AND device_id IN (SELECT device_id FROM cohort_devices WHERE cohort = 'b')
    GROUP BY ALL
)
SELECT *, {SCORE}, true AS rebuilt FROM fresh
UNION ALL
SELECT *, {SCORE}, false FROM article_stats ANTI JOIN fresh USING (item_id)
"""
