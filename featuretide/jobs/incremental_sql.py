"""DuckDB SQL equivalents of the incremental jobs, each computed in a single pass."""

from featuretide.operators import shared_sql as sql

INCREMENTAL_FEATURE_MERGE = f"""
WITH {sql.TIMED},
dated AS (SELECT *, CAST({sql.utc("arrived_at")} AS DATE) AS arrival_date FROM timed)
SELECT user_id, {sql.instant("hour_s")} AS window_start, count(*) AS events,
    {sql.CLICK_RATE} AS click_rate, {sql.AVG_DWELL} AS avg_dwell_time,
    count(DISTINCT arrival_date) AS loads, max(arrival_date) AS last_load
FROM dated WHERE user_id IS NOT NULL GROUP BY user_id, hour_s
"""

RECATEGORIZED_AFFINITY_REFRESH = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS}, {sql.WITH_CURRENT},
dated AS (SELECT *, CAST({sql.utc("arrived_at")} AS DATE) AS arrival_date FROM content_metadata),
old_contents AS (
    SELECT * FROM dated WHERE arrival_date < (SELECT max(arrival_date) FROM dated)
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY log_offset DESC) = 1
        AND NOT is_tombstone),
old_counts AS (
    SELECT user_id, category, hour_s, count(*) AS n
    FROM timed JOIN old_contents USING (content_id) GROUP BY ALL),
new_counts AS (SELECT user_id, category, hour_s, count(*) AS n FROM with_current GROUP BY ALL)
SELECT user_id, category, {sql.instant("hour_s")} AS window_start,
    coalesce(o.n, 0) AS old_affinity, coalesce(c.n, 0) AS new_affinity,
    CASE WHEN o.n IS NULL THEN 'insert' WHEN c.n IS NULL THEN 'delete' ELSE 'update' END AS action
FROM old_counts o FULL JOIN new_counts c USING (user_id, category, hour_s)
WHERE user_id IS NOT NULL AND category IS NOT NULL AND o.n IS DISTINCT FROM c.n
"""
