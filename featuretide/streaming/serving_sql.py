"""DuckDB SQL equivalents of the final serving tables."""

from featuretide.operators import shared_sql as sql

STREAM_FEATURE_SNAPSHOT = f"""
WITH {sql.UPDATES}, {sql.SERVED}
SELECT entity_id, feature_name, feature_value, computed_at,
    {sql.utc("arrived_at")} AS received_at, log_offset
FROM served
"""

STREAM_CURRENT_ENGAGEMENT = f"""
WITH {sql.TIMED},
newest AS (SELECT *, max(pane_s) OVER (PARTITION BY content_id) + 300 AS end_s FROM timed)
SELECT content_id, {sql.instant("end_s")} AS window_end, {sql.VIEWS} AS views,
    {sql.REACTIONS} AS reactions, {sql.ENGAGEMENT} AS engagement_rate
FROM newest WHERE content_id IS NOT NULL AND t >= end_s - 900 GROUP BY content_id, end_s
"""
