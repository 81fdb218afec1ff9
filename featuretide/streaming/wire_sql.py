"""DuckDB SQL equivalents of the wire pipeline's published output for a backlog.

Offsets are excluded, as is the JSON payload because the engines format numbers differently.
"""

from featuretide.operators import shared_sql as sql
from featuretide.streaming.features_sql import STREAM_FEATURE_JOB

WIRE_FEATURE_FIELDS = f"""
WITH {sql.MESSAGES}, {sql.DECODED_EVENTS}, {sql.DECODED_METADATA}, {sql.TIMED},
categorized AS (
    SELECT e.*, c.category FROM timed e LEFT JOIN decoded_contents c USING (content_id)),
{sql.features("streamed", "categorized")}
SELECT entity_id || ':' || feature_name AS message_key, entity_id, feature_name,
    value AS feature_value, {sql.label("window_end")} AS computed_at
FROM streamed WHERE window_end <= {sql.FINAL_WATERMARK}
"""

NEWEST_PUBLISHED_WINDOWS = f"""
SELECT message_key, entity_id, feature_name,
    arg_max_null(feature_value, computed_at) AS feature_value,
    max(computed_at) AS computed_at, count(*) AS windows
FROM ({STREAM_FEATURE_JOB}) WHERE entity_id <> '' GROUP BY ALL
"""
