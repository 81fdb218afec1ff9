"""DuckDB SQL equivalents of the streaming feature job's output for a backlog."""

from featuretide.operators import shared_sql as sql

STREAM_FEATURE_JOB = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS}, {sql.WITH_CURRENT},
{sql.features("streamed", "with_current")}
SELECT entity_id || ':' || feature_name AS message_key, entity_id, feature_name,
    value AS feature_value, {sql.label("window_end")} AS computed_at
FROM streamed WHERE window_end <= {sql.FINAL_WATERMARK}
"""

STREAM_BATCH_PARITY = f"""
WITH {sql.BASELINE},
stored AS (SELECT *, feature_value AS number FROM ({STREAM_FEATURE_JOB})),
{sql.judged("stored", "baseline")}
SELECT feature_name, {sql.STATUS_COUNTS} FROM judged GROUP BY feature_name
"""
