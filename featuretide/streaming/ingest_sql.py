"""DuckDB SQL equivalents of the ingestion jobs' output tables."""

from featuretide.operators import shared_sql as sql

INGEST_EVENT_MESSAGES = f"""
WITH {sql.MESSAGES}, {sql.DECODED_EVENTS}, {sql.TIMED}
SELECT log_partition, log_offset,
    CASE WHEN malformed THEN 'malformed' WHEN t IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    user_id, content_id, event_type, dwell_time_ms, {sql.instant("t")} AS row_time
FROM parsed
"""

INGEST_METADATA_MESSAGES = f"""
WITH {sql.MESSAGES}, {sql.DECODED_METADATA} SELECT * FROM decoded_contents
"""

STREAM_DROP_RESENT_EVENTS = f"""
WITH {sql.TIMED}
SELECT DISTINCT user_id, content_id, event_type, dwell_time_ms, {sql.instant("t")} AS row_time
FROM timed
"""
