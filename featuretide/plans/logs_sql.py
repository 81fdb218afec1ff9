"""The log reports in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

TOPIC_INVENTORY = f"""
SELECT topic, log_partition, count(*) AS messages, CAST(sum(copies - 1) AS BIGINT) AS redeliveries,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(DISTINCT message_key) AS distinct_keys,
    count(*) FILTER (message_value IS NULL) AS null_values,
    CAST(coalesce(sum(strlen(message_value)), 0) AS BIGINT) AS value_bytes,
    {sql.utc("max(arrived_at)")} AS last_arrived_at
FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
GROUP BY topic, log_partition
"""

_LENIENT_SHAPE = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?"

EVENT_TIME_PARSE = f"""
WITH {sql.TIMED},
plain AS (SELECT *, replace(replace(event_timestamp, 'T', ' '), 'Z', '') AS text FROM parsed)
SELECT log_partition, log_offset,
    CASE WHEN regexp_full_match(text, '{_LENIENT_SHAPE}')
        THEN TRY_CAST(text AS TIMESTAMP) END AS row_time,
    epoch_ms(row_time) AS epoch_ms, t IS NOT NULL AS is_strict
FROM plain
"""

EVENT_QUALITY_REPORT = f"""
WITH {sql.TIMED},
flagged AS (
    SELECT CAST({sql.utc("arrived_at")} AS DATE) AS arrival_date,
        coalesce(user_id, '') = '' AS no_user, coalesce(content_id, '') = '' AS no_content,
        coalesce(event_type, '') NOT IN ('view', 'click', 'like', 'share') AS no_type,
        dwell_time_ms IS NULL AS no_dwell,
        coalesce((event_type = 'view' AND dwell_time_ms NOT BETWEEN 1000 AND 60000)
            OR (event_type IN ('click', 'like', 'share') AND dwell_time_ms <> 0), false) AS odd,
        t IS NULL AS no_time
    FROM parsed)
SELECT arrival_date, count(*) AS events, count(*) FILTER (no_user) AS missing_user,
    count(*) FILTER (no_content) AS missing_content, count(*) FILTER (no_type) AS unknown_type,
    count(*) FILTER (no_dwell) AS missing_dwell, count(*) FILTER (odd) AS odd_dwell,
    count(*) FILTER (no_time) AS bad_time,
    count(*) FILTER (NOT (no_user OR no_content OR no_type OR no_dwell OR odd OR no_time))
        AS clean_events
FROM flagged GROUP BY arrival_date
"""
