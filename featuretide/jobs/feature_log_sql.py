"""DuckDB SQL equivalents of the feature log maintenance jobs."""

from featuretide.operators import shared_sql as sql

INGEST_FEATURE_MESSAGES = f"""
WITH {sql.MESSAGES},
decoded AS (
    SELECT body ->> 'entity_id' AS entity_id, body ->> 'feature_name' AS feature_name,
        body ->> 'computed_at' AS computed_at, body ->> 'feature_value' AS feature_value,
        {sql.utc("arrived_at")} AS received_at, log_offset, log_partition
    FROM messages WHERE topic = 'feature-store')
SELECT * EXCLUDE (log_partition) FROM decoded
WHERE entity_id <> '' AND feature_name <> '' AND computed_at <> ''
QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name, computed_at
    ORDER BY log_offset DESC, log_partition DESC) = 1
"""

FEATURE_UPDATE_VALIDATION = f"""
WITH typed AS (
    SELECT *, {sql.parse_double("feature_value")} AS number,
        {sql.parse_epoch_seconds("computed_at")} + 1 AS label_end,
        starts_with(feature_name, 'affinity_') AS is_affinity
    FROM feature_updates)
SELECT log_offset, message_key,
    CASE WHEN '' IN (coalesce(entity_id, ''), coalesce(feature_name, ''), coalesce(computed_at, ''))
            THEN 'missing_field'
        WHEN message_key <> entity_id || ':' || feature_name THEN 'key_mismatch'
        WHEN feature_name NOT IN ('click_rate', 'avg_dwell_time', 'engagement_rate')
            AND NOT is_affinity THEN 'unknown_feature'
        WHEN label_end IS NULL THEN 'bad_time'
        WHEN label_end % if(feature_name = 'engagement_rate', 300, 3600) <> 0 THEN 'misaligned'
        WHEN number IS NULL THEN 'not_numeric'
        WHEN number < 0 OR (feature_name = 'click_rate' AND number > 1)
            OR (is_affinity AND (number < 1 OR number <> floor(number))) THEN 'out_of_range'
    END AS problem
FROM typed WHERE problem IS NOT NULL
"""

FEATURE_LOG_COMPACTION = """
WITH survivors AS (
    SELECT * FROM feature_updates
    QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY log_offset DESC) = 1)
SELECT s.message_key, s.log_offset, s.entity_id, s.feature_name, s.feature_value, s.computed_at,
    count(*) - 1 AS superseded,
    count(DISTINCT u.computed_at) FILTER (u.computed_at IS DISTINCT FROM s.computed_at)
        AS windows_lost
FROM survivors s JOIN feature_updates u ON s.message_key = u.message_key GROUP BY ALL
"""

FEATURE_MESSAGE_ENCODE = """
SELECT log_offset, entity_id || ':' || feature_name AS message_key,
    CAST(json_object('entity_id', entity_id, 'feature_name', feature_name,
        'feature_value', feature_value, 'computed_at', computed_at) AS VARCHAR) AS message_value
FROM feature_updates WHERE entity_id IS NOT NULL AND feature_name IS NOT NULL
"""
