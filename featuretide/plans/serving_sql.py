"""DuckDB SQL queries for the feature store reads."""

from featuretide.operators import shared_sql as sql

ENTITY_LOOKUP = f"""
WITH {sql.UPDATES}, {sql.SERVED}
SELECT request_id, entity_id, feature_name, feature_value, computed_at,
    CASE WHEN label_end IS NOT NULL THEN
        ((SELECT epoch_us(max(arrived_at)) FROM feature_updates) - epoch_us(arrived_at)) / 1e6
    END AS freshness_s
FROM lookup_requests JOIN served USING (entity_id)
"""

ENTITY_LOOKUP_REPLAY = f"""
WITH {sql.UPDATES},
states AS (
    SELECT DISTINCT entity_id, feature_name, arrived_at,
        max(log_offset) OVER (PARTITION BY entity_id, feature_name ORDER BY arrived_at) AS shown
    FROM updates),
asked AS (
    SELECT * FROM lookup_requests
    JOIN (SELECT DISTINCT entity_id, feature_name FROM updates) USING (entity_id))
SELECT request_id, u.entity_id, u.feature_name, u.feature_value, u.computed_at,
    (epoch_us(requested_at) - epoch_us(u.arrived_at)) / 1e6 AS freshness_s
FROM asked a
ASOF JOIN states s ON a.entity_id = s.entity_id AND a.feature_name = s.feature_name
    AND a.requested_at >= s.arrived_at
JOIN updates u ON u.log_offset = s.shown
"""

FEATURE_HISTORY = f"""
WITH {sql.UPDATES}
SELECT entity_id, feature_name, computed_at,
    last(feature_value ORDER BY log_offset) AS feature_value, count(*) AS writes,
    {sql.utc("min(arrived_at)")} AS first_arrived_at,
    count(DISTINCT [feature_value]) > 1 AS value_changed
FROM updates WHERE computed_at <> '' GROUP BY entity_id, feature_name, computed_at
"""

USER_FEATURE_VECTORS = f"""
WITH {sql.UPDATES}, {sql.SERVED},
typed AS (SELECT *, starts_with(feature_name, 'affinity_') AS is_affinity FROM served)
SELECT entity_id, max(number) FILTER (feature_name = 'click_rate') AS click_rate,
    max(number) FILTER (feature_name = 'avg_dwell_time') AS avg_dwell_time,
    coalesce(list(substr(feature_name, 10) ORDER BY feature_name)
        FILTER (is_affinity AND number IS NOT NULL), []) AS categories,
    coalesce(list(number ORDER BY feature_name)
        FILTER (is_affinity AND number IS NOT NULL), []) AS affinities
FROM typed WHERE is_affinity OR feature_name IN ('click_rate', 'avg_dwell_time')
GROUP BY entity_id
"""
