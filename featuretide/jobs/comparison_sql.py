"""DuckDB SQL equivalents of the comparison jobs."""

from featuretide.operators import shared_sql as sql

BATCH_FEATURE_BASELINE = f"""
WITH {sql.BASELINE}
SELECT entity_id, feature_name, value AS feature_value, computed_at FROM baseline
"""

SKEW_REPORT = f"""
WITH {sql.BASELINE}, {sql.UPDATES}, {sql.PUBLISHED}, {sql.judged("published", "baseline")}
SELECT entity_id, feature_name, computed_at, batch_value, feature_value AS stream_value, status
FROM judged WHERE EXISTS (SELECT 1 FROM user_events)
"""

HYBRID_FEATURES = f"""
WITH {sql.BATCH}, {sql.UPDATES}, {sql.PUBLISHED}
SELECT entity_id, feature_name, computed_at,
    CASE WHEN b.window_end IS NULL THEN p.number ELSE b.value END AS feature_value,
    CASE WHEN b.window_end IS NULL THEN 'stream' ELSE 'batch' END AS source,
    p.log_offset IS NOT NULL AS in_stream
FROM batch b FULL JOIN published p USING (entity_id, feature_name, computed_at)
"""
