"""DuckDB SQL equivalent of the feature repair plan."""

from featuretide.operators import shared_sql as sql

FEATURE_REPAIR = f"""
WITH {sql.BATCH}, {sql.UPDATES}, {sql.SERVED},
targets AS (
    SELECT * FROM batch WHERE entity_id <> '' AND window_end <= {sql.FINAL_WATERMARK}
    QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY window_end DESC) = 1)
SELECT entity_id, feature_name, b.value AS feature_value, b.computed_at,
    CASE WHEN p.log_offset IS NULL THEN 'insert'
        WHEN p.label_end IS NULL OR p.label_end < b.window_end THEN 'advance'
        WHEN p.label_end = b.window_end AND NOT {sql.VALUES_MATCH} THEN 'correct' END AS action
FROM targets b LEFT JOIN served p USING (entity_id, feature_name)
WHERE action IS NOT NULL
"""
