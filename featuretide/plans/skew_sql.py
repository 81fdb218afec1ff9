"""DuckDB SQL queries for the skew reports."""

from featuretide.operators import shared_sql as sql

SKEW_RUN_SUMMARY = f"""
WITH {sql.BASELINE}, {sql.UPDATES}, {sql.PUBLISHED}, {sql.judged("published", "baseline")}
SELECT (SELECT count(*) FROM user_events) AS event_rows,
    (SELECT count(*) FROM content_metadata) AS metadata_rows,
    (SELECT count(*) FROM feature_updates) AS feature_rows, {sql.STATUS_COUNTS}
FROM judged WHERE EXISTS (SELECT 1 FROM user_events)
"""

SKEW_BY_FEATURE_DAY = f"""
WITH {sql.BATCH}, {sql.UPDATES}, {sql.PUBLISHED}, {sql.judged("published", "batch")}
SELECT feature_name, CAST({sql.instant("label_end - 1")} AS DATE) AS window_date, {sql.STATUS_COUNTS},
    avg(abs(number - batch_value)) AS mean_abs_diff, max(abs(number - batch_value)) AS max_abs_diff
FROM judged WHERE label_end IS NOT NULL GROUP BY ALL
"""

MISSING_FEATURE_WINDOWS = f"""
WITH {sql.BATCH}, {sql.UPDATES},
newest AS (SELECT entity_id, feature_name, max(label_end) AS newest_end FROM updates GROUP BY ALL)
SELECT entity_id, feature_name, computed_at, value AS batch_value,
    coalesce(newest_end > window_end, false) AS superseded
FROM batch ANTI JOIN feature_updates USING (entity_id, feature_name, computed_at)
LEFT JOIN newest USING (entity_id, feature_name)
WHERE entity_id <> '' AND window_end <= {sql.FINAL_WATERMARK}
"""

FEATURE_DISTRIBUTION_SKEW = f"""
WITH {sql.BATCH}, {sql.UPDATES}, {sql.PUBLISHED},
sides AS (
    SELECT feature_name, value AS x, value AS b, NULL AS s FROM batch WHERE value IS NOT NULL
    UNION ALL
    SELECT feature_name, number, NULL, number FROM published WHERE number IS NOT NULL),
gaps AS (
    SELECT *, abs(count(b) OVER upto / count(b) OVER whole
        - count(s) OVER upto / count(s) OVER whole) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature_name), upto AS (PARTITION BY feature_name ORDER BY x))
SELECT feature_name, count(b) AS batch_count, count(s) AS stream_count, avg(b) AS batch_mean,
    avg(s) AS stream_mean, max(gap) AS ks_distance
FROM gaps GROUP BY feature_name HAVING count(b) > 0 AND count(s) > 0
"""
