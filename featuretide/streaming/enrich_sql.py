"""DuckDB SQL equivalents of the streaming metadata joins."""

from featuretide.operators import shared_sql as sql

STREAM_AFFINITY_TEMPORAL = f"""
WITH {sql.TIMED}, {sql.VERSIONS}, {sql.with_versions("timed")}
SELECT user_id, category, {sql.instant("hour_s")} AS window_start, count(*) AS affinity
FROM with_versions
WHERE user_id IS NOT NULL AND category IS NOT NULL AND hour_s + 3600 <= {sql.FINAL_WATERMARK}
GROUP BY ALL
"""

STREAM_ENRICH_LIVE_METADATA = """
WITH states AS (
    SELECT DISTINCT content_id, arrived_at,
        max(log_offset) OVER (PARTITION BY content_id ORDER BY arrived_at) AS seen
    FROM content_metadata)
SELECT e.log_partition, e.log_offset, e.user_id, e.content_id,
    CASE WHEN s.seen IS NULL THEN 'unknown' WHEN m.is_tombstone THEN 'deleted' ELSE 'known' END
        AS metadata_state,
    CASE WHEN NOT m.is_tombstone THEN m.category END AS category,
    CASE WHEN NOT m.is_tombstone THEN m.creator_id END AS creator_id
FROM user_events e
ASOF LEFT JOIN states s ON e.content_id = s.content_id AND e.arrived_at >= s.arrived_at
LEFT JOIN content_metadata m ON m.log_offset = s.seen
"""
