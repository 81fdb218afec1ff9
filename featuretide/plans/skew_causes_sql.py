"""DuckDB SQL queries for the skew root-cause reports."""

from featuretide.operators import shared_sql as sql


def _values_differ(left: str, right: str) -> str:
    return f"""coalesce(abs({left} - {right}) >= 0.00001::DOUBLE,
        ({left} IS NULL) <> ({right} IS NULL))"""


def _filtered_vs_complete_sql(predicate: str, count_name: str, value_name: str) -> str:
    return f"""
WITH {sql.TIMED}, {sql.WATERMARKED},
uncategorized AS (SELECT *, CAST(NULL AS VARCHAR) AS category FROM marked),
{sql.features("complete", "uncategorized")},
{sql.features("kept", "uncategorized", predicate)}
SELECT entity_id, feature_name, {sql.label("window_end")} AS computed_at, b.events,
    b.events - coalesce(k.events, 0) AS {count_name}, b.value AS batch_value,
    k.value AS {value_name}, {_values_differ("b.value", "k.value")} AS is_skewed
FROM complete b LEFT JOIN kept k USING (entity_id, feature_name, window_end)
WHERE b.events > coalesce(k.events, 0)
"""


_IN_ARCHIVE = f"""CAST({sql.utc("arrived_at")} AS DATE)
    = CAST({sql.instant("window_end - 1")} AS DATE)"""

ARCHIVE_BOUNDARY_SKEW = _filtered_vs_complete_sql(
    _IN_ARCHIVE, "outside_events", "archive_value"
)

LATE_DATA_SKEW = _filtered_vs_complete_sql(
    sql.ON_TIME, "dropped_events", "stream_value"
)

METADATA_VERSION_SKEW = f"""
WITH {sql.TIMED}, {sql.PUBLISHED_CONTENTS}, {sql.WITH_PUBLISHED},
{sql.VERSIONS}, {sql.with_versions("timed")},
latest AS (SELECT user_id, category, hour_s, count(*) AS n FROM with_published GROUP BY ALL),
temporal AS (SELECT user_id, category, hour_s, count(*) AS n FROM with_versions GROUP BY ALL)
SELECT user_id, category, {sql.instant("hour_s")} AS window_start,
    coalesce(latest.n, 0) AS latest_affinity, coalesce(temporal.n, 0) AS asof_affinity
FROM latest FULL JOIN temporal USING (user_id, category, hour_s)
WHERE user_id IS NOT NULL AND category IS NOT NULL AND latest.n IS DISTINCT FROM temporal.n
"""

SKEW_CAUSE_ATTRIBUTION = f"""
WITH {sql.BATCH}, {sql.WATERMARKED}, {sql.VERSIONS}, {sql.with_versions("marked")},
{sql.features("temporal", "with_versions")},
{sql.features("streamed", "with_versions", sql.ON_TIME)},
flagged AS (
    SELECT entity_id, feature_name, window_end AS end_s,
        window_end > {sql.FINAL_WATERMARK} AS window_open,
        {_values_differ("b.value", "t.value")} AS metadata_changed,
        {_values_differ("t.value", "s.value")} AS late_data
    FROM batch b FULL JOIN temporal t USING (entity_id, feature_name, window_end)
    FULL JOIN streamed s USING (entity_id, feature_name, window_end))
SELECT entity_id, feature_name, {sql.instant("end_s")} AS window_end,
    window_open, metadata_changed, late_data
FROM flagged WHERE window_open OR metadata_changed OR late_data
"""
