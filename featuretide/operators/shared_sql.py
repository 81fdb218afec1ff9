"""DuckDB SQL definitions of the operators, used to compose the ``*_sql`` modules.

The SQL is written for clarity, with plain windows and joins, and shares no code with the Spark
plans. Times are epoch seconds internally and are output as timezone-naive UTC timestamps.
"""


def parse_epoch_seconds(expr: str) -> str:
    """Return SQL that parses a timestamp string to epoch seconds, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN epoch_us(TRY_CAST(substr({expr}, 1, 19) AS TIMESTAMP)) // 1000000 END"""


def parse_double(expr: str) -> str:
    """Return SQL that parses a decimal string to a double, or null if it is invalid or not finite."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed})
        THEN {parsed} END"""


def floor_to_multiple(value: str, step: int) -> str:
    """Return SQL that rounds an integer down to a multiple of ``step``."""
    return f"(({value}) - (({value}) % {step} + {step}) % {step})"


def instant(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def label(window_end: str) -> str:
    """Return SQL that formats a window's ``computed_at`` string."""
    return f"strftime({instant(f'{window_end} - 1')}, '%Y-%m-%dT%H:%M:%SZ')"


CLICK_RATE = "count(*) FILTER (event_type = 'click') / count(*)"
AVG_DWELL = "CAST(sum(dwell_time_ms) // nullif(count(dwell_time_ms), 0) AS BIGINT)"
VIEWS = "count(*) FILTER (event_type = 'view')"
REACTIONS = "count(*) FILTER (event_type IN ('like', 'share'))"
ENGAGEMENT = f"coalesce({REACTIONS} / nullif({VIEWS}, 0), 0)"
SLIDES = "(VALUES (300), (600), (900)) slides(reach)"
FINAL_WATERMARK = "(SELECT max(t) - 30 FROM timed)"

TIMED = f"""
parsed AS (SELECT *, {parse_epoch_seconds("event_timestamp")} AS t FROM user_events),
timed AS (
    SELECT *, {floor_to_multiple("t", 3600)} AS hour_s, {floor_to_multiple("t", 300)} AS pane_s
    FROM parsed WHERE t IS NOT NULL)"""

WATERMARKED = """
marked AS (
    SELECT *, max(t) OVER (PARTITION BY log_partition ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS mark
    FROM timed)"""

CURRENT_CONTENTS = """
last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS changes FROM content_metadata
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY log_offset DESC) = 1),
current_contents AS (SELECT * FROM last_changes WHERE NOT is_tombstone)"""

PUBLISHED_CONTENTS = """
ordered_changes AS (
    SELECT *, row_number() OVER (ORDER BY publish_timestamp NULLS LAST, log_offset) AS n
    FROM content_metadata WHERE NOT is_tombstone),
published_contents AS (
    SELECT content_id,
        arg_max(category, n) FILTER (category IS NOT NULL) AS category,
        arg_max(creator_id, n) FILTER (creator_id IS NOT NULL) AS creator_id,
        max(publish_timestamp) AS publish_timestamp
    FROM ordered_changes GROUP BY content_id)"""

VERSIONS = f"""
versions AS (
    SELECT * FROM (SELECT *, {parse_epoch_seconds("publish_timestamp")} AS since FROM content_metadata)
    WHERE NOT is_tombstone AND since IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_id, since ORDER BY log_offset DESC) = 1)"""

WITH_CURRENT = """
with_current AS (
    SELECT e.*, c.category FROM timed e LEFT JOIN current_contents c USING (content_id))"""

WITH_PUBLISHED = """
with_published AS (
    SELECT e.*, c.category FROM timed e LEFT JOIN published_contents c USING (content_id))"""


def with_versions(events_table: str) -> str:
    """Build the ``with_versions`` CTE: events with the version in effect at event time, or nulls."""
    return f"""
with_versions AS (
    SELECT e.*, v.category, v.creator_id, v.since, v.log_offset AS version_offset
    FROM {events_table} e ASOF LEFT JOIN versions v ON e.content_id = v.content_id AND e.t >= v.since)"""


def features(cte_name: str, events_table: str, predicate: str = "true") -> str:
    """Build a CTE that computes the four features over events with a category column.

    ``predicate`` may reference event columns and ``window_end`` to exclude an event from a window.
    """
    hourly_events = f"""(SELECT *, hour_s + 3600 AS window_end FROM {events_table})
        WHERE user_id IS NOT NULL AND ({predicate})"""
    return f"""
{cte_name} AS (
    SELECT user_id AS entity_id, 'click_rate' AS feature_name, window_end,
        CAST({CLICK_RATE} AS DOUBLE) AS value, count(*) AS events
    FROM {hourly_events} GROUP BY ALL
    UNION ALL
    SELECT user_id, 'avg_dwell_time', window_end, {AVG_DWELL}, count(*) FROM {hourly_events} GROUP BY ALL
    UNION ALL
    SELECT user_id, 'affinity_' || category, window_end, count(*), count(*)
    FROM {hourly_events} AND category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT content_id, 'engagement_rate', window_end, {ENGAGEMENT}, count(*)
    FROM (SELECT *, pane_s + reach AS window_end FROM {events_table}, {SLIDES})
    WHERE content_id IS NOT NULL AND ({predicate}) GROUP BY ALL)"""


ON_TIME = "mark IS NULL OR window_end > mark"

BATCH = f"""{TIMED}, {PUBLISHED_CONTENTS}, {WITH_PUBLISHED},
{features("unlabelled", "with_published")},
batch AS (SELECT *, {label("window_end")} AS computed_at FROM unlabelled)"""

BASELINE = f"""{BATCH},
baseline AS (
    SELECT * FROM batch
    WHERE feature_name <> 'engagement_rate'
        OR window_end - 900 >= (SELECT min(pane_s) FROM timed))"""

UPDATES = f"""
updates AS (
    SELECT *, {parse_double("feature_value")} AS number, {parse_epoch_seconds("computed_at")} + 1 AS label_end
    FROM feature_updates WHERE entity_id <> '' AND feature_name <> '')"""

SERVED = """
served AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, feature_name ORDER BY log_offset DESC) = 1)"""

PUBLISHED = """
published AS (
    SELECT * FROM updates WHERE computed_at <> ''
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, feature_name, computed_at ORDER BY log_offset DESC) = 1)"""

VALUES_MATCH = """coalesce(
    abs(p.number - b.value) < 0.00001::DOUBLE, p.feature_value IS NULL AND b.value IS NULL)"""

STATUS_COUNTS = """count(*) FILTER (status = 'YES') AS matches,
    count(*) FILTER (status = 'NO') AS mismatches,
    count(*) FILTER (status = 'PENDING') AS pending"""


def judged(published_table: str, batch_table: str) -> str:
    """Build the ``judged`` CTE: published rows with their batch value and comparison status."""
    return f"""
judged AS (
    SELECT p.*, b.value AS batch_value,
        CASE WHEN b.window_end IS NULL THEN 'PENDING'
            WHEN {VALUES_MATCH} THEN 'YES' ELSE 'NO' END AS status
    FROM {published_table} p LEFT JOIN {batch_table} b USING (entity_id, feature_name, computed_at))"""


MESSAGES = """
messages AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(message_value AS JSON)) = 'OBJECT'
        THEN TRY_CAST(message_value AS JSON) END AS body
    FROM (SELECT DISTINCT * FROM topic_messages))"""

DECODED_EVENTS = """
event_messages AS (
    SELECT log_partition, log_offset,
        CASE WHEN (body ->> 'dwell_time_ms') IS NULL
            OR (json_type(body -> 'dwell_time_ms') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(body ->> 'dwell_time_ms' AS INTEGER) IS NOT NULL)
        THEN body END AS fields
    FROM messages WHERE topic = 'user-events'),
user_events AS (
    SELECT log_partition, log_offset, fields IS NULL AS malformed,
        fields ->> 'user_id' AS user_id, fields ->> 'content_id' AS content_id,
        fields ->> 'event_type' AS event_type,
        TRY_CAST(fields ->> 'dwell_time_ms' AS INTEGER) AS dwell_time_ms,
        fields ->> 'timestamp' AS event_timestamp
    FROM event_messages)"""

DECODED_METADATA = """
decoded_contents AS (
    SELECT message_key AS content_id, body ->> 'category' AS category,
        body ->> 'creator_id' AS creator_id, body ->> 'publish_timestamp' AS publish_timestamp,
        log_offset
    FROM messages
    WHERE topic = 'content-metadata' AND message_key IS NOT NULL
        AND (message_value IS NULL OR body IS NOT NULL)
    QUALIFY message_value IS NOT NULL AND row_number() OVER (
        PARTITION BY message_key ORDER BY log_offset DESC, log_partition DESC) = 1)"""
