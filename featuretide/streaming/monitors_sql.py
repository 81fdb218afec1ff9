"""DuckDB SQL equivalents of the monitors' final metrics."""

from featuretide.operators import shared_sql as sql
from featuretide.plans.health_sql import HEALTH_OVERVIEW

STREAM_EVENT_CLOCK = f"""
WITH {sql.TIMED}
SELECT count(*) AS events_seen, count(*) - count(t) AS events_skipped,
    greatest(max(t) * 1000, 0) AS latest_event_ms
FROM parsed
"""

STREAM_HEALTH_MONITOR = HEALTH_OVERVIEW

STREAM_LATE_EVENT_COUNTER = f"""
WITH {sql.TIMED}, {sql.WATERMARKED}
SELECT log_partition, count(*) AS events, count(*) - count(t) AS bad_times,
    count(*) FILTER (t < mark) AS late_events,
    count(*) FILTER (hour_s + 3600 <= mark) AS hour_drops,
    count(*) FILTER (pane_s + 300 <= mark) + count(*) FILTER (pane_s + 600 <= mark)
        + count(*) FILTER (pane_s + 900 <= mark) AS sliding_drops,
    {sql.instant("max(t) - 30")} AS watermark
FROM user_events LEFT JOIN marked USING (log_partition, log_offset) GROUP BY log_partition
"""

STREAM_SKEW_MONITOR = f"""
WITH {sql.BATCH}, {sql.UPDATES}, {sql.judged("updates", "batch")}
SELECT feature_name, date_trunc('hour', {sql.utc("arrived_at")}) AS arrival_hour, {sql.STATUS_COUNTS}
FROM judged WHERE computed_at <> '' GROUP BY ALL
"""
