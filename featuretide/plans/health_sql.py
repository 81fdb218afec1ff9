"""The health reports in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

_READINGS = f"""
readings AS (
    SELECT *, CASE WHEN abs(number) < 1e15 THEN number END AS reading
    FROM (SELECT DISTINCT *, {sql.parse_double("metric_value")} AS number FROM job_metrics)
    WHERE job_status = 'RUNNING')"""

_POLLS = f"""{_READINGS},
chosen AS (
    SELECT * FROM readings
    QUALIFY rank() OVER (PARTITION BY polled_at ORDER BY job_position, job_id) = 1),
polls AS (
    SELECT {sql.utc("polled_at")} AS polled_at, job_id,
        CAST(trunc(coalesce(sum(CAST(CAST(reading AS VARCHAR) AS DECIMAL(38, 12)))
            FILTER (contains(metric_id, 'numLateRecordsDropped')), 0)) AS BIGINT)
            AS late_events_dropped,
        CAST(trunc(max(reading)
            FILTER (contains(metric_id, 'currentInputWatermark') AND reading > 0)) AS BIGINT)
            AS watermark_ms
    FROM chosen GROUP BY ALL)"""

METRICS_POLL_ROLLUP = f"WITH {_POLLS} SELECT * FROM polls"

HEALTH_OVERVIEW = f"""
WITH {sql.TIMED}, {sql.UPDATES}, {_POLLS},
figures AS (
    SELECT epoch_us(greatest((SELECT max(arrived_at) FROM feature_updates),
            (SELECT max(polled_at) FROM job_metrics),
            (SELECT max(arrived_at) FROM user_events))) AS now_us,
        (SELECT epoch_us(max(arrived_at)) FROM updates WHERE feature_name = 'click_rate')
            AS click_us,
        (SELECT epoch_us(max(arrived_at)) FROM updates WHERE feature_name = 'engagement_rate')
            AS engagement_us,
        (SELECT late_events_dropped FROM polls ORDER BY polled_at DESC LIMIT 1) AS dropped,
        (SELECT watermark_ms FROM polls WHERE watermark_ms IS NOT NULL
            ORDER BY polled_at DESC LIMIT 1) AS watermark_ms,
        (SELECT max(t) * 1000 FROM timed) AS latest_ms)
SELECT make_timestamp(now_us) AS as_of, (now_us - click_us) / 1e6 AS click_rate_freshness_s,
    (now_us - engagement_us) / 1e6 AS engagement_rate_freshness_s,
    coalesce(dropped, 0) AS late_events_dropped, watermark_ms,
    greatest((latest_ms - watermark_ms) / 1000, 0) AS watermark_lag_s
FROM figures
"""

WATERMARK_LAG_TIMELINE = f"""
WITH {sql.TIMED}, {_POLLS},
clock AS (
    SELECT DISTINCT {sql.utc("arrived_at")} AS arrived,
        max(t) OVER (ORDER BY arrived_at) * 1000 AS latest_event_ms
    FROM timed)
SELECT polled_at, watermark_ms, latest_event_ms,
    greatest((latest_event_ms - watermark_ms) / 1000, 0) AS lag_s
FROM polls ASOF LEFT JOIN clock ON polled_at >= arrived
WHERE watermark_ms IS NOT NULL
"""

LATE_COUNTER_INCREASES = f"""
WITH {_READINGS},
steps AS (
    SELECT job_id, polled_at, CAST(trunc(max(reading)) AS BIGINT) AS total,
        lag(CAST(trunc(max(reading)) AS BIGINT))
            OVER (PARTITION BY job_id, vertex_id, metric_id ORDER BY polled_at) AS prior_total
    FROM readings WHERE contains(metric_id, 'numLateRecordsDropped') AND reading IS NOT NULL
    GROUP BY job_id, vertex_id, metric_id, polled_at)
SELECT job_id, date_trunc('hour', {sql.utc("polled_at")}) AS hour_start,
    CAST(sum(CASE WHEN prior_total IS NULL THEN 0 WHEN total < prior_total THEN total
        ELSE total - prior_total END) AS BIGINT) AS dropped,
    count(*) FILTER (total < prior_total) AS resets
FROM steps GROUP BY ALL
"""
