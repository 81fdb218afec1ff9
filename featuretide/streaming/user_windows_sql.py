"""DuckDB SQL equivalents of the streaming user window aggregations."""

from featuretide.operators import shared_sql as sql

# An event is dropped if its hourly window was closed at least two micro-batches earlier.
STREAM_USER_FEATURES_WITH_DROPS = f"""
WITH {sql.TIMED},
fed AS (
    SELECT *, CAST({sql.utc("arrived_at")} AS DATE) AS delivery FROM timed
    WHERE user_id IS NOT NULL),
deliveries AS (
    SELECT delivery, max(max(t)) OVER (ORDER BY delivery
        ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30 AS mark
    FROM (SELECT DISTINCT CAST({sql.utc("arrived_at")} AS DATE) AS delivery FROM user_events)
    LEFT JOIN fed USING (delivery) GROUP BY delivery)
SELECT user_id, {sql.instant("hour_s")} AS window_start, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks, {sql.CLICK_RATE} AS click_rate
FROM fed JOIN deliveries USING (delivery)
WHERE (mark IS NULL OR hour_s + 3600 > mark) AND hour_s + 3600 <= (SELECT max(t) - 30 FROM fed)
GROUP BY user_id, hour_s
"""

STREAM_SLIDING_USER_FEATURES = f"""
WITH {sql.TIMED}
SELECT user_id, {sql.instant("pane_s + reach - 3600")} AS window_start, count(*) AS events,
    {sql.CLICK_RATE} AS click_rate, {sql.AVG_DWELL} AS avg_dwell_time
FROM timed, generate_series(300, 3600, 300) slides(reach)
WHERE user_id IS NOT NULL AND pane_s + reach <= {sql.FINAL_WATERMARK} GROUP BY ALL
"""
