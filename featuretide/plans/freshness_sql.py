"""The freshness reports in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

FEATURE_FRESHNESS = f"""
WITH {sql.UPDATES}, {sql.SERVED},
aged AS (
    SELECT *,
        ((SELECT epoch_us(max(arrived_at)) FROM feature_updates) - epoch_us(arrived_at)) / 1e6
            AS age_s
    FROM served)
SELECT feature_name, count(*) AS entities, {sql.utc("max(arrived_at)")} AS last_received_at,
    min(age_s) AS freshness_s, avg(age_s) AS mean_age_s, max(age_s) AS oldest_age_s
FROM aged GROUP BY feature_name
"""

FEATURE_PUBLISH_DELAY = f"""
WITH {sql.UPDATES},
delays AS (
    SELECT feature_name, CAST({sql.instant("label_end - 1")} AS DATE) AS window_date,
        (epoch_us(min(arrived_at)) - label_end * 1000000) / 1e6 AS delay
    FROM updates WHERE label_end IS NOT NULL GROUP BY entity_id, feature_name, label_end),
days AS (
    SELECT feature_name, window_date, count(*) AS windows, list(delay ORDER BY delay) AS ascending
    FROM delays GROUP BY ALL)
SELECT feature_name, window_date, windows,
    ascending[(windows * 50 + 99) // 100] AS p50_delay_s,
    ascending[(windows * 95 + 99) // 100] AS p95_delay_s, ascending[windows] AS max_delay_s
FROM days
"""

FEATURE_OUTAGES = f"""
WITH {sql.UPDATES},
arrivals AS (
    SELECT DISTINCT feature_name, epoch_us(arrived_at) AS us FROM updates
    WHERE feature_name IN ('click_rate', 'engagement_rate')),
gaps AS (SELECT *, lag(us) OVER (PARTITION BY feature_name ORDER BY us) AS prior_us FROM arrivals)
SELECT feature_name, make_timestamp(prior_us) AS gap_start, make_timestamp(us) AS gap_end,
    (us - prior_us) / 1e6 AS gap_s
FROM gaps WHERE gap_s > CASE feature_name WHEN 'click_rate' THEN 7200 ELSE 600 END
"""
