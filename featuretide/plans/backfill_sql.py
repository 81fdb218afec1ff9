"""The feature backfills in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

CLICK_RATE_HOURLY = f"""
WITH {sql.TIMED}
SELECT user_id, {sql.instant("hour_s")} AS window_start, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS clicks, {sql.CLICK_RATE} AS click_rate
FROM timed WHERE user_id IS NOT NULL GROUP BY user_id, hour_s
"""

AVG_DWELL_TIME_HOURLY = f"""
WITH {sql.TIMED}
SELECT user_id, {sql.instant("hour_s")} AS window_start, count(dwell_time_ms) AS dwell_count,
    {sql.AVG_DWELL} AS avg_dwell_time
FROM timed WHERE user_id IS NOT NULL GROUP BY user_id, hour_s
"""

ENGAGEMENT_RATE_SLIDING = f"""
WITH {sql.TIMED}
SELECT content_id, {sql.instant("pane_s + reach - 900")} AS window_start, {sql.VIEWS} AS views,
    count(*) FILTER (event_type = 'like') AS likes,
    count(*) FILTER (event_type = 'share') AS shares, {sql.ENGAGEMENT} AS engagement_rate
FROM timed, {sql.SLIDES} WHERE content_id IS NOT NULL GROUP BY ALL
"""

CATEGORY_AFFINITY_CURRENT = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS}, {sql.WITH_CURRENT}
SELECT user_id, category, {sql.instant("hour_s")} AS window_start, count(*) AS affinity
FROM with_current WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

CATEGORY_AFFINITY_ASOF = f"""
WITH {sql.TIMED}, {sql.VERSIONS}, {sql.with_versions("timed")}
SELECT user_id, category, {sql.instant("hour_s")} AS window_start, count(*) AS affinity
FROM with_versions WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

TRAILING_USER_FEATURES = f"""
WITH {sql.TIMED}
SELECT log_partition, log_offset, user_id, {sql.instant("t")} AS row_time,
    count(*) OVER w AS frame_events,
    count(CASE WHEN event_type = 'click' THEN 1 END) OVER w / nullif(count(*) OVER w, 0)
        AS click_rate,
    CAST(sum(dwell_time_ms) OVER w // nullif(count(dwell_time_ms) OVER w, 0) AS BIGINT)
        AS avg_dwell_time
FROM timed WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING)
"""
