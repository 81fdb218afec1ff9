"""DuckDB SQL queries for the rankings and rollups."""

from featuretide.operators import shared_sql as sql
from featuretide.plans.backfill_sql import ENGAGEMENT_RATE_SLIDING

TRENDING_CONTENT = f"""
SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start
        ORDER BY engagement_rate DESC, views DESC, content_id) AS INTEGER) AS place,
    content_id, views, engagement_rate
FROM ({ENGAGEMENT_RATE_SLIDING}) WHERE views >= 5 QUALIFY place <= 10
"""

USER_TOP_CATEGORIES = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS}, {sql.WITH_CURRENT},
counts AS (
    SELECT user_id, category, count(*) AS affinity FROM with_current
    WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, category) AS INTEGER)
        AS place,
    category, affinity, affinity / sum(affinity) OVER (PARTITION BY user_id) AS share
FROM counts QUALIFY place <= 3
"""

CREATOR_ENGAGEMENT_ROLLUP = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS},
known AS (
    SELECT CAST({sql.instant("t")} AS DATE) AS event_date, event_type, category, creator_id
    FROM timed JOIN current_contents USING (content_id))
SELECT event_date,
    CASE grouping(category, creator_id) WHEN 0 THEN 'creator' WHEN 1 THEN 'category'
        ELSE 'total' END AS level,
    category, creator_id, count(*) AS events, {sql.VIEWS} AS views, {sql.REACTIONS} AS reactions,
    {sql.ENGAGEMENT} AS engagement_rate
FROM known GROUP BY event_date, ROLLUP (category, creator_id)
"""
