"""The metadata reports in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

METADATA_CURRENT = f"""
WITH {sql.CURRENT_CONTENTS}
SELECT content_id, category, creator_id, publish_timestamp, log_offset, changes
FROM current_contents
"""

METADATA_LATEST_PUBLISHED = (
    f"WITH {sql.PUBLISHED_CONTENTS} SELECT * FROM published_contents"
)

METADATA_VERSION_HISTORY = f"""
WITH {sql.VERSIONS},
changed AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY content_id ORDER BY since)
    QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w
        OR creator_id IS DISTINCT FROM lag(creator_id) OVER w)
SELECT content_id, CAST(row_number() OVER w AS INTEGER) AS version_no, category, creator_id,
    {sql.instant("since")} AS valid_from, {sql.instant("lead(since) OVER w")} AS valid_to
FROM changed WINDOW w AS (PARTITION BY content_id ORDER BY since)
"""

UNMATCHED_CONTENT = f"""
WITH {sql.TIMED}, {sql.CURRENT_CONTENTS}
SELECT e.content_id,
    CASE WHEN c.log_offset IS NULL THEN 'no_metadata' WHEN c.is_tombstone THEN 'deleted'
        ELSE 'no_category' END AS reason,
    count(*) AS events, count(DISTINCT user_id) AS users,
    {sql.instant("min(t)")} AS first_event, {sql.instant("max(t)")} AS last_event
FROM timed e LEFT JOIN last_changes c ON e.content_id = c.content_id
WHERE user_id IS NOT NULL AND e.content_id IS NOT NULL AND (c.is_tombstone OR c.category IS NULL)
GROUP BY ALL
"""

ENRICH_EVENTS_ASOF = f"""
WITH {sql.TIMED}, {sql.VERSIONS}, {sql.with_versions("timed")}
SELECT log_partition, log_offset, user_id, content_id, {sql.instant("t")} AS row_time,
    category, creator_id, {sql.instant("since")} AS version_time, version_offset
FROM with_versions WHERE since IS NOT NULL
"""
