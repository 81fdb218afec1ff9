"""The watermark replays in DuckDB SQL."""

from featuretide.operators import shared_sql as sql

LATE_EVENTS = f"""
WITH {sql.TIMED}, {sql.WATERMARKED}
SELECT log_partition, log_offset, user_id, content_id, {sql.instant("t")} AS row_time,
    {sql.instant("mark")} AS watermark, mark - t AS seconds_behind
FROM marked WHERE t < mark
"""

LATE_WINDOW_DROPS = f"""
WITH {sql.TIMED}, {sql.WATERMARKED},
drops AS (
    SELECT marked.*, 'hour' AS window_kind, hour_s AS start FROM marked WHERE hour_s + 3600 <= mark
    UNION ALL
    SELECT marked.*, 'sliding', pane_s + reach - 900 FROM marked, {sql.SLIDES}
    WHERE pane_s + reach <= mark)
SELECT log_partition, log_offset, window_kind, {sql.instant("start")} AS window_start,
    {sql.instant("t")} AS row_time, {sql.instant("mark")} AS watermark
FROM drops
"""

REPLAYED_FEATURES = f"""
WITH {sql.TIMED}, {sql.WATERMARKED}, {sql.CURRENT_CONTENTS},
categorized AS (
    SELECT e.*, c.category FROM marked e LEFT JOIN current_contents c USING (content_id)),
{sql.features("streamed", "categorized", sql.ON_TIME)}
SELECT entity_id, feature_name, {sql.label("window_end")} AS computed_at, value AS feature_value
FROM streamed WHERE window_end <= {sql.FINAL_WATERMARK}
"""

IDLE_AWARE_WATERMARK = f"""
WITH {sql.TIMED},
slotted AS (SELECT *, {sql.floor_to_multiple("epoch_us(arrived_at)", 5_000_000)} AS slot FROM timed),
marks AS (
    SELECT DISTINCT slot, log_partition,
        max(t) OVER (PARTITION BY log_partition ORDER BY slot) - 30 AS mark
    FROM slotted),
slots AS (
    SELECT slot, count(*) AS active_partitions, min(mark) AS slowest,
        first(log_partition ORDER BY mark, log_partition) AS slowest_partition
    FROM marks GROUP BY slot)
SELECT make_timestamp(slot) AS slot_start, active_partitions, slowest_partition,
    {sql.instant("slowest")} AS slowest_mark,
    {sql.instant("max(slowest) OVER (ORDER BY slot)")} AS watermark
FROM slots
"""

IDLE_PARTITION_PERIODS = f"""
WITH {sql.TIMED},
gaps AS (
    SELECT log_partition, epoch_us(arrived_at) AS us,
        epoch_us(coalesce(lead(arrived_at) OVER (PARTITION BY log_partition ORDER BY arrived_at),
            (SELECT max(arrived_at) FROM user_events))) AS next_us
    FROM timed)
SELECT log_partition, make_timestamp(us) AS idle_from, make_timestamp(next_us) AS idle_until,
    (next_us - us) / 1e6 AS idle_s
FROM gaps WHERE idle_s > 300
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {sql.TIMED}, {sql.WATERMARKED},
swept AS (
    SELECT *, mark + 30 - delay_s AS at_delay
    FROM (VALUES (0), (10), (30), (60), (90), (300), (3600)) delays(delay_s)
    LEFT JOIN marked ON true)
SELECT delay_s, count(t) AS events, count(*) FILTER (t < at_delay) AS late_events,
    count(*) FILTER (hour_s + 3600 <= at_delay) AS hour_drops,
    count(*) FILTER (pane_s + 300 <= at_delay) + count(*) FILTER (pane_s + 600 <= at_delay)
        + count(*) FILTER (pane_s + 900 <= at_delay) AS sliding_drops
FROM swept GROUP BY delay_s
"""
