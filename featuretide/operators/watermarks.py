"""Reconstruct the watermark in effect when each event of a stored log was read.

An event's watermark is the maximum event time at lower offsets of its partition, minus the allowed
delay. A window is closed, and drops the event, if it ends at or before that watermark.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, greatest, when

from featuretide.functions.columns import ColumnOrName, null_to_zero
from featuretide.functions.times import floor_to
from featuretide.functions.windows import HOURLY, SLIDING, WATERMARK_DELAY_S
from featuretide.operators.joins import broadcast_if_small, lookup_join
from featuretide.operators.running import BlockedOrder, preceding_max
from featuretide.session import checkpointed

# Offsets are unique in a partition, so a block holds at most 2**14 events. The second level keeps
# the number of blocks per task bounded when offsets are sparse.
_OFFSET_BLOCK_SIZES = (2**14, 2**36)

# Pane length in seconds. Events in the same pane belong to the same windows.
_PANE_S = SLIDING.slide_s
_PANE_KEY = ("log_partition", "pane_s")


def with_max_event_time(timed_events: DataFrame) -> DataFrame:
    """Add ``high_water_s``: the maximum event time at lower offsets of the event's partition."""
    order = BlockedOrder.of_integers(
        ["log_partition"], "log_offset", *_OFFSET_BLOCK_SIZES
    )
    return preceding_max(timed_events, order, high_water_s=col("event_s"))


def with_watermark(
    timed_events: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Add ``watermark_s``: ``high_water_s`` minus ``delay_s``; null for a partition's first event."""
    return with_max_event_time(timed_events).withColumn(
        "watermark_s", col("high_water_s") - delay_s
    )


def lateness_counters(watermark_s: Column) -> list[Column]:
    """Return aggregates that count late events and their drops from hourly and sliding windows."""
    return [
        count_if(col("event_s") < watermark_s).alias("late_events"),
        null_to_zero(F.sum(HOURLY.closed_count("event_s", watermark_s))).alias(
            "hour_drops"
        ),
        null_to_zero(F.sum(SLIDING.closed_count("event_s", watermark_s))).alias(
            "sliding_drops"
        ),
    ]


def with_last_dropped_window_end(
    timed_events: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Add ``missed_end``: the latest end among the windows that dropped the event, or null.

    Features need only this value, which is far cheaper to compute than the full watermark. Events
    are not sorted, only compared with the offsets at which their windows closed. That lookup has one
    row per partition and pane, and as long as it can be broadcast the events are not shuffled either.
    """
    events_with_pane = timed_events.withColumn("pane_s", floor_to("event_s", _PANE_S))
    closing_offsets = checkpointed(_get_closing_offsets(events_with_pane, delay_s))
    closing_offsets = broadcast_if_small(closing_offsets, closing_offsets.count())
    window_ends = _window_ends("pane_s")
    missed_ends = (
        when(col("log_offset") > col(name), end) for name, end in window_ends.items()
    )
    return lookup_join(events_with_pane, closing_offsets, _PANE_KEY, "left").select(
        *timed_events.columns, greatest(*missed_ends).alias("missed_end")
    )


def is_on_time(window_end: Column) -> Column:
    """Check whether one of an event's windows was still open, based on its ``missed_end``."""
    return col("missed_end").isNull() | (window_end > col("missed_end"))


def _window_ends(time_s: ColumnOrName) -> dict[str, Column]:
    """Return the ends of the windows containing ``time_s``, keyed by closing offset column name."""
    ends = [*HOURLY.ends(time_s), *SLIDING.ends(time_s)]
    return {f"closing_{i}": end for i, end in enumerate(ends)}


def _get_closing_offsets(events_with_pane: DataFrame, delay_s: int) -> DataFrame:
    """Return the first offset that advanced the watermark to each window end, per partition and pane.

    Watermark values and window ends are merged into one timeline, and each window end takes the
    minimum offset at or after it. The timeline has a few rows per pane, so its size scales with the
    time range rather than the event volume.
    """
    window_ends = _window_ends("pane_s")
    time_s = col("instant_s")
    watermark_pane = floor_to(col("event_s") - delay_s, _PANE_S).alias("reached_s")
    latest_first = Window.partitionBy("log_partition").orderBy(time_s.desc())
    watermark_offset = when(time_s == col("reached_s"), col("first_offset"))
    return (
        events_with_pane.groupBy(*_PANE_KEY, watermark_pane)
        .agg(F.min("log_offset").alias("first_offset"))
        .withColumn("instant_s", explode(array("reached_s", *window_ends.values())))
        .withColumn("closing", F.min(watermark_offset).over(latest_first))
        .groupBy(*_PANE_KEY)
        .agg(
            *(
                F.min(when(time_s == end, col("closing"))).alias(name)
                for name, end in window_ends.items()
            )
        )
    )
