"""Replay watermarks over the stored log to report late events and their impact.

The events a live stream drops depend on its micro-batch boundaries. These reports use
record-at-a-time semantics instead, so results depend only on the log: an event's watermark is the
maximum event time at earlier offsets in its partition, minus the watermark delay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from featuretide.functions.times import DAY, floor_to
from featuretide.functions.windows import (
    HOURLY,
    SLIDING,
    WATERMARK_DELAY_S,
    computed_at,
)
from featuretide.operators.events import final_watermark_s, filter_timed_events
from featuretide.operators.features import build_all_terms, aggregate_window_values
from featuretide.operators.metadata import current_metadata
from featuretide.operators.rows import last_arrival
from featuretide.operators.running import BlockedOrder, running_max
from featuretide.operators.silences import find_arrival_gaps
from featuretide.operators.watermarks import (
    is_on_time,
    lateness_counters,
    with_max_event_time,
    with_last_dropped_window_end,
    with_watermark,
)
from featuretide.session import checkpointed
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource

# A partition that is idle for this long no longer holds back the watermark.
IDLE_TIMEOUT_S = 5
CANDIDATE_DELAYS_S = (0, 10, 30, 60, 90, 300, 3600)


def find_late_events(events: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Return events whose event time is strictly before their watermark."""
    return (
        with_watermark(filter_timed_events(events), delay_s)
        .filter(col("event_s") < col("watermark_s"))
        .select(
            "log_partition",
            "log_offset",
            "user_id",
            "content_id",
            timestamp_seconds("event_s").alias("row_time"),
            timestamp_seconds("watermark_s").alias("watermark"),
            (col("watermark_s") - col("event_s")).alias("seconds_behind"),
        )
    )


def find_window_drops(events: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Return one row per late event and assigned window that closed before the event arrived."""
    windows = [
        struct(
            lit(kind).alias("window_kind"),
            timestamp_seconds(window_end - spec.length_s).alias("window_start"),
            timestamp_seconds(window_end).alias("window_end"),
        )
        for kind, spec in (("hour", HOURLY), ("sliding", SLIDING))
        for window_end in spec.ends(unix_seconds("row_time"))
    ]
    return (
        find_late_events(events, delay_s)
        .select(
            "log_partition",
            "log_offset",
            inline(array(*windows)),
            "row_time",
            "watermark",
        )
        .filter(col("window_end") <= col("watermark"))
        .drop("window_end")
    )


def replay_features(
    events: DataFrame, changelog: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Compute features for each closed window, excluding events that arrived after it closed."""
    terms = build_all_terms(
        with_last_dropped_window_end(filter_timed_events(events), delay_s),
        current_metadata(changelog),
    )
    end_s = col("window_end")
    emitted_terms = terms.filter(
        is_on_time(end_s) & (end_s <= final_watermark_s(events, delay_s))
    )
    return aggregate_window_values(emitted_terms).select(
        "entity_id", "feature_name", computed_at().alias("computed_at"), "feature_value"
    )


def compute_job_watermark(
    events: DataFrame, idle_s: int = IDLE_TIMEOUT_S, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Compute the global watermark for each non-empty arrival-time slot of ``idle_s`` seconds.

    The watermark tracks the slowest partition active in the slot and never decreases.
    """
    arrivals = (
        filter_timed_events(events)
        .groupBy(
            "log_partition",
            floor_to(unix_seconds("arrived_at"), idle_s).alias("slot_s"),
        )
        .agg(F.max("event_s").alias("newest_s"))
    )
    partition_watermarks = running_max(
        arrivals,
        BlockedOrder.of_integers(["log_partition"], "slot_s", DAY),
        mark_s=col("newest_s") - delay_s,
    )
    slot_watermarks = partition_watermarks.groupBy("slot_s").agg(
        count("*").alias("active_partitions"),
        F.min(struct("mark_s", "log_partition")).alias("slowest"),
    )
    return running_max(
        checkpointed(slot_watermarks),
        BlockedOrder.of_integers([], "slot_s", DAY),
        watermark_s=col("slowest.mark_s"),
    ).select(
        timestamp_seconds("slot_s").alias("slot_start"),
        "active_partitions",
        col("slowest.log_partition").alias("slowest_partition"),
        timestamp_seconds("slowest.mark_s").alias("slowest_mark"),
        timestamp_seconds("watermark_s").alias("watermark"),
    )


def find_idle_periods(
    events: DataFrame, threshold_s: int = SLIDING.slide_s
) -> DataFrame:
    """Find per-partition arrival gaps over ``threshold_s`` between events with valid timestamps.

    A watermark that waits for every partition stalls during these gaps. The default threshold is
    one slide interval, since any longer stall is guaranteed to delay a window. A partition that
    never resumes is considered idle until the log's last arrival.
    """
    gaps = find_arrival_gaps(
        filter_timed_events(events),
        "log_partition",
        lit(threshold_s),
        last_arrival(events),
    )
    return gaps.toDF("log_partition", "idle_from", "idle_until", "idle_s")


def sweep_watermark_delays(
    events: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Count late events and window drops for each watermark delay in one pass over the log."""
    delay_metrics = [
        struct(
            lit(delay_s).alias("delay_s"),
            count("*").alias("events"),
            *lateness_counters(col("high_water_s") - delay_s),
        )
        for delay_s in delays_s
    ]
    totals = with_max_event_time(filter_timed_events(events)).agg(
        array(*delay_metrics).alias("outcomes")
    )
    return totals.select(inline("outcomes"))


def late_events(spark: SparkSession, logs: LogSource) -> DataFrame:
    """List events that arrived behind the watermark, with their lateness in seconds.

    Useful for identifying slow producers and clock skew. A late event is not necessarily dropped,
    since its windows may still be open.
    """
    return find_late_events(USER_EVENTS.read(spark, logs))


def late_window_drops(spark: SparkSession, logs: LogSource) -> DataFrame:
    """List each (event, window) pair dropped because the window had already closed.

    An event belongs to one ``hour`` and three ``sliding`` windows, and can miss any number of them.
    """
    return find_window_drops(USER_EVENTS.read(spark, logs))


def replayed_features(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Reproduce the features that a live stream would have emitted from the stored log.

    Late events are dropped from closed windows, and open windows are not emitted. Training on these
    values avoids training-serving skew.
    """
    events = USER_EVENTS.read(spark, logs)
    changelog = CONTENT_METADATA.read(spark, logs)
    return replay_features(events, changelog)


def idle_aware_watermark(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Replay the global watermark, ignoring idle partitions.

    Returns one row per 5-second slot in which events arrived. Each row identifies the slowest
    active partition, which is the one to investigate when windows close late.
    """
    return compute_job_watermark(USER_EVENTS.read(spark, logs))


def idle_partition_periods(spark: SparkSession, logs: LogSource) -> DataFrame:
    """List partition idle periods long enough to stall a watermark that has no idle timeout.

    Returns one row per gap of over five minutes. Events without a valid timestamp do not end a
    gap, since they do not advance the watermark.
    """
    return find_idle_periods(USER_EVENTS.read(spark, logs))


def watermark_delay_sweep(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Compare data loss across candidate watermark delays to help choose one.

    Returns one row per delay. A longer delay drops fewer events but adds the same amount of
    publish latency to every feature.
    """
    return sweep_watermark_delays(USER_EVENTS.read(spark, logs))
