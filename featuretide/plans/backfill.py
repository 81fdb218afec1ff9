"""Backfills of individual features over the whole event log, with their underlying counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
)

from featuretide.functions import measures
from featuretide.functions.columns import null_to_zero
from featuretide.functions.measures import is_event_type
from featuretide.functions.times import HOUR, floor_to
from featuretide.functions.windows import HOURLY, SLIDING, TimeWindows
from featuretide.operators.events import filter_timed_events
from featuretide.operators.features import hourly_affinity
from featuretide.operators.joins import lookup_join
from featuretide.operators.metadata import current_metadata, with_category, with_version
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource

# Trailing frames are computed in blocks of this many frame lengths.
_FRAMES_PER_BLOCK = 24


def user_windows(events: DataFrame, windows: TimeWindows = HOURLY) -> DataFrame:
    """Compute the counters, click rate and average dwell time per user and window."""
    return (
        filter_timed_events(events, "user_id")
        .withColumn("window_start", explode(windows.starts("event_s")))
        .groupBy("user_id", "window_start")
        .agg(*measures.user_counter_aggs())
        .withColumns(
            {
                "click_rate": measures.click_rate(),
                "avg_dwell_time": measures.avg_dwell_time(),
            }
        )
    )


def compute_content_features(
    events: DataFrame, windows: TimeWindows = SLIDING
) -> DataFrame:
    """Compute views, likes, shares and the engagement rate per content and window."""
    return (
        filter_timed_events(events, "content_id")
        .withColumn("window_start", explode(windows.starts("event_s")))
        .groupBy("content_id", "window_start")
        .agg(
            count_if(is_event_type("view")).alias("views"),
            count_if(is_event_type("like")).alias("likes"),
            count_if(is_event_type("share")).alias("shares"),
        )
        .withColumn(
            "engagement_rate", measures.engagement_rate(col("likes") + col("shares"))
        )
    )


def compute_current_affinity(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compute hourly affinity, attributing each event to its content's current category."""
    timed_events = filter_timed_events(events, "user_id")
    return hourly_affinity(
        with_category(timed_events, current_metadata(changelog), "inner")
    )


def compute_as_of_affinity(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compute hourly affinity, attributing each event to the category in effect at event time."""
    versioned_events = with_version(
        filter_timed_events(events, "user_id", "content_id"), changelog
    )
    return hourly_affinity(
        versioned_events.withColumn("category", col("version.category"))
    )


def compute_trailing_features(events: DataFrame, frame_s: int = HOUR) -> DataFrame:
    """Compute user features over the ``frame_s`` seconds before each event, excluding its own second.

    A user's events are pre-aggregated to one row per second and split into time blocks, each of
    which also includes the preceding frame. This bounds the size of a window partition however
    active the user is. Each frame is the difference of two running sums, which Spark computes in
    linear time, whereas it would re-aggregate a sliding frame for every row.
    """
    timed_events = filter_timed_events(events, "user_id")
    block_s = _FRAMES_PER_BLOCK * frame_s
    event_block = floor_to("event_s", block_s)
    last_block = floor_to(col("event_s") + frame_s, block_s)
    per_second_totals = (
        timed_events.groupBy("user_id", "event_s")
        .agg(*measures.user_counter_aggs())
        .withColumn("block", explode(sequence(event_block, last_block, lit(block_s))))
    )

    window_spec = Window.partitionBy("block", "user_id").orderBy("event_s")
    to_frame_end = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    to_frame_start = window_spec.rangeBetween(Window.unboundedPreceding, -frame_s - 1)
    frame_sum_exprs = {
        name: null_to_zero(F.sum(name).over(to_frame_end))
        - null_to_zero(F.sum(name).over(to_frame_start))
        for name in measures.USER_COUNTERS
    }
    frame_totals = (
        per_second_totals.withColumns(frame_sum_exprs)
        .filter(col("block") == event_block)
        .drop("block")
    )

    return lookup_join(
        timed_events, frame_totals, ["user_id", "event_s"], "left"
    ).select(
        "log_partition",
        "log_offset",
        "user_id",
        timestamp_seconds("event_s").alias("row_time"),
        col("events").alias("frame_events"),
        measures.click_rate().alias("click_rate"),
        measures.avg_dwell_time().alias("avg_dwell_time"),
    )


def click_rate_hourly(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Backfill the hourly click rate for each user.

    Late events, duplicates and events of unknown type are all included. The underlying counts are
    returned with the rate, so that hours can be rolled up into longer periods.
    """
    hourly_features = user_windows(USER_EVENTS.read(spark, logs))
    return hourly_features.select(
        "user_id", "window_start", "events", "clicks", "click_rate"
    )


def avg_dwell_time_hourly(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Backfill the hourly average dwell time for each user, in whole milliseconds.

    The average covers all events with a non-null dwell time, so the zeros from clicks, likes and
    shares lower it. ``dwell_count`` is the number of events averaged.
    """
    hourly_features = user_windows(USER_EVENTS.read(spark, logs))
    return hourly_features.select(
        "user_id", "window_start", "dwell_count", "avg_dwell_time"
    )


def engagement_rate_sliding(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Backfill the engagement rate per content over 15-minute windows with a 5-minute slide.

    Every event falls in three windows, even at the start of the log. Reactions need not follow a
    view in the same window, so the rate can exceed 1.
    """
    return compute_content_features(USER_EVENTS.read(spark, logs))


def category_affinity_current(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Backfill hourly event counts per user and category, using current metadata.

    This is what the feature job would compute if it replayed the log today. Events on content that
    currently has no category are excluded.
    """
    events = USER_EVENTS.read(spark, logs)
    changelog = CONTENT_METADATA.read(spark, logs)
    return compute_current_affinity(events, changelog)


def category_affinity_asof(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Backfill hourly event counts per user and category, using point-in-time metadata.

    A later recategorization does not leak into earlier hours. Events that predate their content's
    first version are excluded.
    """
    events = USER_EVENTS.read(spark, logs)
    changelog = CONTENT_METADATA.read(spark, logs)
    return compute_as_of_affinity(events, changelog)


def trailing_user_features(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Compute user features over a rolling one-hour window before each event.

    Returns one row per event. The frame excludes the event's own second, so the values reflect only
    earlier events.
    """
    return compute_trailing_features(USER_EVENTS.read(spark, logs))
