"""Streaming user features as typed rows, over tumbling or sliding one-hour windows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from featuretide.functions import measures
from featuretide.functions.windows import HOURLY, SLIDING_HOUR, TimeWindows
from featuretide.operators.events import filter_timed_events
from featuretide.sources.logs import USER_EVENTS, Log, LogSource
from featuretide.sources.replay import DailyReplay
from featuretide.sources.tables import AppendTable, Load
from featuretide.streaming.job import (
    BACKLOG_OPTIONS,
    NO_DATA_BATCHES_KEY,
    RunOptions,
    StreamJob,
)
from featuretide.streaming.windows import closed_windows, in_windows

USER_WINDOWS_SCHEMA = (
    "user_id string, window_start timestamp, events bigint, clicks bigint, "
    "click_rate double, avg_dwell_time bigint"
)

_REPLAY_LOG = Log(
    "replayed",
    "user_id string, event_type string, dwell_time_ms int, event_timestamp string",
)

# Disable no-data micro-batches so that replayed batches run back to back, as in a busy stream.
_REPLAY_SETTINGS = {NO_DATA_BATCHES_KEY: "false"}


class UserWindowJob(StreamJob):
    """Appends each user's closed windows to ``output/windows`` exactly once, without updates.

    Late events for an already emitted window are dropped.
    """

    name = "user_windows"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
        shape: TimeWindows = HOURLY,
    ) -> None:
        super().__init__(spark, output, options)
        self.windows = AppendTable(spark, f"{self.output}/windows", USER_WINDOWS_SCHEMA)
        self._shape = shape

    def plan(self, events: DataFrame) -> DataFrame:
        windowed = in_windows(
            filter_timed_events(events), self._shape, self.options.delay_s
        )
        return closed_windows(
            windowed, ["user_id"], measures.user_counter_aggs()
        ).withColumns(
            {
                "window_start": timestamp_seconds(
                    col("window_end") - self._shape.length_s
                ),
                "click_rate": measures.click_rate(),
                "avg_dwell_time": measures.avg_dwell_time(),
            }
        )

    def deliver(self, batch: DataFrame, load: Load) -> None:
        self.windows.append(batch.filter(col("user_id").isNotNull()), load)


def replay_hourly_windows(
    events: DataFrame,
    output: str | None,
    options: RunOptions = BACKLOG_OPTIONS,
    deliveries: int | None = None,
) -> DataFrame:
    """Replay events as one micro-batch per arrival date and return the emitted hourly windows.

    Spark emits the windows closed by one batch at the end of the next, so they still include that
    next batch's events. Events with a null user ID are excluded and do not advance the watermark.

    ``options.interval`` sets the trigger interval. ``deliveries`` limits the number of batches; the
    next call with the same output resumes from there and includes any rows added since.
    """
    interval = options.interval or "0 seconds"
    settings = {**options.settings, **_REPLAY_SETTINGS}
    replay_options = replace(options, interval=interval, settings=settings)
    job = UserWindowJob(events.sparkSession, output, replay_options)
    replay = DailyReplay(job.spark, f"{job.output}/replay", _REPLAY_LOG)
    replay.prepare(events)
    replay.feed(job.start(replay.stream.filter(col("user_id").isNotNull())), deliveries)
    return job.windows.read()


def stream_user_features_with_drops(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Compute the hourly click rate over a simulated live stream that drops late events.

    A backlog is read as a single micro-batch, so none of its events are late. Replaying the log one
    day at a time shows the effect of Spark's watermark.
    """
    return replay_hourly_windows(USER_EVENTS.read(spark, logs), output, options).drop(
        "avg_dwell_time"
    )


def stream_sliding_user_features(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Stream user features over one-hour windows that slide every 5 minutes.

    Served values change smoothly instead of jumping on the hour, at the cost of twelve times as
    many windows.
    """
    job = UserWindowJob(spark, output, options, shape=SLIDING_HOUR)
    job.run(USER_EVENTS.follow(spark, logs))
    return job.windows.read().drop("clicks")
