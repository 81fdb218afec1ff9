"""Streaming monitors for event time, pipeline health, late events and batch/stream skew."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    greatest,
    lit,
    raise_error,
    timestamp_seconds,
    unix_seconds,
    when,
)

from featuretide.functions.columns import null_to_zero, sums
from featuretide.functions.text import all_non_empty
from featuretide.functions.times import hour_start, utc_date
from featuretide.functions.windows import HOURLY, SLIDING
from featuretide.operators.events import with_event_time
from featuretide.operators.features import batch_features
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import union_by_name
from featuretide.operators.store import (
    MISMATCH,
    PUBLISHED_KEY,
    SERVED_KEY,
    compare_with_batch,
    status_counters,
    with_window_end,
)
from featuretide.operators.watermarks import lateness_counters, with_max_event_time
from featuretide.plans.health import (
    HEALTH_LOGS,
    MARKS_SCHEMA,
    arrival_marks,
    merge_marks,
    overview,
    telling_readings,
)
from featuretide.sources.logs import (
    CONTENT_METADATA,
    FEATURE_UPDATES,
    JOB_METRICS,
    USER_EVENTS,
    LogSource,
)
from featuretide.sources.tables import AppendTable, KeyedTable, Load, SnapshotTable
from featuretide.sources.unseen import prune_stored_rows
from featuretide.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob, cached

CLOCK_SCHEMA = "events_seen bigint, events_skipped bigint, latest_event_ms bigint"
LATE_COUNTERS_SCHEMA = (
    "log_partition bigint, events bigint, bad_times bigint, late_events bigint, "
    "hour_drops bigint, sliding_drops bigint, watermark timestamp, last_offset bigint"
)
DROPPED_SCHEMA = (
    f"{USER_EVENTS.schema}, watermark timestamp, hour_drops int, sliding_drops int"
)
EXPECTED_SCHEMA = "entity_id string, feature_name string, feature_value double, ends_at timestamp, ends_on date"
MISMATCHES_SCHEMA = (
    "log_offset bigint, arrived_at timestamp, entity_id string, feature_name string, "
    "computed_at string, batch_value double, stream_value string"
)
STATUS_COUNTS_SCHEMA = "feature_name string, arrival_hour timestamp, matches bigint, mismatches bigint, pending bigint"


def _advance_clock(rows: DataFrame) -> DataFrame:
    return rows.agg(
        null_to_zero(F.sum("events_seen")).alias("events_seen"),
        null_to_zero(F.sum("events_skipped")).alias("events_skipped"),
        greatest(F.max("latest_event_ms"), lit(0)).alias("latest_event_ms"),
    )


class EventClockJob(StreamJob):
    """Tracks the latest event time in ``output/clock``. It starts at 0 and never decreases."""

    name = "event_clock"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.clock = KeyedTable(
            spark, f"{self.output}/clock", CLOCK_SCHEMA, _advance_clock
        )

    def plan(self, events: DataFrame) -> DataFrame:
        return with_event_time(events).select("event_s")

    def deliver(self, batch: DataFrame, load: Load) -> None:
        batch_metrics = batch.agg(
            count("*").alias("events_seen"),
            count_if(col("event_s").isNull()).alias("events_skipped"),
            (F.max("event_s") * 1000).alias("latest_event_ms"),
        )
        self.clock.upsert(batch_metrics, load)

    def figures(self) -> DataFrame:
        """Return the clock metrics as exactly one row, even before the first micro-batch."""
        return _advance_clock(self.clock.read())


class HealthMonitorJob(StreamJob):
    """Incrementally updates health metrics from the feature, metrics and event logs.

    ``output/marks`` is a single row and ``output/readings`` holds the latest polls, so a dashboard
    can call :meth:`figures` without scanning the logs. A poll may span several micro-batches.
    """

    name = "health_monitor"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.marks = KeyedTable(
            spark, f"{self.output}/marks", MARKS_SCHEMA, merge_marks
        )
        self.readings = KeyedTable(
            spark, f"{self.output}/readings", JOB_METRICS.schema, telling_readings
        )

    def plan(
        self, updates: DataFrame, metrics: DataFrame, events: DataFrame
    ) -> DataFrame:
        updates = updates.select("arrived_at", *SERVED_KEY)
        events = events.select("arrived_at", "event_timestamp")
        streams = zip(HEALTH_LOGS, (updates, metrics, events))
        return union_by_name(
            *(df.withColumn("log", lit(log.name)) for log, df in streams)
        )

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as df:
            updates, metrics, events = (
                df.filter(df.log == log.name) for log in HEALTH_LOGS
            )
            self.readings.upsert(metrics, load)
            self.marks.upsert(arrival_marks(updates, metrics, events), load)

    def figures(self, now: Column | None = None) -> DataFrame:
        """Return the health metrics as exactly one row, even before the first micro-batch."""
        return overview(self.marks.read(), self.readings.read(), now)


def current_health(spark: SparkSession, output: str) -> DataFrame:
    """Return health metrics relative to wall-clock time, so that a total outage is visible."""
    return HealthMonitorJob(spark, output).figures(current_timestamp())


def _merge_late_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("log_partition").agg(
        *sums("events", "bad_times", "late_events", "hour_drops", "sliding_drops"),
        F.max("watermark").alias("watermark"),
        F.max("last_offset").alias("last_offset"),
    )


class LateEventJob(StreamJob):
    """Counts late and dropped events exactly; Spark's built-in metric only counts dropped groups.

    ``output/counters`` has one row per log partition, and ``output/dropped`` holds every event
    dropped from at least one window. An event's watermark is the greater of the stored watermark
    and the one derived from lower offsets in its micro-batch, so results do not depend on batch
    boundaries and no partition has to be processed by a single task. The job fails if a micro-batch
    contains an offset at or below the last one processed for its partition.
    """

    name = "late_events"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.counters = KeyedTable(
            spark, f"{self.output}/counters", LATE_COUNTERS_SCHEMA, _merge_late_counters
        )
        self.dropped = AppendTable(spark, f"{self.output}/dropped", DROPPED_SCHEMA)

    def plan(self, events: DataFrame) -> DataFrame:
        return with_event_time(events)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        watermark_s = col("watermark_s")
        # The counters are committed last, so until then they hold the state before this batch.
        if self.counters.has(load):
            return
        with cached(self._with_watermark(batch)) as events:
            drops = events.withColumns(
                {
                    "watermark": timestamp_seconds(watermark_s),
                    "hour_drops": HOURLY.closed_count("event_s", watermark_s),
                    "sliding_drops": SLIDING.closed_count("event_s", watermark_s),
                }
            )
            self.dropped.append(
                drops.filter(col("hour_drops") + col("sliding_drops") > 0), load
            )
            counters = events.groupBy("log_partition").agg(
                count("*").alias("events"),
                count_if(col("event_s").isNull()).alias("bad_times"),
                *lateness_counters(watermark_s),
                timestamp_seconds(F.max("event_s") - self.options.delay_s).alias(
                    "watermark"
                ),
                F.max("log_offset").alias("last_offset"),
            )
            self.counters.upsert(counters, load)

    def _with_watermark(self, batch: DataFrame) -> DataFrame:
        partition_state = self.counters.read().select(
            "log_partition", "last_offset", unix_seconds("watermark").alias("stored_s")
        )
        out_of_order_message = format_string(
            "Offset %d of partition %d came after offset %d.",
            "log_offset",
            "log_partition",
            "last_offset",
        )
        watermark_s = when(
            col("log_offset") <= col("last_offset"), raise_error(out_of_order_message)
        ).otherwise(greatest(col("high_water_s") - self.options.delay_s, "stored_s"))
        events = lookup_join(
            with_max_event_time(batch), partition_state, ["log_partition"], "left"
        )
        return events.select(*batch.columns, watermark_s.alias("watermark_s"))


def _merge_status_counts(rows: DataFrame) -> DataFrame:
    by_feature_hour = rows.groupBy("feature_name", "arrival_hour")
    return by_feature_hour.agg(*sums("matches", "mismatches", "pending"))


def _with_end_time(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"ends_at": timestamp_seconds("window_end"), "ends_on": utc_date("window_end")}
    )


class SkewMonitorJob(StreamJob):
    """Compares each incoming feature update with a fixed batch baseline.

    ``output/verdicts`` holds status counts per feature and arrival hour, and ``output/mismatches``
    holds the mismatched updates with both values. The baseline is stored in ``output/expected``,
    partitioned by date, and each micro-batch reads only the windows it references.
    """

    name = "skew_monitor"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.expected = SnapshotTable(
            spark, f"{self.output}/expected", EXPECTED_SCHEMA, "ends_on"
        )
        self.mismatches = AppendTable(
            spark, f"{self.output}/mismatches", MISMATCHES_SCHEMA
        )
        self.verdicts = KeyedTable(
            spark, f"{self.output}/verdicts", STATUS_COUNTS_SCHEMA, _merge_status_counts
        )

    def fix_baseline(self, events: DataFrame, metadata_changes: DataFrame) -> None:
        """Compute the batch baseline unless it exists, so that restarts use the same values."""
        if not self.expected.exists():
            baseline = _with_end_time(batch_features(events, metadata_changes))
            self.expected.replace(baseline.sortWithinPartitions("ends_on", "ends_at"))

    def plan(self, updates: DataFrame) -> DataFrame:
        if not self.expected.exists():
            raise RuntimeError("Call fix_baseline before starting the skew monitor.")
        return updates.filter(all_non_empty(*PUBLISHED_KEY)).drop("message_key")

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as updates:
            self._judge(updates, load)

    def _judge(self, batch: DataFrame, load: Load) -> None:
        updates = _with_end_time(with_window_end(batch))
        key_columns = [*SERVED_KEY, "ends_at"]
        expected = prune_stored_rows(
            self.expected.read(), updates, key_columns, "ends_at", "ends_on"
        )
        expected = expected.withColumn("window_end", unix_seconds("ends_at"))
        with cached(
            compare_with_batch(batch, expected, keys_repeat=True)
        ) as comparison:
            self.mismatches.append(comparison.filter(col("status") == MISMATCH), load)
            arrival_hour = hour_start(unix_seconds("arrived_at")).alias("arrival_hour")
            status_counts = comparison.groupBy("feature_name", arrival_hour).agg(
                *status_counters()
            )
            self.verdicts.upsert(status_counts, load)


def stream_event_clock(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Stream the event log and track the latest event time, the reference for watermark lag.

    Returns one row, which also includes the number of events seen and the number skipped because
    they have no valid timestamp.
    """
    job = EventClockJob(spark, output, options)
    job.run(USER_EVENTS.follow(spark, logs))
    return job.figures()


def stream_health_monitor(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Incrementally track freshness, dropped late events and watermark lag.

    Returns the single-row health overview. Each log row is read only once, no matter how often the
    metrics are queried. Freshness is measured as of ``now``, which defaults to the last arrival.
    """
    job = HealthMonitorJob(spark, output, options)
    job.run(*(log.follow(spark, logs) for log in HEALTH_LOGS))
    return job.figures(None if now is None else lit(now))


def stream_late_event_counter(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Compute exact counts of late and dropped events in the stream, and store the dropped events.

    Returns one row per log partition, with its watermark. ``sliding_drops`` counts an event once
    for each sliding window it was dropped from.
    """
    job = LateEventJob(spark, output, options)
    job.run(USER_EVENTS.follow(spark, logs))
    return job.counters.read().drop("last_offset")


def stream_skew_monitor(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Compare each incoming feature update with the batch baseline.

    Statuses are counted per feature and arrival hour, so that alerts do not have to wait for the
    next skew report. Republished windows are also compared.
    """
    job = SkewMonitorJob(spark, output, options)
    job.fix_baseline(USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs))
    job.run(FEATURE_UPDATES.follow(spark, logs))
    return job.verdicts.read()
