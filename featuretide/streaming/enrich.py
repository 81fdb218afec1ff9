"""Streaming jobs that enrich events with changing metadata.

Spark's stream-stream join would match an event to every version of its content, and keyed state
would skew all events for a hot content ID into one task. These jobs instead read both logs in one
query. Each micro-batch appends its metadata to a stored changelog, then as-of joins its events to
it. The changelog scan is filtered to the content IDs that those events reference.
"""

import logging
import math
import threading
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros, when

from featuretide.functions.times import MICROS
from featuretide.functions.windows import HOURLY
from featuretide.operators.as_of import as_of_join
from featuretide.operators.events import filter_timed_events
from featuretide.operators.features import AFFINITY_SCHEMA, hourly_affinity
from featuretide.operators.joins import prefilter_by_keys
from featuretide.operators.metadata import with_version
from featuretide.operators.rows import union_by_name
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource
from featuretide.sources.tables import AppendTable, KeyedTable, Load, SnapshotTable
from featuretide.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob, cached
from featuretide.streaming.windows import closed_windows, in_windows

logger = logging.getLogger(__name__)

METADATA_IDLE_S = 60

_POSITION_COLUMNS = ["log_partition", "log_offset"]
_EVENT_SCHEMA = (
    "log_partition bigint, log_offset bigint, user_id string, content_id string"
)
_WATERMARKS_SCHEMA = "metadata_us bigint, released_us bigint"


def _is_change() -> Column:
    return col("is_tombstone").isNotNull()


class _MetadataJoinJob(StreamJob):
    """Stores the changelog in ``output/changelog`` and appends results to ``output/results``."""

    results_schema: str

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        # Rows are never updated; a keyed table is used because it compacts its commits.
        self.changelog = KeyedTable(
            spark,
            f"{self.output}/changelog",
            CONTENT_METADATA.schema,
            lambda changes: changes,
            order_by="content_id",
        )
        self.results = AppendTable(spark, f"{self.output}/results", self.results_schema)

    def _changes_for(self, events: DataFrame, row_count: int) -> DataFrame:
        return prefilter_by_keys(
            self.changelog.read(), events, ["content_id"], row_count
        )


class TemporalAffinityJob(_MetadataJoinJob):
    """Computes hourly affinity using each content's category as of event time.

    Event counts per user, content and second are held in window state until the hour closes. Any
    version received by then is used, including backdated ones. Only events carry a watermark, so
    an idle metadata stream does not delay output.
    """

    name = "temporal_affinity"
    results_schema = AFFINITY_SCHEMA

    def plan(self, events: DataFrame, changes: DataFrame) -> DataFrame:
        keys = ["user_id", "content_id", "event_s"]
        count = F.count("*").alias("events")
        windowed_df = in_windows(
            filter_timed_events(events), HOURLY, self.options.delay_s
        )
        return union_by_name(closed_windows(windowed_df, keys, [count]), changes)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as df:
            change_count, closed_count = df.agg(
                count_if(_is_change()), count_if(~_is_change())
            ).first()
            if change_count:
                self.changelog.upsert(df.filter(_is_change()), load)
            if closed_count:
                closed_df = df.filter(~_is_change())
                joined_df = with_version(
                    closed_df, self._changes_for(closed_df, closed_count)
                )
                categorized_df = joined_df.withColumn(
                    "category", col("version.category")
                )
                self.results.append(
                    hourly_affinity(categorized_df, col("events")), load
                )


def _advance_watermarks(frontiers: DataFrame) -> DataFrame:
    return frontiers.agg(*(F.max(name).alias(name) for name in frontiers.columns))


class LiveEnrichmentJob(_MetadataJoinJob):
    """Enriches each event with metadata as of its arrival time. Results are never updated.

    The two logs are merged by arrival time, regardless of which is read ahead. An event is buffered
    in ``output/pending`` until the latest metadata arrival exceeds its own by more than the
    watermark delay. A live job also emits it once it has been buffered for ``idle_timeout_s``
    seconds with no new metadata. If ``is_bounded`` is set, the buffer is flushed when the run ends.

    Late metadata that should have applied to already emitted events goes to ``output/overtaken``.
    """

    name = "live_enrichment"
    results_schema = (
        f"{_EVENT_SCHEMA}, metadata_state string, category string, creator_id string"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
        is_bounded: bool = False,
        idle_timeout_s: float = METADATA_IDLE_S,
    ) -> None:
        super().__init__(spark, output, options)
        pending_schema = f"{_EVENT_SCHEMA}, arrived_at timestamp, held_since_s double"
        self.pending = SnapshotTable(spark, f"{self.output}/pending", pending_schema)
        self.overtaken = AppendTable(
            spark, f"{self.output}/overtaken", CONTENT_METADATA.schema
        )
        # Watermarks: the latest arrival times of the metadata read and of the events emitted.
        self.frontiers = KeyedTable(
            spark, f"{self.output}/frontiers", _WATERMARKS_SCHEMA, _advance_watermarks
        )
        self._complete = is_bounded
        self._idle_s = idle_timeout_s
        self._quiet_since_s = time.time()
        self._may_hold_events = True
        self._pending_lags = True
        self._deliveries = 0
        self._frontier_us: int | None = None
        self._writing = threading.Lock()

    def plan(self, events: DataFrame, changes: DataFrame) -> DataFrame:
        return union_by_name(
            events.select(*_POSITION_COLUMNS, "arrived_at", "user_id", "content_id"),
            changes,
        )

    def run(self, *streams: DataFrame) -> None:
        super().run(*streams)
        if self._complete:
            self._release_held_before(math.inf)

    def attend(self) -> None:
        with self._writing:
            if (
                self.options.interval
                and time.time() >= self._quiet_since_s + self._idle_s
            ):
                self._quiet_since_s = time.time()
                self._release_held_before(time.time() - self._idle_s)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with self._writing, cached(batch) as df:
            self._frontier_us = self._take_changes(df.filter(_is_change()), load)
            if self.pending.has(load):
                self.pending.replace(self._waiting())
            else:
                events = df.filter(~_is_change()).withColumn(
                    "held_since_s", lit(time.time())
                )
                self.pending.replace(union_by_name(events, self._waiting()), load)
            self._pending_lags = False
            self._deliveries += 1

            if not self._complete:
                due_us = unix_micros("arrived_at") + self.options.delay_s * MICROS
                self._release(due_us < lit(self._frontier_us))
            elif self._deliveries > 1:
                # A run's first micro-batch may be a retry of an old one that lacks newer metadata.
                self._release(lit(True))

    def _take_changes(self, changes: DataFrame, load: Load) -> int | None:
        """Store a micro-batch's metadata and return the latest metadata arrival time so far."""
        arrival_us = unix_micros("arrived_at")
        first_us, last_us = changes.agg(F.min(arrival_us), F.max(arrival_us)).first()
        metadata_us, released_us = _advance_watermarks(self.frontiers.read()).first()
        if last_us is None:
            return metadata_us
        self._quiet_since_s = time.time()
        if (
            released_us is not None
            and first_us <= released_us
            and not self.changelog.has(load)
        ):
            logger.warning(
                "Metadata came too late for some events: %s", self.overtaken.path
            )
            self.overtaken.append(changes.filter(arrival_us <= released_us), load)
        self.changelog.upsert(changes, load)
        return last_us if metadata_us is None else max(metadata_us, last_us)

    def _waiting(self) -> DataFrame:
        """Return the buffered events that have not been emitted yet.

        The pending table is rewritten before each release, so it lags by at most the last one.
        """
        return self.pending.read().join(
            self.results.last_appended(), _POSITION_COLUMNS, "left_anti"
        )

    def _release_held_before(self, cutoff_s: float) -> None:
        if self._may_hold_events:
            if self._pending_lags:
                self.pending.replace(self._waiting())
            self._release(col("held_since_s") <= cutoff_s)

    def _release(self, is_due: Column) -> None:
        pending_df = self.pending.read()
        max_due_arrival = F.max(when(is_due, unix_micros("arrived_at")))
        pending_count, due_count, released_us = pending_df.agg(
            F.count("*"), count_if(is_due), max_due_arrival
        ).first()
        watermark_cols = (
            lit(ts).cast("long") for ts in (self._frontier_us, released_us)
        )
        watermarks_df = self.spark.range(0, 1, 1, 1).select(*watermark_cols)
        self.frontiers.upsert(watermarks_df.toDF(*self.frontiers.schema.names))
        if due_count:
            due_df = pending_df.filter(is_due)
            self.results.append(
                self._enrich(due_df, self._changes_for(due_df, due_count))
            )
        self._may_hold_events, self._pending_lags = (
            pending_count > due_count,
            due_count > 0,
        )

    def _enrich(self, events: DataFrame, changes: DataFrame) -> DataFrame:
        metadata = col("seen")
        is_known = ~metadata["is_tombstone"]
        state = (
            when(metadata.isNull(), "unknown")
            .when(is_known, "known")
            .otherwise("deleted")
        )
        return as_of_join(
            events,
            changes,
            ["content_id"],
            at=unix_micros("arrived_at"),
            since=unix_micros("arrived_at"),
            value=struct("log_offset", "is_tombstone", "category", "creator_id"),
            name="seen",
        ).withColumns(
            {
                "metadata_state": state,
                "category": when(is_known, metadata["category"]),
                "creator_id": when(is_known, metadata["creator_id"]),
            }
        )


def stream_affinity_temporal(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Stream hourly affinity using each content's category as of event time.

    Unlike a join to the current category, this makes the counts independent of when the job runs.
    The result includes only closed hourly windows.
    """
    job = TemporalAffinityJob(spark, output, options)
    job.run(USER_EVENTS.follow(spark, logs), CONTENT_METADATA.follow(spark, logs))
    return job.results.read()


def stream_enrich_live_metadata(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
    more_to_come: bool = False,
    metadata_idle_s: float = METADATA_IDLE_S,
) -> DataFrame:
    """Enrich each event with metadata as of its arrival time.

    ``metadata_state`` indicates whether its content was ``known``, ``deleted`` or ``unknown``. A
    backlog is treated as bounded, so every event is emitted. With a trigger interval or
    ``more_to_come``, events are buffered until lagging metadata catches up, even across runs.
    """
    is_bounded = not (more_to_come or options.interval)
    job = LiveEnrichmentJob(spark, output, options, is_bounded, metadata_idle_s)
    job.run(USER_EVENTS.follow(spark, logs), CONTENT_METADATA.follow(spark, logs))
    return job.results.read()
