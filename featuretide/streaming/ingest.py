"""Streaming jobs that decode and deduplicate raw messages into clean tables."""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from featuretide.operators.decode import OK, decode_events, decode_metadata, is_accepted
from featuretide.operators.events import filter_timed_events
from featuretide.operators.metadata import ATTRIBUTES
from featuretide.operators.rows import latest_by_key
from featuretide.sources.logs import (
    CONTENT_METADATA,
    EVENT_MESSAGES,
    METADATA_MESSAGES,
    USER_EVENTS,
    LogSource,
)
from featuretide.sources.tables import KeyedTable, Load
from featuretide.sources.unseen import (
    DeduplicatedTable,
    message_table,
    quarantine_table,
)
from featuretide.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob, cached

PAYLOAD_COLUMNS = ("user_id", "content_id", "event_type", "dwell_time_ms", "row_time")
PAYLOAD_SCHEMA = "user_id string, content_id string, event_type string, dwell_time_ms int, row_time timestamp"


class EventIngestJob(StreamJob):
    """Decodes the raw event topic into ``output/events`` and ``output/quarantine``.

    The event table is a ``user_events`` log, so any other job can use it as a batch or streaming
    source. A redelivered message is stored only once, no matter how late it arrives.
    """

    name = "event_ingest"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.events = message_table(
            spark, f"{self.output}/events", f"{USER_EVENTS.schema}, row_time timestamp"
        )
        self.quarantine = quarantine_table(spark, f"{self.output}/quarantine")

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_events(messages)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as decoded:
            self.events.append(decoded.filter(is_accepted()), load)
            self.quarantine.append(decoded.filter(~is_accepted()), load)

    def outcomes(self) -> DataFrame:
        """Return every stored message with its status and any fields that could be decoded."""
        columns = ["log_partition", "log_offset", "status", *PAYLOAD_COLUMNS]
        accepted = self.events.read().withColumn("status", lit(OK))
        rejected = decode_events(self.quarantine.read().drop("status"))
        return accepted.select(*columns).union(rejected.select(*columns))


class MetadataIngestJob(StreamJob):
    """Upserts the raw metadata topic into ``output/contents``; rejects go to ``output/quarantine``.

    A deleted key stays in the table as a tombstone, so that an older, late-arriving message
    cannot restore it.
    """

    name = "metadata_ingest"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.contents = KeyedTable(
            spark,
            f"{self.output}/contents",
            f"log_partition bigint, {CONTENT_METADATA.schema}",
            partial(
                latest_by_key,
                keys=["content_id"],
                order=["log_offset", "log_partition"],
            ),
        )
        self.quarantine = quarantine_table(spark, f"{self.output}/quarantine")

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_metadata(messages)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) as decoded:
            self.contents.upsert(decoded.filter(is_accepted()), load)
            self.quarantine.append(decoded.filter(~is_accepted()), load)

    def current(self) -> DataFrame:
        """Return the current content metadata, excluding tombstones."""
        active_contents = self.contents.read().filter(~col("is_tombstone"))
        return active_contents.select("content_id", *ATTRIBUTES, "log_offset")


class EventDeduplicationJob(StreamJob):
    """Deduplicates events resent by producers and appends the result to ``output/events``.

    Duplicates are identified by payload only. ``dropDuplicates`` would need unbounded state for
    this, and would shuffle all duplicates of an event to a single task.
    """

    name = "resend_filter"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        super().__init__(spark, output, options)
        self.events = DeduplicatedTable(
            spark, f"{self.output}/events", PAYLOAD_SCHEMA, PAYLOAD_COLUMNS, "row_time"
        )

    def plan(self, events: DataFrame) -> DataFrame:
        timed_events = filter_timed_events(events).withColumn(
            "row_time", timestamp_seconds("event_s")
        )
        return timed_events.select(*PAYLOAD_COLUMNS)

    def deliver(self, batch: DataFrame, load: Load) -> None:
        with cached(batch) if self.events.exists() else nullcontext(batch) as events:
            self.events.append(events, load)


def ingest_event_messages(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Decode the raw event topic into a typed event table and quarantine invalid messages.

    Returns one row per message, with a ``status`` of ``ok``, ``bad_time`` or ``malformed``.
    """
    job = EventIngestJob(spark, output, options)
    job.run(EVENT_MESSAGES.follow(spark, logs))
    return job.outcomes()


def ingest_metadata_messages(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Upsert the raw metadata topic into a table of current content metadata.

    Each message replaces the entire row for its key, and a tombstone (no value) deletes it.
    Malformed messages are quarantined and leave the table unchanged.
    """
    job = MetadataIngestJob(spark, output, options)
    job.run(METADATA_MESSAGES.follow(spark, logs))
    return job.current()


def stream_drop_resent_events(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Deduplicate the event stream by removing events resent by producers.

    A resent event has a new offset, so the features would double-count it. Events without a valid
    timestamp are excluded.
    """
    job = EventDeduplicationJob(spark, output, options)
    job.run(USER_EVENTS.follow(spark, logs))
    return job.events.read()
