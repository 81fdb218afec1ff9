"""Schemas and readers for the feature store's logs."""

import logging
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from featuretide.sources.folders import Folder

logger = logging.getLogger(__name__)

_GLOB_SYNTAX = re.compile(r"[*?\[{]")

# Kafka topic names.
EVENT_TOPIC = "user-events"
METADATA_TOPIC = "content-metadata"
FEATURE_TOPIC = "feature-store"


@dataclass(frozen=True)
class Log:
    """A log definition: its name, schema and optional Kafka topic."""

    name: str
    schema: str
    topic: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return [column.split()[0] for column in self.schema.split(",")]

    def read(self, spark: SparkSession, logs: "LogSource") -> DataFrame:
        """Read this log's current contents as a batch."""
        return _as_reader(logs).read(spark, self)

    def follow(self, spark: SparkSession, logs: "LogSource") -> DataFrame:
        """Read this log as a stream, starting from its earliest row."""
        return _as_reader(logs).follow(spark, self)


USER_EVENTS = Log(
    "user_events",
    "log_partition bigint, log_offset bigint, arrived_at timestamp, user_id string, "
    "content_id string, event_type string, dwell_time_ms int, event_timestamp string",
    EVENT_TOPIC,
)
CONTENT_METADATA = Log(
    "content_metadata",
    "log_offset bigint, arrived_at timestamp, content_id string, category string, "
    "creator_id string, publish_timestamp string, is_tombstone boolean",
    METADATA_TOPIC,
)
FEATURE_UPDATES = Log(
    "feature_updates",
    "log_offset bigint, arrived_at timestamp, message_key string, entity_id string, "
    "feature_name string, feature_value string, computed_at string",
    FEATURE_TOPIC,
)
TOPIC_MESSAGES = Log(
    "topic_messages",
    "topic string, log_partition bigint, log_offset bigint, arrived_at timestamp, "
    "message_key string, message_value string",
)
JOB_METRICS = Log(
    "job_metrics",
    "polled_at timestamp, job_position int, job_id string, job_status string, "
    "vertex_id string, metric_id string, metric_value string",
)
LOOKUP_REQUESTS = Log(
    "lookup_requests", "request_id bigint, requested_at timestamp, entity_id string"
)

ALL_LOGS = (
    USER_EVENTS,
    CONTENT_METADATA,
    FEATURE_UPDATES,
    TOPIC_MESSAGES,
    JOB_METRICS,
    LOOKUP_REQUESTS,
)

# Raw log variants for jobs that decode a single topic. A source may omit the other topics.
EVENT_MESSAGES = replace(TOPIC_MESSAGES, topic=EVENT_TOPIC)
METADATA_MESSAGES = replace(TOPIC_MESSAGES, topic=METADATA_TOPIC)
FEATURE_MESSAGES = replace(TOPIC_MESSAGES, topic=FEATURE_TOPIC)


class LogReader(Protocol):
    """Interface for reading logs from a source such as files or Kafka."""

    def read(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log's current contents as a batch, using its declared schema."""

    def follow(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log as a stream from its earliest row, using its declared schema."""


# The input source for every query. A plain path is shorthand for ``LogFiles(path)``.
LogSource = str | os.PathLike | LogReader


class MissingLogError(LookupError):
    """Raised when a query requires a log that has no configured location."""


@dataclass(frozen=True)
class LogFiles:
    """Reads each log from ``<folder>/<name>.<file_format>``, unless overridden in ``paths``.

    A path may be a file, a glob or a directory tree. If the directory is partitioned by the log's
    own columns, at least one partition must exist when a stream starts.

    When streaming, all pending files form one micro-batch, so no backlog row is treated as late.
    ``max_files`` limits the files per micro-batch, in order of modification time. The metadata
    changelog is never rate-limited, because events are joined to it.
    """

    folder: str | os.PathLike | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    max_files: int | None = None

    def path_of(self, log: Log) -> str:
        """Resolve the log's path."""
        if log.name in self.paths:
            return str(self.paths[log.name])
        if self.folder is None:
            raise MissingLogError(f"No location was given for {log.name}.")
        return f"{str(self.folder).rstrip('/')}/{log.name}.{self.file_format}"

    def read(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read all rows of the log as a batch."""
        reader = spark.read.option(
            "recursiveFileLookup", not self._is_partitioned(spark, log)
        )
        return reader.load(self.path_of(log), self.file_format, log.schema).select(
            *log.columns
        )

    def follow(self, spark: SparkSession, log: Log) -> DataFrame:
        """Read the log as a stream of its existing files and any added later."""
        reader, path = spark.readStream, self.path_of(log)
        if not _GLOB_SYNTAX.search(path) and not Folder(spark, path).exists():
            logger.warning(
                "%s does not exist yet, so its stream starts out empty.", path
            )
        if not self._is_partitioned(spark, log):
            reader = reader.option("recursiveFileLookup", True)
            path = _as_glob(path)
        if self.max_files is not None and log.topic != METADATA_TOPIC:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(path, self.file_format, log.schema).select(*log.columns)

    def _is_partitioned(self, spark: SparkSession, log: Log) -> bool:
        """Return whether the log uses Hive-style partitioning on any of its own columns."""
        folder = Folder(spark, self.path_of(log))
        while name := next((name for name in folder.names() if "=" in name), None):
            if name.partition("=")[0] in log.columns:
                return True
            folder = Folder(spark, folder.path_of(name))
        return False


def is_single_batch(logs: LogSource) -> bool:
    """Return whether a stream is guaranteed to read its whole backlog in one micro-batch."""
    reader = _as_reader(logs)
    return isinstance(reader, LogFiles) and reader.max_files is None


def _as_reader(logs: LogSource) -> LogReader:
    return LogFiles(logs) if isinstance(logs, str | os.PathLike) else logs


def _as_glob(path: str) -> str:
    """Convert a path to a glob, since a file stream only accepts a single file through a glob."""
    if _GLOB_SYNTAX.search(path):
        return path
    parent, slash, name = path.rstrip("/").rpartition("/")
    escaped = name.replace(",", "\\,")
    return f"{parent}{slash}{{{escaped}}}"
