"""Feature log maintenance jobs: ingestion, validation, compaction and republishing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, when

from featuretide.functions.measures import (
    AVG_DWELL_TIME,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    is_affinity,
)
from featuretide.functions.messages import feature_key, feature_message
from featuretide.functions.text import all_non_empty, as_number
from featuretide.functions.windows import HOURLY, SLIDING, parse_window_end
from featuretide.operators.decode import decode_features, is_accepted
from featuretide.operators.rows import (
    latest_by_key,
    get_newer_records,
    with_column_once,
)
from featuretide.operators.store import PUBLISHED_KEY, partition_and_sort_by_key
from featuretide.session import new_work_folder
from featuretide.sources.logs import FEATURE_MESSAGES, FEATURE_UPDATES, LogSource
from featuretide.sources.tables import KeyedTable, SnapshotTable
from featuretide.sources.unseen import quarantine_table

OFFLINE_SCHEMA = (
    "entity_id string, feature_name string, computed_at string, feature_value string, "
    "received_at timestamp, log_offset bigint, log_partition bigint"
)
COMPACTED_SCHEMA = (
    "message_key string, log_offset bigint, arrived_at timestamp, entity_id string, "
    "feature_name string, feature_value string, computed_at string, "
    "superseded bigint, windows_lost bigint"
)
ENCODED_SCHEMA = "log_offset bigint, message_key string, message_value string"

_WRITE_ORDER = ("log_offset", "log_partition")


class FeatureIngestJob:
    """Ingests the raw feature topic into an offline table with one value per window."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        deduplicate = partial(latest_by_key, keys=PUBLISHED_KEY, order=_WRITE_ORDER)
        self.features = KeyedTable(
            spark, f"{output}/features", OFFLINE_SCHEMA, deduplicate
        )
        self.quarantine = quarantine_table(spark, f"{output}/quarantine")

    def run(self, messages: DataFrame) -> None:
        """Upsert valid messages and quarantine the rest. Reprocessing a message is a no-op."""
        decoded = (
            decode_features(messages)
            .withColumn("received_at", col("arrived_at"))
            .persist()
        )
        try:
            table = self.features
            valid = decoded.filter(is_accepted()).select(*table.schema.names)
            table.upsert(
                get_newer_records(valid, table.read(), PUBLISHED_KEY, _WRITE_ORDER)
            )
            self.quarantine.append(decoded.filter(~is_accepted()))
        finally:
            decoded.unpersist()


def find_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, with the first failed check in ``problem``."""
    name = col("feature_name")
    end = col("window_end")
    value = col("value")
    is_known_feature = (
        name.isin(CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE) | is_affinity()
    )
    slide_s = when(name == ENGAGEMENT_RATE, SLIDING.slide_s).otherwise(HOURLY.slide_s)
    is_count = (value >= 1) & (value == rint(value))
    out_of_range = (
        (value < 0) | ((name == CLICK_RATE) & (value > 1)) | (is_affinity() & ~is_count)
    )
    problem = (
        when(~all_non_empty(*PUBLISHED_KEY), "missing_field")
        .when(col("message_key") != feature_key(), "key_mismatch")
        .when(~is_known_feature, "unknown_feature")
        .when(end.isNull(), "bad_time")
        .when(end % slide_s != 0, "misaligned")
        .when(value.isNull(), "not_numeric")
        .when(out_of_range, "out_of_range")
    )
    parsed = updates.withColumns(
        {"window_end": parse_window_end(), "value": as_number("feature_value")}
    )
    return (
        with_column_once(parsed, "problem", problem)
        .filter(col("problem").isNotNull())
        .select(*updates.columns, "problem")
    )


class ValidationJob:
    """Quarantines published rows that fail validation."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = f"{FEATURE_UPDATES.schema}, problem string"
        self.quarantine = SnapshotTable(spark, f"{output}/quarantine", schema)

    def run(self, updates: DataFrame) -> None:
        """Overwrite the quarantine table with the invalid rows: all columns plus ``problem``."""
        self.quarantine.replace(find_invalid_updates(updates))


def compact(updates: DataFrame) -> DataFrame:
    """Return the latest message per stored key, with counts of superseded rows and lost windows."""
    latest_per_window = latest_by_key(
        updates,
        ["message_key", "computed_at"],
        ["log_offset"],
        count("*").alias("writes"),
    )
    latest_per_key = latest_by_key(
        latest_per_window,
        ["message_key"],
        ["log_offset"],
        (F.sum("writes") - 1).alias("superseded"),
        count("computed_at").alias("windows"),
    )
    windows_retained = col("computed_at").isNotNull().cast("long")
    return latest_per_key.select(
        *updates.columns,
        "superseded",
        (col("windows") - windows_retained).alias("windows_lost"),
    )


class CompactionJob:
    """Writes a copy of the log compacted by key, preserving the original offsets."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.compacted = SnapshotTable(spark, f"{output}/compacted", COMPACTED_SCHEMA)

    def run(self, updates: DataFrame) -> None:
        """Overwrite the compacted log. The input is not modified."""
        self.compacted.replace(compact(updates))


class EncodeJob:
    """Encodes feature rows as keyed JSON messages for republishing the store."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.messages = SnapshotTable(spark, f"{output}/messages", ENCODED_SCHEMA)

    def run(self, updates: DataFrame) -> None:
        """Overwrite the messages, rebuilding keys and dropping rows with a null key column."""
        keyed = updates.filter(
            col("entity_id").isNotNull() & col("feature_name").isNotNull()
        )
        self.messages.replace(keyed.select("log_offset", *feature_message()))


def ingest_feature_messages(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Ingest the raw feature topic, deduplicating by entity, feature and window.

    This preserves the history that topic compaction will remove. The last write wins, and
    invalid messages go to ``output/quarantine``.
    """
    job = FeatureIngestJob(spark, output or new_work_folder(spark, "drain"))
    job.run(FEATURE_MESSAGES.read(spark, logs))
    return job.features.read().drop("log_partition")


def feature_update_validation(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Validate the published rows and quarantine the invalid ones.

    Checks run in order: required fields, message key, feature name, window and value. ``problem``
    names the first check that fails.
    """
    job = ValidationJob(spark, output or new_work_folder(spark, "validation"))
    job.run(FEATURE_UPDATES.read(spark, logs))
    return job.quarantine.read().select("log_offset", "message_key", "problem")


def feature_log_compaction(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Compact the feature log to the latest message per key and report how much history is lost.

    A key identifies an entity and a feature but not a window. ``windows_lost`` counts the key's
    windows that can no longer be compared once the topic is compacted.
    """
    job = CompactionJob(spark, output or new_work_folder(spark, "compaction"))
    job.run(FEATURE_UPDATES.read(spark, logs))
    return job.compacted.read().drop("arrived_at")


def feature_message_encode(
    spark: SparkSession,
    logs: LogSource,
    output: str | None = None,
    send: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Encode the feature log as the keyed JSON messages that consumers read.

    Use this to republish the store, for example to a new topic. All fields remain strings, and
    missing values are explicit nulls. Messages with the same key are sent in offset order.
    """
    job = EncodeJob(spark, output or new_work_folder(spark, "encode"))
    job.run(FEATURE_UPDATES.read(spark, logs))
    if send is not None:
        send(partition_and_sort_by_key(job.messages.read(), "log_offset"))
    return job.messages.read()
