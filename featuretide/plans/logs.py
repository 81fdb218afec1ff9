"""Log reports: topic inventory, event time parsing and data quality."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    octet_length,
    timestamp_millis,
    when,
)

from featuretide.functions.columns import null_to_zero
from featuretide.functions.measures import EVENT_TYPES, is_event_type
from featuretide.functions.text import all_non_empty
from featuretide.functions.times import epoch_seconds, lenient_epoch_millis, to_utc_date
from featuretide.sources.logs import TOPIC_MESSAGES, USER_EVENTS, LogSource

# Valid dwell time range for view events, in milliseconds. Other event types must have 0.
VIEW_DWELL_MS = (1000, 60000)


def summarize_topic_partitions(messages: DataFrame) -> DataFrame:
    """Summarize messages, redeliveries, offset range, keys and size per topic partition.

    Redelivered messages are deduplicated first. Only the length of each value is shuffled.
    """
    deduplicated = messages.groupBy(
        "topic",
        "log_partition",
        "log_offset",
        "arrived_at",
        "message_key",
        octet_length("message_value").alias("size"),
    ).agg((count("*") - 1).alias("copies"))
    return deduplicated.groupBy("topic", "log_partition").agg(
        count("*").alias("messages"),
        F.sum("copies").alias("redeliveries"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_distinct("message_key").alias("distinct_keys"),
        count_if(col("size").isNull()).alias("null_values"),
        F.sum(null_to_zero("size")).alias("value_bytes"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def parse_event_times(events: DataFrame) -> DataFrame:
    """Parse event timestamps leniently and flag those that also pass strict parsing."""
    return events.withColumn(
        "epoch_ms", lenient_epoch_millis("event_timestamp")
    ).select(
        "log_partition",
        "log_offset",
        timestamp_millis("epoch_ms").alias("row_time"),
        "epoch_ms",
        epoch_seconds("event_timestamp").isNotNull().alias("is_strict"),
    )


def count_schema_violations(events: DataFrame) -> DataFrame:
    """Count violations of each schema rule, and events with no violations, per arrival date."""
    dwell_ms = col("dwell_time_ms")
    is_invalid_dwell = (
        when(dwell_ms.isNull() | ~is_event_type(*EVENT_TYPES), False)
        .when(is_event_type("view"), ~dwell_ms.between(*VIEW_DWELL_MS))
        .otherwise(dwell_ms != 0)
    )
    violations = {
        "missing_user": ~all_non_empty("user_id"),
        "missing_content": ~all_non_empty("content_id"),
        "unknown_type": ~is_event_type(*EVENT_TYPES),
        "missing_dwell": dwell_ms.isNull(),
        "odd_dwell": is_invalid_dwell,
        "bad_time": epoch_seconds("event_timestamp").isNull(),
    }
    has_violation = reduce(operator.or_, map(col, violations))
    return (
        events.withColumns(violations)
        .groupBy(to_utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("events"),
            *(count_if(name).alias(name) for name in violations),
            count_if(~has_violation).alias("clean_events"),
        )
    )


def topic_inventory(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Summarize the messages ingested from each topic partition to verify completeness.

    A redelivered message is counted once, and its duplicates are reported as ``redeliveries``.
    Values are never deserialized, so they do not need to be well-formed.
    """
    return summarize_topic_partitions(TOPIC_MESSAGES.read(spark, logs))


def event_time_parse(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Report each event's leniently parsed timestamp and whether it also passes strict parsing.

    Features use strict parsing. Rows with a parsed timestamp but a false ``is_strict`` could be
    recovered by fixing the producer's timestamp format.
    """
    return parse_event_times(USER_EVENTS.read(spark, logs))


def event_quality_report(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Count schema violations in the event log by rule and arrival date.

    A spike in one count shows when a producer broke. An event can violate several rules, so the
    counts may not sum to the total.
    """
    return count_schema_violations(USER_EVENTS.read(spark, logs))
