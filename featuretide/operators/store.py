"""Views of the feature log, and its reconciliation against batch values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, when

from featuretide.functions.measures import published_value_matches
from featuretide.functions.text import all_non_empty
from featuretide.functions.windows import parse_window_end
from featuretide.operators.features import WINDOW_KEY
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import latest_by_key, with_column_once

SERVED_KEY = ("entity_id", "feature_name")
PUBLISHED_KEY = ("entity_id", "feature_name", "computed_at")

# Possible results of comparing a published value with its batch value.
MATCH, MISMATCH, PENDING = "YES", "NO", "PENDING"


def filter_servable_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-empty entity ID and feature name, in the serving table schema."""
    return updates.filter(all_non_empty(*SERVED_KEY)).select(
        *SERVED_KEY,
        "feature_value",
        "computed_at",
        col("arrived_at").alias("received_at"),
        "log_offset",
    )


def get_served_features(updates: DataFrame) -> DataFrame:
    """Return the served record for each entity and feature: the last written, regardless of value."""
    return latest_by_key(filter_servable_updates(updates), SERVED_KEY, ["log_offset"])


def get_latest_published_windows(updates: DataFrame) -> DataFrame:
    """Return the last written ``feature_value`` for each entity, feature and window label."""
    valid_updates = updates.filter(all_non_empty(*PUBLISHED_KEY))
    return valid_updates.groupBy(*PUBLISHED_KEY).agg(
        max_by("feature_value", "log_offset").alias("feature_value")
    )


def partition_and_sort_by_key(
    messages: DataFrame, *order: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by message key so that one task sends all of a key's messages, sorted by ``order``.

    Consumers and log compaction keep a key's last message, so the newest must be sent last.
    """
    repartitioned = messages.repartition(
        *([num_partitions] if num_partitions else []), "message_key"
    )
    return repartitioned.sortWithinPartitions("message_key", *order)


def with_window_end(published: DataFrame) -> DataFrame:
    """Add ``window_end``; null if ``computed_at`` is not a valid timestamp.

    A timestamp has exactly one valid string form, so joining on window ends is equivalent to
    joining on labels, and avoids formatting a label for every batch window.
    """
    return with_column_once(published, "window_end", parse_window_end())


def compare_with_batch(
    published: DataFrame, batch: DataFrame, *, keys_repeat: bool = False
) -> DataFrame:
    """Reconcile published rows against batch features.

    Renames the string ``feature_value`` to ``stream_value`` and adds ``window_end``, ``batch_value``
    and ``status``. Unless ``keys_repeat`` is set, both sides have one row per key, so the join
    cannot be skewed and reuses the partitioning of the batch aggregation.
    """
    actual = with_window_end(published).withColumnRenamed(
        "feature_value", "stream_value"
    )
    expected = batch.select(
        *WINDOW_KEY,
        col("feature_value").alias("batch_value"),
        lit(True).alias("in_batch"),
    )
    if keys_repeat:
        joined = lookup_join(actual, expected, WINDOW_KEY, "left")
    else:
        joined = actual.join(expected, list(WINDOW_KEY), "left")

    status = (
        when(col("in_batch").isNull(), PENDING)
        .when(published_value_matches("stream_value", "batch_value"), MATCH)
        .otherwise(MISMATCH)
    )
    return joined.withColumn("status", status).drop("in_batch")


def status_counters() -> list[Column]:
    """Return aggregates that count the rows with each comparison status."""
    status = col("status")
    return [
        count_if(status == MATCH).alias("matches"),
        count_if(status == MISMATCH).alias("mismatches"),
        count_if(status == PENDING).alias("pending"),
    ]
