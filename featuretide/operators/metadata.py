"""Three views of the content changelog, and joins that enrich events with each.

* *current*: the last write wins and a tombstone deletes. Used by the streaming job.
* *published*: the last non-null value of each column in publish order. Used by the batch pipeline.
* *as of*: the version in effect at event time, based on its publish time.

Differences between these views are one cause of training-serving skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from featuretide.functions.times import epoch_seconds
from featuretide.operators.as_of import as_of_join
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import latest_by_key, union_by_name, with_column_once
from featuretide.session import checkpointed

ATTRIBUTES = ("category", "creator_id", "publish_timestamp")

_MIN_TIME_S = -(2**50)


def last_changes(changelog: DataFrame) -> DataFrame:
    """Return each content's highest-offset record, including tombstones, with a ``changes`` count."""
    records = changelog.select("content_id", *ATTRIBUTES, "log_offset", "is_tombstone")
    return latest_by_key(
        records, ["content_id"], ["log_offset"], count("*").alias("changes")
    )


def current_metadata(changelog: DataFrame) -> DataFrame:
    """Return the last written attributes of each content that is not currently deleted."""
    return last_changes(changelog).filter(~col("is_tombstone")).drop("is_tombstone")


def published_metadata(changelog: DataFrame) -> DataFrame:
    """Return each content's last non-null attribute values, ordered by publish time, then offset.

    Publish times sort as strings with nulls last. Tombstones are ignored.
    """
    publish_ts = col("publish_timestamp")
    sort_key = struct(publish_ts.isNull(), publish_ts, "log_offset")
    last_non_null = [
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in ATTRIBUTES
    ]
    return (
        changelog.filter(~col("is_tombstone")).groupBy("content_id").agg(*last_non_null)
    )


def dated_versions(changelog: DataFrame) -> DataFrame:
    """Return non-tombstone records with a valid publish time, parsed into ``version_s``."""
    upserts = changelog.filter(~col("is_tombstone"))
    versions = with_column_once(
        upserts, "version_s", epoch_seconds("publish_timestamp")
    )
    return versions.filter(col("version_s").isNotNull())


def with_category(df: DataFrame, metadata: DataFrame, how: str = "left") -> DataFrame:
    """Add ``category`` from ``metadata`` (one row per content); ``inner`` drops uncategorized rows."""
    categories = metadata.select("content_id", "category").filter(
        col("category").isNotNull()
    )
    return lookup_join(df, categories, ["content_id"], how)


def with_version(timed_events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Add ``version``: a struct of the version in effect at ``event_s``, or null.

    Ties on publish time are broken by the highest offset.
    """
    return as_of_join(
        timed_events,
        dated_versions(changelog),
        ["content_id"],
        at=col("event_s"),
        since=col("version_s"),
        value=struct("version_s", "log_offset", "category", "creator_id"),
        name="version",
    )


def with_both_categories(
    timed_events: DataFrame, changelog: DataFrame, questions: DataFrame | None = None
) -> DataFrame:
    """Add ``latest_category`` (last published) and ``then_category`` (as of ``event_s``).

    The latest category is denormalized onto every version, and onto a sentinel version that precedes
    them all, so the events are joined only once. ``questions`` is forwarded to :func:`as_of_join`.
    """
    latest_categories = published_metadata(changelog).select(
        "content_id", col("category").alias("latest")
    )
    latest_categories = latest_categories.filter(col("latest").isNotNull())
    versions = union_by_name(
        lookup_join(dated_versions(changelog), latest_categories, ["content_id"]),
        latest_categories.withColumn("version_s", lit(_MIN_TIME_S)),
    )
    fields = ["version_s", "log_offset", "category", "latest"]
    return as_of_join(
        timed_events,
        checkpointed(versions.select("content_id", *fields)),
        ["content_id"],
        at=col("event_s"),
        since=col("version_s"),
        value=struct(*fields),
        name="version",
        questions=questions,
    ).select(
        *timed_events.columns,
        col("version.latest").alias("latest_category"),
        col("version.category").alias("then_category"),
    )
