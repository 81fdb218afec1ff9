"""Current state, version history and event enrichment from the content metadata changelog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_seconds,
    when,
)

from featuretide.functions.times import utc_date
from featuretide.operators.events import filter_timed_events
from featuretide.operators.metadata import (
    current_metadata,
    dated_versions,
    last_changes,
    published_metadata,
    with_version,
)
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource


def build_version_history(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with numbered versions and contiguous validity intervals.

    The highest offset wins among rows with the same content ID and publish time. Versions that
    change neither category nor creator are dropped. Sorting is partitioned by content ID and
    publish date, which bounds each window partition to one row per second of a day. Daily summary
    rows then link the history across days.
    """
    day_keys = ["content_id", "day"]
    day_window = Window.partitionBy(*day_keys).orderBy("version_s")
    versions = (
        dated_versions(changelog)
        .groupBy("content_id", "version_s")
        .agg(max_by(struct("category", "creator_id"), "log_offset").alias("attributes"))
        .withColumn("day", utc_date("version_s"))
        # Null for each day's first version; the daily summary compares it with the prior version.
        .withColumn(
            "is_change", col("attributes") != lag("attributes").over(day_window)
        )
    )
    next_change_s = coalesce(lead("version_s").over(day_window), "later_change_s")
    return (
        versions.join(_summarize_daily_changes(versions), day_keys, "left")
        .filter(coalesce("is_change", "opens_with_change"))
        .select(
            "content_id",
            (col("earlier_changes") + row_number().over(day_window))
            .cast("int")
            .alias("version_no"),
            "attributes.*",
            timestamp_seconds("version_s").alias("valid_from"),
            timestamp_seconds(next_change_s).alias("valid_to"),
        )
    )


def _summarize_daily_changes(versions: DataFrame) -> DataFrame:
    """Summarize changes per content ID and day.

    Each row holds whether the day's first version is a change, the number of changes on earlier
    days, and the time of the first change on a later day.
    """
    daily_summary = versions.groupBy("content_id", "day").agg(
        min_by("attributes", "version_s").alias("opening"),
        max_by("attributes", "version_s").alias("closing"),
        F.min("version_s").alias("opening_s"),
        count_if("is_change").alias("inner_changes"),
        F.min(when(col("is_change"), col("version_s"))).alias("inner_change_s"),
    )
    asc_window = Window.partitionBy("content_id").orderBy("day")
    desc_window = Window.partitionBy("content_id").orderBy(desc("day"))
    first_is_change = col("opens_with_change")
    change_count = col("inner_changes") + first_is_change.cast("long")
    first_change_s = when(first_is_change, col("opening_s")).otherwise(
        col("inner_change_s")
    )
    return daily_summary.withColumn(
        "opens_with_change", ~col("opening").eqNullSafe(lag("closing").over(asc_window))
    ).select(
        "content_id",
        "day",
        first_is_change,
        (F.sum(change_count).over(asc_window) - change_count).alias("earlier_changes"),
        F.min(first_change_s)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("later_change_s"),
    )


def find_unmatched_contents(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return content IDs that have events but no category in current metadata, with the reason."""
    latest_state = last_changes(changelog).select(
        "content_id", "is_tombstone", col("category").isNull().alias("lacks_category")
    )
    reason = (
        when(col("is_tombstone").isNull(), "no_metadata")
        .when(col("is_tombstone"), "deleted")
        .when(col("lacks_category"), "no_category")
    )
    return (
        filter_timed_events(events, "user_id", "content_id")
        .groupBy("content_id")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            timestamp_seconds(F.min("event_s")).alias("first_event"),
            timestamp_seconds(F.max("event_s")).alias("last_event"),
        )
        .join(latest_state, "content_id", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select("content_id", "reason", "events", "users", "first_event", "last_event")
    )


def enrich_as_of(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Join each event to its metadata version as of event time, dropping unmatched events."""
    version = col("version")
    return (
        with_version(filter_timed_events(events, "content_id"), changelog)
        .filter(version.isNotNull())
        .select(
            "log_partition",
            "log_offset",
            "user_id",
            "content_id",
            timestamp_seconds("event_s").alias("row_time"),
            "version.category",
            "version.creator_id",
            timestamp_seconds(version["version_s"]).alias("version_time"),
            version["log_offset"].alias("version_offset"),
        )
    )


def metadata_current(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Return the metadata used by the feature job: the last write wins and tombstones delete.

    Ordering is by offset only, so a resent old version overwrites a newer one. ``changes`` is the
    total number of changelog rows for the content ID.
    """
    return current_metadata(CONTENT_METADATA.read(spark, logs))


def metadata_latest_published(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Return the metadata used by batch jobs: the latest published value of each column.

    Deletes are ignored and nulls never overwrite values, so the columns of one row can come from
    different versions.
    """
    return published_metadata(CONTENT_METADATA.read(spark, logs))


def metadata_version_history(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Convert the changelog into an SCD Type 2 history with a validity interval per version.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the latest version. Any
    timestamp therefore matches at most one version per content ID.
    """
    return build_version_history(CONTENT_METADATA.read(spark, logs))


def unmatched_content(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Find content items whose events are silently excluded from category affinity.

    ``reason`` is ``no_metadata``, ``deleted`` or ``no_category``. The event and user counts help
    prioritize metadata fixes.
    """
    return find_unmatched_contents(
        USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs)
    )


def enrich_events_asof(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Enrich each event with its content's category and creator as of event time.

    ``version_time`` and ``version_offset`` identify the source changelog record. Events with no
    version in effect at their event time are dropped.
    """
    return enrich_as_of(
        USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs)
    )
