"""Root causes of batch-streaming skew: window boundaries, late data and metadata changes.

Each report computes two or three variants of the features in a single aggregation, which avoids
joining the variants.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    nullif,
    timestamp_seconds,
)

from featuretide.functions.measures import affinity_name, is_affinity, values_differ
from featuretide.functions.times import hour_start, utc_date, to_utc_date
from featuretide.functions.windows import WATERMARK_DELAY_S, computed_at
from featuretide.operators.events import final_watermark_s, filter_timed_events
from featuretide.operators.features import (
    AFFINITY_KEY,
    WINDOW_KEY,
    activity_terms,
    affinity_term,
    expand_terms,
    feature_value,
)
from featuretide.operators.joins import balanced_aggregate
from featuretide.operators.metadata import with_both_categories
from featuretide.operators.watermarks import is_on_time, with_last_dropped_window_end
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource


def compute_archive_boundary_skew(events: DataFrame) -> DataFrame:
    """Return the windows split across daily archives, with their complete and archive values.

    The archive value uses only events that arrived on the UTC date of the window's last second. It
    excludes events that arrived on an earlier or later day.
    """
    terms = expand_terms(filter_timed_events(events), activity_terms())
    in_archive = to_utc_date("arrived_at") == utc_date(col("window_end") - 1)
    return _compare_without_dropped(
        terms, ~in_archive, "outside_events", "archive_value"
    )


def compute_late_data_skew(
    events: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Return the windows that dropped late events, with their complete and streaming values."""
    terms = expand_terms(
        with_last_dropped_window_end(filter_timed_events(events), delay_s),
        activity_terms(),
    )
    return _compare_without_dropped(
        terms, ~is_on_time(col("window_end")), "dropped_events", "stream_value"
    )


def _compare_without_dropped(
    terms: DataFrame, is_dropped: Column, count_name: str, value_name: str
) -> DataFrame:
    """For each window with dropped terms, compare its value with and without them."""
    aggregations = {
        "events": count("*"),
        count_name: count_if(is_dropped),
        "batch_value": feature_value(),
        value_name: feature_value(~is_dropped),
    }
    return (
        terms.groupBy(*WINDOW_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(col(count_name) > 0)
        .select(
            "entity_id",
            "feature_name",
            computed_at().alias("computed_at"),
            *aggregations
        )
        .withColumn("is_skewed", values_differ(col("batch_value"), col(value_name)))
    )


def compute_metadata_version_skew(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the hourly affinities that differ between the latest and point-in-time categories."""
    categorized = with_both_categories(
        filter_timed_events(events, "user_id", "content_id"), changes
    )
    category = col("category")
    latest = col("latest_category")
    as_of = col("then_category")
    terms = (
        categorized.withColumn(
            "category", explode(array(latest, nullif(as_of, latest)))
        )
        .filter(category.isNotNull())
        .withColumn("window_start", hour_start("event_s"))
        .withColumns({"is_latest": category == latest, "is_then": category == as_of})
    )
    counts = [
        count_if("is_latest").alias("latest_affinity"),
        count_if("is_then").alias("asof_affinity"),
    ]
    affinities = balanced_aggregate(terms, AFFINITY_KEY, counts, census=events)
    return affinities.filter(col("latest_affinity") != col("asof_affinity"))


def attribute_causes(
    events: DataFrame, changes: DataFrame, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Return the windows where batch and streaming diverge, with a flag for each cause.

    Comparing *batch* (all events, latest category) with *temporal* (all events, point-in-time
    category) isolates metadata changes. Comparing *temporal* with *streamed* isolates late events.
    """
    timed_events = filter_timed_events(events)
    categorized = with_both_categories(
        with_last_dropped_window_end(timed_events, delay_s),
        changes,
        questions=timed_events,
    )
    latest = col("latest_category")
    as_of = col("then_category")
    terms = expand_terms(
        categorized,
        [
            *activity_terms(),
            affinity_term(latest),
            affinity_term(nullif(as_of, latest)),
        ],
    ).withColumns(
        {
            "in_batch": ~is_affinity() | (col("feature_name") == affinity_name(latest)),
            "in_temporal": ~is_affinity()
            | (col("feature_name") == affinity_name(as_of)),
        }
    )
    window_end = col("window_end")
    return (
        terms.groupBy(*WINDOW_KEY)
        .agg(
            feature_value(col("in_batch")).alias("batch"),
            feature_value(col("in_temporal")).alias("temporal"),
            feature_value(col("in_temporal") & is_on_time(window_end)).alias(
                "streamed"
            ),
        )
        .select(
            "entity_id",
            "feature_name",
            timestamp_seconds(window_end).alias("window_end"),
            (window_end > final_watermark_s(events, delay_s)).alias("window_open"),
            values_differ(col("batch"), col("temporal")).alias("metadata_changed"),
            values_differ(col("temporal"), col("streamed")).alias("late_data"),
        )
        .filter(col("window_open") | col("metadata_changed") | col("late_data"))
    )


def archive_boundary_skew(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Measure the skew caused by a batch job reading the log one arrival date at a time.

    Returns one row per window with events outside its daily archive. Affinities are excluded so
    that metadata changes do not affect the result.
    """
    return compute_archive_boundary_skew(USER_EVENTS.read(spark, logs))


def late_data_skew(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Measure the skew caused solely by dropped late events.

    Returns one row per window that dropped an event; ``is_skewed`` flags whether its value changed.
    Affinities are excluded so that metadata changes do not affect the result.
    """
    return compute_late_data_skew(USER_EVENTS.read(spark, logs))


def metadata_version_skew(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Measure the skew caused solely by metadata changes.

    Both counts use all events. They differ when a content item changed category after an event or
    had no category at event time.
    """
    events = USER_EVENTS.read(spark, logs)
    changes = CONTENT_METADATA.read(spark, logs)
    return compute_metadata_version_skew(events, changes)


def skew_cause_attribution(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Attribute each divergence between batch and streaming features to its root causes.

    The causes are an open window, changed metadata and dropped late events, and several may apply.
    Their respective fixes are waiting, an as-of join and a longer watermark delay.
    """
    events = USER_EVENTS.read(spark, logs)
    changes = CONTENT_METADATA.read(spark, logs)
    return attribute_causes(events, changes)
