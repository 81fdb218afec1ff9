"""Feature names and formulas shared by all batch and streaming jobs.

Each feature is derived from additive counters, so partial aggregates from tasks, micro-batches
and daily loads can be merged without reprocessing the events.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, try_divide, when

from featuretide.functions.columns import ColumnOrName, as_column, int_divide
from featuretide.functions.text import as_number

CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
ENGAGEMENT_RATE = "engagement_rate"
AFFINITY_PREFIX = "affinity_"

# All interaction event types, and the subset that counts as reactions to content.
EVENT_TYPES = ("view", "click", "like", "share")
REACTIONS = ("like", "share")

# Feature values are considered equal if their absolute difference is below this threshold.
TOLERANCE = 1e-5

USER_COUNTERS = ("events", "clicks", "dwell_sum", "dwell_count")
CONTENT_COUNTERS = ("views", "reactions")


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` is one of the given types; false if it is null."""
    return coalesce(col("event_type").isin(*event_types), lit(False))


def user_counter_aggs() -> list[Column]:
    """Return the event aggregations used to compute user features."""
    return [
        F.count("*").alias("events"),
        count_if(is_event_type("click")).alias("clicks"),
        F.sum("dwell_time_ms").alias("dwell_sum"),
        F.count("dwell_time_ms").alias("dwell_count"),
    ]


def content_counter_aggs() -> list[Column]:
    """Return the event aggregations used to compute the engagement rate."""
    return [
        count_if(is_event_type("view")).alias("views"),
        count_if(is_event_type(*REACTIONS)).alias("reactions"),
    ]


def click_rate(
    clicks: ColumnOrName = "clicks", events: ColumnOrName = "events"
) -> Column:
    """Return the ratio of clicks to all events, or null if there are no events."""
    return try_divide(clicks, events)


def avg_dwell_time(
    total: ColumnOrName = "dwell_sum", count: ColumnOrName = "dwell_count"
) -> Column:
    """Return the mean dwell time in milliseconds, truncated toward zero; null if the count is 0."""
    count = as_column(count)
    return when(count > 0, int_divide(total, count))


def engagement_rate(
    reactions: ColumnOrName = "reactions", views: ColumnOrName = "views"
) -> Column:
    """Return likes and shares per view, or 0 if there are no views."""
    return coalesce(try_divide(reactions, views), lit(0.0))


def affinity_name(category: ColumnOrName = "category") -> Column:
    """Return the affinity feature name for a category, or null if the category is null."""
    return concat(lit(AFFINITY_PREFIX), category)


def is_affinity(name: ColumnOrName = "feature_name") -> Column:
    """Check whether a feature name has the category affinity prefix."""
    return as_column(name).startswith(AFFINITY_PREFIX)


def values_differ(left: Column, right: Column) -> Column:
    """Check whether two numbers differ by at least ``TOLERANCE`` or exactly one is null."""
    return coalesce(F.abs(left - right) >= TOLERANCE, left.isNull() != right.isNull())


def published_value_matches(published: ColumnOrName, expected: ColumnOrName) -> Column:
    """Check whether a published string parses to a number within ``TOLERANCE`` of ``expected``.

    Two nulls count as a match.
    """
    published = as_column(published)
    expected = as_column(expected)
    both_null = published.isNull() & expected.isNull()
    return coalesce(F.abs(as_number(published) - expected) < TOLERANCE, both_null)


def format_feature_value(value: ColumnOrName = "feature_value") -> Column:
    """Format a value for the feature store: rates as decimals, other features as integers."""
    value = as_column(value)
    is_rate = col("feature_name").isin(CLICK_RATE, ENGAGEMENT_RATE)
    return when(is_rate, value.cast("string")).otherwise(
        value.cast("long").cast("string")
    )
