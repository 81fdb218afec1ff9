"""Compute all four features in a single aggregation over the events.

Every feature is a function of two sums. Each event is exploded into *terms*, one per feature window
it falls in, holding its contribution to that window's numerator and denominator. One aggregation
then covers all features. It can also compute several variants of a feature at once by summing
different subsets of the terms, which avoids joining separate results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from featuretide.functions import measures
from featuretide.functions.columns import ColumnOrName, null_to_zero
from featuretide.functions.measures import (
    AVG_DWELL_TIME,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    is_event_type,
)
from featuretide.functions.times import floor_to, hour_start
from featuretide.functions.windows import HOURLY, SLIDING
from featuretide.operators.events import (
    earliest_event_s,
    final_watermark_s,
    filter_timed_events,
)
from featuretide.operators.metadata import published_metadata, with_category

WINDOW_KEY = ("entity_id", "feature_name", "window_end")
AFFINITY_KEY = ("user_id", "category", "window_start")
AFFINITY_SCHEMA = (
    "user_id string, category string, window_start timestamp, affinity bigint"
)


def _make_term(
    entity_col: str,
    feature_name: Column,
    window_end: Column,
    numerator: Column,
    denominator: Column,
) -> Column:
    return struct(
        col(entity_col).alias("entity_id"),
        feature_name.alias("feature_name"),
        window_end.alias("window_end"),
        numerator.cast("long").alias("numerator"),
        denominator.cast("long").alias("denominator"),
    )


def activity_terms() -> list[Column]:
    """Return an event's terms for the three features that need no metadata."""
    hour_end = HOURLY.first_end("event_s")
    dwell_ms = col("dwell_time_ms")
    is_reaction = is_event_type(*measures.REACTIONS)
    is_view = is_event_type("view")
    return [
        _make_term(
            "user_id", lit(CLICK_RATE), hour_end, is_event_type("click"), lit(1)
        ),
        _make_term(
            "user_id",
            lit(AVG_DWELL_TIME),
            hour_end,
            null_to_zero(dwell_ms),
            dwell_ms.isNotNull(),
        ),
        *(
            _make_term(
                "content_id", lit(ENGAGEMENT_RATE), window_end, is_reaction, is_view
            )
            for window_end in SLIDING.ends("event_s")
        ),
    ]


def affinity_term(category: ColumnOrName = "category") -> Column:
    """Return an event's term for its user's category affinity."""
    feature_name = measures.affinity_name(category)
    return _make_term(
        "user_id", feature_name, HOURLY.first_end("event_s"), lit(1), lit(1)
    )


def expand_terms(timed_events: DataFrame, terms: Sequence[Column]) -> DataFrame:
    """Explode events into one row per term, dropping terms with a null entity or category."""
    exploded = timed_events.select("*", inline(array(*terms)))
    return exploded.filter(
        col("entity_id").isNotNull() & col("feature_name").isNotNull()
    )


def build_all_terms(timed_events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the terms of all four features, with categories from ``metadata`` (one row per content)."""
    return expand_terms(
        with_category(timed_events, metadata), [*activity_terms(), affinity_term()]
    )


def feature_value(term_filter: Column | None = None) -> Column:
    """Aggregate the terms matching ``term_filter`` into a window's value; null if none match."""
    numerator, denominator = (
        F.sum(col_name if term_filter is None else when(term_filter, col(col_name)))
        for col_name in ("numerator", "denominator")
    )
    feature_name = col("feature_name")
    return (
        when(denominator.isNull(), None)
        .when(
            feature_name == ENGAGEMENT_RATE,
            measures.engagement_rate(numerator, denominator),
        )
        .when(feature_name == CLICK_RATE, measures.click_rate(numerator, denominator))
        .when(
            feature_name == AVG_DWELL_TIME,
            measures.avg_dwell_time(numerator, denominator),
        )
        .otherwise(numerator)
    )


def aggregate_window_values(terms: DataFrame) -> DataFrame:
    """Compute ``feature_value`` for each entity, feature and window."""
    return terms.groupBy(*WINDOW_KEY).agg(feature_value().alias("feature_value"))


def batch_terms(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Build the batch terms for every event, using its content's last published category."""
    return build_all_terms(filter_timed_events(events), published_metadata(changelog))


def batch_features(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Compute the four features over the complete logs, for every window that has an event."""
    return aggregate_window_values(batch_terms(events, changelog))


def baseline_features(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the batch features, excluding sliding windows that start before the log does.

    The log only partly covers those windows, so they are not a valid baseline.
    """
    first_start = floor_to(earliest_event_s(events), SLIDING.slide_s)
    starts_before_log = col("window_end") - SLIDING.length_s < first_start
    is_partial = (col("feature_name") == ENGAGEMENT_RATE) & starts_before_log
    return batch_features(events, changelog).filter(~is_partial)


def expected_features(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Return the batch features expected in the store: closed windows with a non-empty entity ID."""
    is_closed = col("window_end") <= final_watermark_s(events)
    return batch_features(events, changelog).filter(
        is_closed & (col("entity_id") != "")
    )


def hourly_affinity(
    categorized_events: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count events per user, category and hour, or sum ``weight`` if it is given."""
    affinity = count("*") if weight is None else F.sum(weight)
    return (
        categorized_events.filter(
            col("user_id").isNotNull() & col("category").isNotNull()
        )
        .groupBy("user_id", "category", hour_start("event_s").alias("window_start"))
        .agg(affinity.alias("affinity"))
    )
