"""Feature rankings and rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, when

from featuretide.functions import measures
from featuretide.functions.columns import sums
from featuretide.functions.times import utc_date
from featuretide.operators.events import filter_timed_events
from featuretide.operators.metadata import current_metadata, with_category
from featuretide.plans.backfill import compute_content_features
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource


def rank_top_contents(
    events: DataFrame, top_n: int = 10, min_views: int = 5
) -> DataFrame:
    """Return the top content items by engagement rate in each sliding window.

    Items with fewer than ``min_views`` views are excluded because their rates are noisy. Spark
    limits each task to ``top_n`` rows per window before the shuffle.
    """
    engagement_events = events.filter(
        col("event_type").isin("view", *measures.REACTIONS)
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("engagement_rate"), desc("views"), "content_id"
    )
    return (
        compute_content_features(engagement_events)
        .filter(col("views") >= min_views)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("window_start", "place", "content_id", "views", "engagement_rate")
    )


def build_affinity_profiles(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute all-time ``affinity``, ``share`` and ``place`` per user and current category.

    The ``events`` column is the user's total. Aggregating first means the window functions process
    one row per category, regardless of the user's event volume.
    """
    categorized = with_category(
        filter_timed_events(events, "user_id"), current_metadata(changes), "inner"
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("affinity"), "category")
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        categorized.groupBy("user_id", "category")
        .agg(count("*").alias("affinity"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "events": F.sum("affinity").over(user_window),
            }
        )
        .withColumn("share", col("affinity") / col("events"))
    )


def rank_top_categories(
    events: DataFrame, changes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each user's top categories with their share of the user's categorized events."""
    return (
        build_affinity_profiles(events, changes)
        .filter(col("place") <= top_n)
        .select("user_id", "place", "category", "affinity", "share")
    )


def compute_engagement_rollup(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate daily engagement by creator within category, by category and overall.

    ``level`` distinguishes subtotals from groups whose category or creator is null in the metadata.
    Events are pre-aggregated by content item and day to avoid hot keys in the join.
    """
    metadata = current_metadata(changes).select("content_id", "category", "creator_id")
    group_columns = ["event_date", "category", "creator_id"]
    daily_counts = (
        filter_timed_events(events)
        .groupBy("content_id", utc_date("event_s").alias("event_date"))
        .agg(count("*").alias("events"), *measures.content_counter_aggs())
    )
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("creator_id") == 1, "category")
        .otherwise("creator")
    )
    counters = ("events", *measures.CONTENT_COUNTERS)
    return (
        daily_counts.join(metadata, "content_id")
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(level.alias("level"), *sums(*counters))
        .select("event_date", "level", "category", "creator_id", *counters)
        .withColumn("engagement_rate", measures.engagement_rate())
    )


def trending_content(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Return the top ten content items by engagement rate in each sliding window.

    An item needs at least five views in the window to qualify. Ties are broken by most views, then
    by lowest content ID.
    """
    return rank_top_contents(USER_EVENTS.read(spark, logs))


def user_top_categories(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Return each user's top three categories over the full event log.

    This captures long-term preferences, whereas hourly affinities are noisy. Events are attributed
    to the content item's current category.
    """
    return rank_top_categories(
        USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs)
    )


def creator_engagement_rollup(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Roll up the daily engagement rate to the creator, category and total levels.

    Each level's rate is computed from its own counts, not by averaging lower-level rates. Unknown
    and deleted content is excluded.
    """
    events = USER_EVENTS.read(spark, logs)
    changes = CONTENT_METADATA.read(spark, logs)
    return compute_engagement_rollup(events, changes)
