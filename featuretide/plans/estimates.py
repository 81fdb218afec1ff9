"""Approximate log statistics computed with bounded-size, mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_seconds,
    when,
    xxhash64,
)

from featuretide.functions.text import all_non_empty, as_number
from featuretide.functions.times import (
    DAY,
    HOUR,
    floor_to,
    seconds_between,
    to_utc_date,
)
from featuretide.operators.events import filter_timed_events
from featuretide.operators.rows import with_column_once
from featuretide.operators.store import SERVED_KEY
from featuretide.sources.logs import FEATURE_UPDATES, USER_EVENTS, LogSource

# Quantiles by output column name. A KLL sketch of size k typically has rank error within 3 / k.
_DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99, "p999_s": 0.999}
_DELAY_SKETCH_SIZE = 20_000
_VALUE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_VALUE_SKETCH_SIZE = 1_000

# A theta sketch of 2**14 hashes is exact up to that cardinality, then typically within 0.8%.
_SKETCH_LOG_SIZE = 14

# A frequent-items sketch tracking this many IDs overcounts by at most 0.05% of all rows.
_MAX_TRACKED_IDS = 6_000

_MERGE_BUCKETS = 512


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a salt derived from the Spark partition ID.

    Each task builds one sketch per key, and there are few keys. Merging by salt first avoids
    sending all of a key's partial sketches to a single task.
    """
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "lane"
    )


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float], sketch_size: int
) -> DataFrame:
    """Return the row count, exact min/max and approximate quantiles of ``value`` per key."""
    ranks = array(*map(lit, quantiles.values()))
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    return (
        _group_with_salt(df, *keys)
        .agg(
            count("*").alias("rows"),
            F.min("value").alias("min_value"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
            F.max("value").alias("max_value"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("min_value").alias("min_value"),
            kll_sketch_get_quantile_double(merged_sketch, ranks).alias("estimates"),
            F.max("max_value").alias("max_value"),
        )
        .withColumns({name: col("estimates")[i] for i, name in enumerate(quantiles)})
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-time-to-arrival delay in seconds, per arrival date."""
    delays = filter_timed_events(events).select(
        to_utc_date("arrived_at").alias("arrival_date"),
        seconds_between(timestamp_seconds("event_s"), "arrived_at").alias("value"),
    )
    stats = _estimate_quantiles(
        delays, ["arrival_date"], _DELAY_QUANTILES, _DELAY_SKETCH_SIZE
    )
    return stats.select("arrival_date", col("rows").alias("events"), *_DELAY_QUANTILES)


def estimate_value_quantiles(updates: DataFrame) -> DataFrame:
    """Return min/max and approximate quantiles of numeric values per feature and arrival date."""
    valid_updates = updates.filter(all_non_empty(*SERVED_KEY))
    values = (
        with_column_once(valid_updates, "value", as_number("feature_value"))
        .filter(col("value").isNotNull())
        .withColumn("arrival_date", to_utc_date("arrived_at"))
    )
    keys = ["feature_name", "arrival_date"]
    return _estimate_quantiles(
        values, keys, _VALUE_QUANTILES, _VALUE_SKETCH_SIZE
    ).select(
        *keys, col("rows").alias("updates"), "min_value", *_VALUE_QUANTILES, "max_value"
    )


def estimate_active_entities(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and content items per event-time hour and day.

    Sketches are built once at hourly grain, then unioned to produce the daily estimates.
    """

    def build_sketch(name: str) -> Column:
        # Hash the ID first because theta sketches ignore empty strings.
        hashed_id = when(col(name).isNotNull(), xxhash64(name))
        return theta_sketch_agg(hashed_id, _SKETCH_LOG_SIZE)

    def estimate(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(
            name
        )

    periods = [
        struct(
            lit(grain).alias("grain"),
            timestamp_seconds(floor_to("hour_s", length_s)).alias("period_start"),
        )
        for grain, length_s in (("hour", HOUR), ("day", DAY))
    ]
    return (
        filter_timed_events(events)
        .groupBy(floor_to("event_s", HOUR).alias("hour_s"))
        .agg(
            count("*").alias("events"),
            build_sketch("user_id").alias("users"),
            build_sketch("content_id").alias("contents"),
        )
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("events").alias("events"), estimate("users"), estimate("contents"))
    )


def find_heavy_hitters(events: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find user and content IDs that make up at least ``min_percent`` of their non-null values.

    A single pass builds a frequent-items sketch per entity kind, avoiding a shuffle by ID. The
    sketch never undercounts, so there are no false negatives, but IDs just below the threshold
    may be included.
    """
    max_tracked = lit(_MAX_TRACKED_IDS)
    top_k = lit(200 // min_percent)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    entity_ids = (
        events.select(col("user_id").alias("user"), col("content_id").alias("content"))
        .unpivot([], ["user", "content"], "entity_kind", "entity_id")
        .filter(col("entity_id").isNotNull())
    )
    return (
        _group_with_salt(entity_ids, "entity_kind")
        .agg(
            count("*").alias("events"),
            call_function(
                "approx_top_k_accumulate", col("entity_id"), max_tracked
            ).alias("sketch"),
        )
        .groupBy("entity_kind")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("events").alias("total_events"),
        )
        .select(
            "entity_kind",
            inline("top").alias("entity_id", "estimated_events"),
            "total_events",
        )
        .filter(col("estimated_events") * 100 >= col("total_events") * min_percent)
    )


def approx_lateness_quantiles(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Estimate daily arrival delay quantiles for tuning the watermark delay.

    With a watermark delay near ``p99_s``, about 99% of events are on time. Clock skew appears as
    negative or very large delays. Rank error is within 0.0005.
    """
    return estimate_delay_quantiles(USER_EVENTS.read(spark, logs))


def approx_feature_quantiles(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Profile each feature's published values per day to detect drift early.

    Includes every numeric update, grouped by arrival date. Min and max are exact, and quantile
    rank error is within 0.01.
    """
    return estimate_value_quantiles(FEATURE_UPDATES.read(spark, logs))


def approx_active_entities(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Estimate the number of active users and content items per hour and per day.

    Useful for sizing window state and the feature store. ``grain`` distinguishes hourly from daily
    rows. Event counts are exact, and distinct counts are accurate to within 5%.
    """
    return estimate_active_entities(USER_EVENTS.read(spark, logs))


def approx_hot_entities(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Find users and content items that each account for at least 1% of events.

    These hot keys dominate feature computation, and a hot user is often a bot. Events are included
    regardless of their timestamp.
    """
    return find_heavy_hitters(USER_EVENTS.read(spark, logs))
