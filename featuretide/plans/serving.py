"""Feature store reads: lookups, history and model-ready feature vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    substr,
    unix_micros,
    when,
)

from featuretide.functions.measures import (
    AFFINITY_PREFIX,
    AVG_DWELL_TIME,
    CLICK_RATE,
    is_affinity,
)
from featuretide.functions.text import all_non_empty, as_number
from featuretide.functions.times import epoch_seconds, seconds_between
from featuretide.operators.as_of import as_of_join
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import last_arrival
from featuretide.operators.store import (
    PUBLISHED_KEY,
    SERVED_KEY,
    filter_servable_updates,
    get_served_features,
)
from featuretide.sources.logs import FEATURE_UPDATES, LOOKUP_REQUESTS, LogSource


def with_freshness(served: DataFrame, now: Column) -> DataFrame:
    """Select the lookup columns and add ``freshness_s``, null if the window label is invalid."""
    has_window = epoch_seconds("computed_at").isNotNull()
    freshness = when(has_window, seconds_between("received_at", now)).alias(
        "freshness_s"
    )
    return served.select(*SERVED_KEY, "feature_value", "computed_at", freshness)


def answer_requests(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each request to its entity's features as of the end of the log."""
    store = with_freshness(get_served_features(updates), last_arrival(updates))
    return lookup_join(requests.select("request_id", "entity_id"), store, ["entity_id"])


def replay_requests(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Run a point-in-time lookup for each request, using the updates received by request time.

    Each request is joined only to the features available at that time, never to its entity's full
    update history.
    """
    history = filter_servable_updates(updates)
    features = history.groupBy(*SERVED_KEY).agg(
        F.min("received_at").alias("known_since")
    )
    is_available = col("known_since") <= col("requested_at")
    responses = as_of_join(
        lookup_join(requests, features, ["entity_id"], condition=is_available),
        history,
        SERVED_KEY,
        at=unix_micros("requested_at"),
        since=unix_micros("received_at"),
        value=struct("log_offset", "received_at", "feature_value", "computed_at"),
        name="served",
    )
    return responses.select(
        "request_id",
        *SERVED_KEY,
        "served.feature_value",
        "served.computed_at",
        seconds_between("served.received_at", "requested_at").alias("freshness_s"),
    )


def window_history(updates: DataFrame) -> DataFrame:
    """Return each published window's latest value, write count and whether the value changed."""
    window_stats = (
        updates.filter(all_non_empty(*PUBLISHED_KEY))
        .groupBy(*PUBLISHED_KEY)
        .agg(
            max_by("feature_value", "log_offset").alias("last_value"),
            count("*").alias("writes"),
            F.min("arrived_at").alias("first_arrived_at"),
            count("feature_value").alias("texts"),
            (F.min("feature_value") != F.max("feature_value")).alias("texts_differ"),
        )
    )
    has_nulls = col("texts") < col("writes")
    return window_stats.select(
        *PUBLISHED_KEY,
        col("last_value").alias("feature_value"),
        "writes",
        "first_arrived_at",
        ((col("texts") > 0) & (has_nulls | col("texts_differ"))).alias("value_changed"),
    )


def user_vectors(updates: DataFrame) -> DataFrame:
    """Return one typed row per user, with affinities as two parallel arrays sorted by category."""
    feature_name = col("feature_name")
    numeric_value = col("number")
    served = get_served_features(
        updates.filter(feature_name.isin(CLICK_RATE, AVG_DWELL_TIME) | is_affinity())
    )
    category = substr(feature_name, lit(len(AFFINITY_PREFIX) + 1)).alias("category")
    affinity = when(
        is_affinity() & numeric_value.isNotNull(), struct(category, numeric_value)
    )
    return (
        served.withColumn("number", as_number("feature_value"))
        .groupBy("entity_id")
        .agg(
            F.max(when(feature_name == CLICK_RATE, numeric_value)).alias(CLICK_RATE),
            F.max(when(feature_name == AVG_DWELL_TIME, numeric_value)).alias(
                AVG_DWELL_TIME
            ),
            sort_array(collect_list(affinity)).alias("pairs"),
        )
        .withColumns(
            {"categories": col("pairs.category"), "affinities": col("pairs.number")}
        )
        .drop("pairs")
    )


def entity_lookup(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Look up the current features of all requested entities in bulk.

    Returns one row per request and feature, so unknown entities produce no rows. ``freshness_s`` is
    the value's age at the end of the feature log.
    """
    requests = LOOKUP_REQUESTS.read(spark, logs)
    return answer_requests(requests, FEATURE_UPDATES.read(spark, logs))


def entity_lookup_replay(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Reconstruct each lookup response as of its request time.

    Use this to audit served values that have since been overwritten. ``freshness_s`` is the value's
    age at request time.
    """
    requests = LOOKUP_REQUESTS.read(spark, logs)
    return replay_requests(requests, FEATURE_UPDATES.read(spark, logs))


def feature_history(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Deduplicate the feature log to one row per entity, feature and window.

    A window should be published once. Multiple ``writes`` suggest a restart, and ``value_changed``
    means that consumers saw different values as a result.
    """
    return window_history(FEATURE_UPDATES.read(spark, logs))


def user_feature_vectors(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Return the served user features in wide format for model input.

    Non-numeric values are treated as missing. For consistency with lookups, there is no fallback to
    an older value.
    """
    return user_vectors(FEATURE_UPDATES.read(spark, logs))
