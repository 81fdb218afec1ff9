"""User segmentation by k-means clustering on category shares.

Profiles and centroids are both stored with one row per category and joined on category. This
supports the unbounded category cardinality that dirty metadata can produce: no dense vectors are
built, and only each segment's size and norm are collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    first,
    greatest,
    lit,
    struct,
    when,
)

from featuretide.functions.columns import null_to_zero
from featuretide.operators.joins import lookup_join
from featuretide.plans.rankings import build_affinity_profiles
from featuretide.session import new_work_folder, session_settings
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource

# Round centroids so that floating-point summation order cannot change the segments between runs.
_CENTROID_DECIMALS = 9

# Each iteration runs one task per cached partition. Let Spark coalesce small partitions, but keep
# the minimum size low enough to avoid idle cores.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


@dataclass(frozen=True)
class _Centroids:
    """The centroids computed from one assignment of users to segments.

    ``table`` has one row per category. For each segment, ``costs`` holds the centroid's squared
    norm minus twice its share of the category. Because a user's shares sum to 1, the share-weighted
    sum of costs equals the squared distance to the centroid minus the user's squared norm.
    ``prior_costs`` holds the costs that produced this assignment.
    """

    table: DataFrame
    users: int
    movers: int


def segment_users(
    profiles: DataFrame,
    num_segments: int = 8,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Assign each user a segment and compute the squared distance to its centroid.

    ``profiles`` is the output of :func:`build_affinity_profiles`. Segments are initialized by top
    category, so the result is deterministic and never worse than that grouping. Iteration stops
    when the fraction of users who would be reassigned is at most ``tolerance``.
    """
    folder = new_work_folder(profiles.sparkSession, "segments")
    affinity_window = Window.partitionBy("user_id").orderBy(
        desc("affinity"), "category"
    )
    top_category = first("category").over(affinity_window).alias("top_category")
    with session_settings(profiles.sparkSession, _CACHE_COALESCE_SETTINGS):
        shares = profiles.select(
            "user_id", "events", "category", "share", top_category
        ).persist()
    nearest = _nearest_segment("costs", num_segments)
    prior_nearest = _nearest_segment("prior_costs", num_segments)
    try:
        assignment = _initial_segment(shares, num_segments)
        initial_shares = shares.withColumn("costs", lit(None).cast("array<double>"))
        centroids = _compute_centroids(
            initial_shares, assignment, assignment, num_segments, f"{folder}/means-0"
        )
        for iteration in range(1, max_iterations + 1):
            shares_with_costs = lookup_join(shares, centroids.table, ["category"])
            centroids = _compute_centroids(
                shares_with_costs,
                nearest,
                assignment,
                num_segments,
                f"{folder}/means-{iteration}",
            )
            if centroids.movers <= tolerance * centroids.users:
                return _materialize(
                    _assign_segments(shares_with_costs, assignment), f"{folder}/members"
                )
            assignment = prior_nearest
        raise RuntimeError(
            f"The segments did not settle in {max_iterations} iterations."
        )
    finally:
        shares.unpersist()


def _initial_segment(shares: DataFrame, num_segments: int) -> Column:
    """Seed one segment for each of the most common top categories, plus one for all others."""
    top_categories = (
        shares.filter(col("category") == col("top_category"))
        .groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .take(num_segments - 1)
    )
    segment = lit(len(top_categories))
    for segment_id, row in enumerate(top_categories):
        segment = when(col("top_category") == row.category, segment_id).otherwise(
            segment
        )
    return segment


def _nearest_segment(costs_column: str, num_segments: int) -> Column:
    """Return the segment whose centroid is nearest to the user. Empty segments have null costs."""
    user_window = (
        Window.partitionBy("user_id")
        .orderBy("category")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total_costs = (
        F.sum(col("share") * col(costs_column)[k]).over(user_window)
        for k in range(num_segments)
    )
    candidates = (
        struct(coalesce(cost, lit(math.inf)), lit(k).alias("segment"))
        for k, cost in enumerate(total_costs)
    )
    return array_min(array(*candidates))["segment"]


def _compute_centroids(
    shares: DataFrame,
    segment: Column,
    prior_segment: Column,
    num_segments: int,
    path: str,
) -> _Centroids:
    """Compute the centroids for ``segment`` and count users reassigned from ``prior_segment``."""
    share, sums = col("share"), col("sums")
    segment_sums = (
        null_to_zero(F.sum(when(col("segment") == k, share)))
        for k in range(num_segments)
    )
    by_category = (
        shares.withColumns({"segment": segment, "was": prior_segment})
        .groupBy("category", col("costs").alias("prior_costs"))
        .agg(
            array(*segment_sums).alias("sums"),
            F.sum(when(col("segment") != col("was"), share)).alias("moved"),
        )
    )

    def count_users(total_share: Column) -> Column:
        return F.round(null_to_zero(F.sum(total_share)))

    # Each user's shares sum to 1, so summing shares over all categories gives the user count.
    observation = Observation()
    observed = by_category.observe(
        observation,
        array(*(count_users(sums[k]) for k in range(num_segments))).alias("sizes"),
        array(*(F.sum(sums[k] * sums[k]) for k in range(num_segments))).alias(
            "squares"
        ),
        count_users(col("moved")).alias("movers"),
    )
    table = _materialize(observed, path)
    metrics = observation.get
    costs = [
        (
            round(sum_squares / size**2, _CENTROID_DECIMALS)
            - 2 * F.round(sums[k] / size, _CENTROID_DECIMALS)
            if size
            else lit(None).cast("double")
        )
        for k, (size, sum_squares) in enumerate(
            zip(metrics["sizes"], metrics["squares"])
        )
    ]
    return _Centroids(
        table.select("category", "prior_costs", array(*costs).alias("costs")),
        users=int(sum(metrics["sizes"])),
        movers=int(metrics["movers"]),
    )


def _assign_segments(shares_with_costs: DataFrame, segment: Column) -> DataFrame:
    share = col("share")
    distance = F.sum(share * (share + col("costs")[col("segment")]))
    return (
        shares_with_costs.withColumn("segment", segment)
        .groupBy("user_id", "events", "segment")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage and provide size statistics."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def affinity_user_segments(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Cluster users into at most eight segments by category affinity.

    Affinities are normalized to shares of each user's events, so light and heavy users are
    comparable. ``distance`` is the squared distance to the centroid; higher means less typical.
    """
    events = USER_EVENTS.read(spark, logs)
    changes = CONTENT_METADATA.read(spark, logs)
    return segment_users(build_affinity_profiles(events, changes))
