"""Training-serving skew: how the published features differ from the batch features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    signum,
    try_divide,
    when,
    xxhash64,
)

from featuretide.functions.columns import null_to_zero, sums
from featuretide.functions.text import as_number
from featuretide.functions.times import utc_date
from featuretide.functions.windows import computed_at
from featuretide.operators.features import (
    WINDOW_KEY,
    baseline_features,
    batch_features,
    batch_terms,
    expected_features,
    aggregate_window_values,
)
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import union_by_name, with_column_once
from featuretide.operators.running import BlockedOrder, running_sum
from featuretide.operators.store import (
    SERVED_KEY,
    compare_with_batch,
    get_latest_published_windows,
    status_counters,
    with_window_end,
)
from featuretide.session import checkpointed
from featuretide.sources.logs import (
    CONTENT_METADATA,
    FEATURE_UPDATES,
    USER_EVENTS,
    LogSource,
)

_SAMPLE_BUCKETS = 1_000_000

# Values are bucketed into log-scale blocks for ordering, with this many blocks per factor of e. A
# fine block spans a few million doubles, and a coarse block spans a few million fine blocks.
_BLOCKS_PER_E_FOLD = (2**32, 2**10)
# Offset that keeps the logarithm positive, even for the smallest positive double.
_LOG_SHIFT = 750


def summarize_run(
    events: DataFrame, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row with the row counts of the three logs and the comparison status counts.

    If there are no events, there is nothing to compare and all status counts are 0.
    """
    comparison = compare_with_batch(
        get_latest_published_windows(updates), baseline_features(events, changes)
    )
    logs = {"event_rows": events, "metadata_rows": changes, "feature_rows": updates}
    row_counts = [log.agg(count("*").alias(name)) for name, log in logs.items()]
    status_counts = comparison.agg(*status_counters())
    metrics = union_by_name(*row_counts, status_counts)
    has_events = col("event_rows") > 0
    return metrics.agg(*sums(*metrics.columns)).withColumns(
        {
            name: when(has_events, col(name)).otherwise(0)
            for name in status_counts.columns
        }
    )


def compute_daily_skew(
    events: DataFrame, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute status counts and mean and max absolute differences per feature and window date."""
    return (
        compare_with_batch(
            get_latest_published_windows(updates), batch_features(events, changes)
        )
        .filter(col("window_end").isNotNull())
        .withColumn("abs_diff", F.abs(as_number("stream_value") - col("batch_value")))
        .groupBy("feature_name", utc_date(col("window_end") - 1).alias("window_date"))
        .agg(
            *status_counters(),
            avg("abs_diff").alias("mean_abs_diff"),
            F.max("abs_diff").alias("max_abs_diff"),
        )
    )


def find_missing_windows(
    events: DataFrame, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the closed batch windows that are missing from the feature log.

    A window is ``superseded`` if the log has a later window for the same entity and feature, in
    which case compaction may have removed it. Any other missing window indicates data loss.
    """
    published_keys = with_window_end(updates).select(*WINDOW_KEY).dropna()
    latest_windows = published_keys.groupBy(*SERVED_KEY).agg(
        F.max("window_end").alias("newest_end")
    )
    distinct_keys = published_keys.distinct().withColumn("is_seen", lit(True))
    # Avoid an anti join: Catalyst may push it below the aggregate and shuffle every event's terms.
    joined = expected_features(events, changes).join(
        distinct_keys, list(WINDOW_KEY), "left"
    )
    missing = joined.filter(col("is_seen").isNull())
    return lookup_join(missing, latest_windows, SERVED_KEY, "left").select(
        *SERVED_KEY,
        computed_at().alias("computed_at"),
        col("feature_value").alias("batch_value"),
        coalesce(col("newest_end") > col("window_end"), lit(False)).alias("superseded"),
    )


def compute_distribution_skew(
    events: DataFrame, changes: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each side's count and mean and the exact Kolmogorov-Smirnov distance per feature."""
    batch = batch_features(events, changes).select(
        "feature_name", col("feature_value").alias("value"), lit(True).alias("is_batch")
    )
    published = with_column_once(
        get_latest_published_windows(updates), "value", as_number("feature_value")
    )
    histogram = checkpointed(
        batch.union(published.select("feature_name", "value", lit(False)))
        .filter(col("value").isNotNull())
        .groupBy("feature_name", "value")
        .agg(
            count_if("is_batch").alias("batch"),
            count_if(~col("is_batch")).alias("stream"),
        )
    )

    value, sides = col("value"), ("batch", "stream")
    totals = histogram.groupBy("feature_name").agg(
        *(F.sum(side).alias(f"{side}_count") for side in sides)
    )
    signed_log = null_to_zero(signum(value) * (F.log(F.abs(value)) + _LOG_SHIFT))
    cumulative = running_sum(
        histogram,
        BlockedOrder(
            ["feature_name"], value, [floor(signed_log * n) for n in _BLOCKS_PER_E_FOLD]
        ),
        batch_so_far=col("batch"),
        stream_so_far=col("stream"),
    )
    batch_cdf, stream_cdf = (col(f"{s}_so_far") / col(f"{s}_count") for s in sides)
    nonzero_totals = totals.filter((col("batch_count") > 0) & (col("stream_count") > 0))
    return (
        lookup_join(cumulative, nonzero_totals, ["feature_name"])
        .groupBy("feature_name", "batch_count", "stream_count")
        .agg(
            *(
                F.sum(value * (col(s) / col(f"{s}_count"))).alias(f"{s}_mean")
                for s in sides
            ),
            F.max(F.abs(batch_cdf - stream_cdf)).alias("ks_distance"),
        )
    )


def estimate_skew(
    events: DataFrame,
    changes: DataFrame,
    updates: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each feature's mismatch rate from a random sample of its published windows.

    Windows are sampled by key hash, so the batch side can select the same windows before its
    shuffle and aggregate only their terms. Only sampled windows are joined.
    """
    batch_sample = aggregate_window_values(
        batch_terms(events, changes).filter(_is_sampled(fraction, seed))
    )
    compared_count = col("matches") + col("mismatches")
    published_keys = get_latest_published_windows(updates).select("feature_name")
    stream_sample = get_latest_published_windows(
        with_window_end(updates).filter(_is_sampled(fraction, seed))
    )
    return (
        union_by_name(
            published_keys,
            compare_with_batch(stream_sample, batch_sample).select(
                "feature_name", "status"
            ),
        )
        .groupBy("feature_name")
        .agg(
            count_if(col("status").isNull()).alias("published_keys"), *status_counters()
        )
        .select(
            "feature_name",
            "published_keys",
            compared_count.alias("compared"),
            try_divide("mismatches", compared_count).alias("mismatch_rate"),
        )
    )


def _is_sampled(fraction: float, seed: int) -> Column:
    bucket = pmod(xxhash64(lit(seed), *WINDOW_KEY), lit(_SAMPLE_BUCKETS))
    return bucket < int(fraction * _SAMPLE_BUCKETS)


def read_comparison_logs(spark: SparkSession, logs: LogSource) -> list[DataFrame]:
    """Read the three comparison inputs: events, metadata changes and feature updates."""
    return [
        log.read(spark, logs)
        for log in (USER_EVENTS, CONTENT_METADATA, FEATURE_UPDATES)
    ]


def skew_run_summary(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Summarize a comparison in one row of input row counts and status counts.

    This computes the skew report's totals without writing the report. A value is pending if it has
    no matching batch window.
    """
    return summarize_run(*read_comparison_logs(spark, logs))


def skew_by_feature_day(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Track how often and how much published values differ from batch values, per feature and day.

    This shows when skew began and which features it affects. Each window is assigned to the date of
    its last second.
    """
    return compute_daily_skew(*read_comparison_logs(spark, logs))


def missing_feature_windows(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Find the closed windows that never reached the feature store.

    The skew report covers only published values, so it cannot detect these. Windows that are not
    ``superseded`` cannot be explained by log compaction.
    """
    return find_missing_windows(*read_comparison_logs(spark, logs))


def feature_distribution_skew(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Measure the distance between each feature's published and batch distributions.

    Distribution skew affects a model even when individual values cannot be matched. ``ks_distance``
    is 0 for identical distributions and 1 for non-overlapping ones.
    """
    return compute_distribution_skew(*read_comparison_logs(spark, logs))


def sampled_skew_estimate(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Estimate each feature's mismatch rate from a 10% sample of the published windows.

    This is a cheap check between full comparisons. Sampling is deterministic, and ``compared`` is
    the sample size for each rate.
    """
    return estimate_skew(*read_comparison_logs(spark, logs))
