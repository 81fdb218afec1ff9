"""Freshness, publish delay and outage reports for the feature store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    lit,
    max_by,
    unix_micros,
    when,
)

from featuretide.functions.measures import CLICK_RATE, ENGAGEMENT_RATE
from featuretide.functions.text import all_non_empty
from featuretide.functions.times import MICROS, seconds_between, utc_date
from featuretide.functions.windows import HOURLY, SLIDING
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import last_arrival
from featuretide.operators.running import BlockedOrder, running_sum
from featuretide.operators.silences import find_arrival_gaps
from featuretide.operators.store import SERVED_KEY, with_window_end
from featuretide.session import checkpointed
from featuretide.sources.logs import FEATURE_UPDATES, LogSource

# Expected update period (the window slide) of each monitored feature, in seconds.
MONITORED_PERIODS_S = {CLICK_RATE: HOURLY.slide_s, ENGAGEMENT_RATE: SLIDING.slide_s}

# Distinct delays, in microseconds, are sorted in blocks of about a second and about two weeks.
_DELAY_BLOCK_SIZES = (2**20, 2**40)


def compute_feature_freshness(updates: DataFrame) -> DataFrame:
    """Summarize the age of each feature's served values as of the end of the log."""
    return (
        updates.filter(all_non_empty(*SERVED_KEY))
        .groupBy(*SERVED_KEY)
        .agg(max_by("arrived_at", "log_offset").alias("received_at"))
        .withColumn("age_s", seconds_between("received_at", last_arrival(updates)))
        .groupBy("feature_name")
        .agg(
            count("*").alias("entities"),
            F.max("received_at").alias("last_received_at"),
            F.min("age_s").alias("freshness_s"),
            avg("age_s").alias("mean_age_s"),
            F.max("age_s").alias("oldest_age_s"),
        )
    )


def compute_publish_delays(updates: DataFrame) -> DataFrame:
    """Compute exact quantiles of the delay from window end to first update, per feature and day.

    Quantiles are derived from a cumulative histogram because Spark's exact ``percentile`` would
    hold all delays for a feature and day in a single task's memory.
    """
    group_keys = ["feature_name", "window_date"]
    histogram = checkpointed(
        with_window_end(updates.filter(all_non_empty(*SERVED_KEY)))
        .filter(col("window_end").isNotNull())
        .groupBy(*SERVED_KEY, "window_end")
        .agg(
            (unix_micros(F.min("arrived_at")) - col("window_end") * MICROS).alias(
                "delay_us"
            )
        )
        .withColumn("window_date", utc_date(col("window_end") - 1))
        .groupBy(*group_keys, "delay_us")
        .agg(count("*").alias("with_delay"))
    )
    totals = histogram.groupBy(*group_keys).agg(F.sum("with_delay").alias("windows"))
    order = BlockedOrder.of_integers(group_keys, "delay_us", *_DELAY_BLOCK_SIZES)
    cumulative_counts = running_sum(histogram, order, so_far=col("with_delay"))

    def quantile(percent: int) -> Column:
        meets_rank = col("so_far") * 100 >= col("windows") * percent
        return F.min(when(meets_rank, col("delay_us"))) / MICROS

    return (
        lookup_join(cumulative_counts, totals, group_keys)
        .groupBy(*group_keys, "windows")
        .agg(
            quantile(50).alias("p50_delay_s"),
            quantile(95).alias("p95_delay_s"),
            quantile(100).alias("max_delay_s"),
        )
    )


def find_outages(
    updates: DataFrame, periods_s: Mapping[str, int] = MONITORED_PERIODS_S
) -> DataFrame:
    """Find gaps longer than two periods in which a feature had no update for any entity."""
    thresholds_s = create_map(
        *(
            lit(item)
            for name, period in periods_s.items()
            for item in (name, 2 * period)
        )
    )
    monitored = updates.filter(
        all_non_empty("entity_id") & col("feature_name").isin(*periods_s)
    )
    return find_arrival_gaps(
        monitored, "feature_name", thresholds_s[col("feature_name")]
    )


def feature_freshness(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Report each feature's last update time and the age of its served values.

    Ages are relative to the log's last arrival. ``freshness_s`` is the age of the newest value, so
    it can look healthy even when ``mean_age_s`` shows that most entities are stale.
    """
    return compute_feature_freshness(FEATURE_UPDATES.read(spark, logs))


def feature_publish_delay(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Measure how long window results take to reach the store, per feature and day.

    Delay is measured from window end to the first update, so later rewrites are ignored. For a
    healthy job it stays just above the watermark delay.
    """
    return compute_publish_delays(FEATURE_UPDATES.read(spark, logs))


def feature_outages(spark: SparkSession, logs: LogSource) -> DataFrame:
    """Find periods in which click rate or engagement rate was stale for all entities.

    An outage is an update gap of over two hours for click rate, or over ten minutes for engagement
    rate. It is only reported once the next update arrives.
    """
    return find_outages(FEATURE_UPDATES.read(spark, logs))
