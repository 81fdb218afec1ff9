"""Batch jobs that materialize the baseline, the skew report and the hybrid view.

Each job reads its logs in full, and a rerun overwrites its table.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from featuretide.functions.text import as_number
from featuretide.functions.windows import computed_at
from featuretide.operators.features import WINDOW_KEY, baseline_features, batch_features
from featuretide.operators.store import (
    compare_with_batch,
    get_latest_published_windows,
    status_counters,
    with_window_end,
)
from featuretide.plans.skew import read_comparison_logs
from featuretide.session import new_work_folder
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource
from featuretide.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

BASELINE_SCHEMA = (
    "entity_id string, feature_name string, feature_value double, computed_at string"
)
REPORT_SCHEMA = (
    "entity_id string, feature_name string, computed_at string, "
    "batch_value double, stream_value string, status string"
)
HYBRID_SCHEMA = (
    "entity_id string, feature_name string, computed_at string, "
    "feature_value double, source string, in_stream boolean"
)


class BaselineJob:
    """Recomputes all four features from the complete logs into one long-format table."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.baseline = SnapshotTable(spark, f"{output}/baseline", BASELINE_SCHEMA)

    def run(self, events: DataFrame, changes: DataFrame) -> None:
        """Write the baseline. Affinity features are omitted if there is no metadata."""
        features = baseline_features(events, changes)
        self.baseline.replace(features.withColumn("computed_at", computed_at()))


class SkewReportJob:
    """Compares each published value with its recomputed batch value and assigns a match status."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.report = SnapshotTable(spark, f"{output}/report", REPORT_SCHEMA)

    def run(
        self, events: DataFrame, changes: DataFrame, updates: DataFrame
    ) -> dict[str, int] | None:
        """Write the report and return the counts of matches, mismatches and pending values.

        Skips the write and returns ``None`` if there are no events.
        """
        if events.isEmpty():
            logger.warning("The event log is empty, so there is nothing to compare.")
            return None
        comparison = compare_with_batch(
            get_latest_published_windows(updates), baseline_features(events, changes)
        )
        observation = Observation()
        self.report.replace(comparison.observe(observation, *status_counters()))
        totals = observation.get
        logger.info(
            "%(matches)d match, %(mismatches)d differ and %(pending)d are pending.",
            totals,
        )
        return totals


class HybridJob:
    """Merges batch and published features, preferring batch and falling back to the stream."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.features = SnapshotTable(spark, f"{output}/features", HYBRID_SCHEMA)

    def run(self, events: DataFrame, changes: DataFrame, updates: DataFrame) -> None:
        """Write one row per feature window present in either source."""
        batch = batch_features(events, changes).select(
            *WINDOW_KEY,
            col("feature_value").alias("batch_value"),
            lit("batch").alias("source"),
        )
        published = with_window_end(get_latest_published_windows(updates))
        stream_fallback = when(col("source").isNull(), as_number("feature_value"))
        merged = batch.join(published, list(WINDOW_KEY), "full").withColumns(
            {
                "computed_at": coalesce("computed_at", computed_at()),
                "feature_value": stream_fallback.otherwise(col("batch_value")),
                "source": coalesce("source", lit("stream")),
                "in_stream": col("computed_at").isNotNull(),
            }
        )
        self.features.replace(merged)


def batch_feature_baseline(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Recompute all four features from the complete logs as a baseline for streaming values.

    Includes late events and uses each content item's latest published category. A rerun
    overwrites ``output/baseline``.
    """
    job = BaselineJob(spark, output or new_work_folder(spark, "baseline"))
    job.run(USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs))
    return job.baseline.read()


def skew_report(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Classify each published value as a match, mismatch or pending against the batch baseline.

    The ``status`` is ``YES`` if the values are within 0.00001, ``PENDING`` if the window is missing
    from the baseline, and ``NO`` otherwise. Totals are logged, and a rerun overwrites
    ``output/report``. If there are no events, logs a warning and returns an empty DataFrame.
    """
    job = SkewReportJob(spark, output or new_work_folder(spark, "skew-report"))
    totals = job.run(*read_comparison_logs(spark, logs))
    return job.report.empty() if totals is None else job.report.read()


def hybrid_features(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Merge batch and published features into one table, with the ``source`` of each value.

    Batch values take precedence because they are computed from complete data. Windows missing from
    the batch output fall back to streaming values. A rerun overwrites ``output/features``.
    """
    job = HybridJob(spark, output or new_work_folder(spark, "hybrid"))
    job.run(*read_comparison_logs(spark, logs))
    return job.features.read()
