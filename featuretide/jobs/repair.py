"""Reconcile each served feature value with its latest closed batch window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by, when

from featuretide.functions.columns import null_to_zero
from featuretide.functions.measures import published_value_matches, format_feature_value
from featuretide.functions.windows import computed_at, parse_window_end
from featuretide.operators.features import expected_features
from featuretide.operators.rows import get_newer_records
from featuretide.operators.store import SERVED_KEY
from featuretide.plans.skew import read_comparison_logs
from featuretide.session import new_work_folder
from featuretide.sources.logs import LogSource
from featuretide.sources.serving import as_serving_rows, serving_table
from featuretide.sources.tables import SnapshotTable

REPAIRS_SCHEMA = (
    "entity_id string, feature_name string, feature_value double, computed_at string, "
    "action string, log_offset bigint, revision int"
)


def plan_repairs(events: DataFrame, changes: DataFrame, served: DataFrame) -> DataFrame:
    """Return the latest closed-window batch values that are not yet in the serving table.

    ``action`` is ``insert`` if no value is served, ``advance`` if the served window is older or
    unparseable, and ``correct`` if only the value differs. Newer served windows are left unchanged.
    """
    expected = (
        expected_features(events, changes)
        .groupBy(*SERVED_KEY)
        .agg(
            max_by("feature_value", "window_end").alias("feature_value"),
            F.max("window_end").alias("window_end"),
        )
    )
    current = served.select(
        *SERVED_KEY,
        col("feature_value").alias("served_value"),
        parse_window_end().alias("served_end"),
        "log_offset",
        "revision",
    )
    end = col("window_end")
    served_end = col("served_end")
    action = (
        when(col("revision").isNull(), "insert")
        .when(served_end.isNull() | (served_end < end), "advance")
        .when(
            (served_end == end)
            & ~published_value_matches("served_value", "feature_value"),
            "correct",
        )
    )
    return (
        expected.join(current, list(SERVED_KEY), "left")
        .select(
            *SERVED_KEY,
            "feature_value",
            computed_at().alias("computed_at"),
            action.alias("action"),
            "log_offset",
            (null_to_zero("revision") + 1).alias("revision"),
        )
        .filter(col("action").isNotNull())
    )


class RepairJob:
    """Upserts repairs into ``output/serving`` and records the latest run in ``output/repairs``.

    ``output`` may be shared with a snapshot stream, provided the stream is stopped during the run.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.serving = serving_table(spark, output)
        self.repairs = SnapshotTable(spark, f"{output}/repairs", REPAIRS_SCHEMA)

    def run(self, events: DataFrame, changes: DataFrame, updates: DataFrame) -> None:
        """Sync the serving table with the feature log, then repair it.

        Idempotent: a rerun on the same logs finds no repairs and adds nothing to the table.
        """
        published = as_serving_rows(updates)
        self.serving.upsert(
            get_newer_records(
                published, self.serving.read(), SERVED_KEY, ["log_offset"]
            )
        )
        self.repairs.replace(plan_repairs(events, changes, self.serving.read()))
        self.serving.upsert(
            self.repairs.read().withColumns(
                {
                    "feature_value": format_feature_value(),
                    "received_at": current_timestamp(),
                }
            )
        )


def feature_repair(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Compute and apply the updates that reconcile served features with the batch results.

    Run this after an outage or a skew alert. The result lists the rows upserted into
    ``output/serving``. A second run finds nothing to repair.
    """
    job = RepairJob(spark, output or new_work_folder(spark, "repair"))
    job.run(*read_comparison_logs(spark, logs))
    return job.repairs.read().drop("log_offset", "revision")
