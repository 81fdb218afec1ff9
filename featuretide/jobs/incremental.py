"""Incremental updates to stored hourly features: daily loads and affinity refreshes.

Both jobs track ingested rows in an offset ledger, so they can run at any time of day.
Late-arriving rows, such as those from a lagging partition, are picked up by the next run.
"""

from datetime import date
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct, when

from featuretide.functions import measures
from featuretide.functions.columns import null_to_zero, sums
from featuretide.functions.times import hour_start, to_utc_date
from featuretide.operators.events import filter_timed_events
from featuretide.operators.features import (
    AFFINITY_KEY,
    AFFINITY_SCHEMA,
    hourly_affinity,
)
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import union_by_name
from featuretide.plans.backfill import compute_current_affinity
from featuretide.session import checkpointed, new_work_folder
from featuretide.sources.ledger import DayLoad, OffsetLedger, split_loads
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS, LogSource
from featuretide.sources.tables import KeyedTable, Load, SnapshotTable

USER_HOURS_SCHEMA = (
    "user_id string, window_start timestamp, events bigint, clicks bigint, dwell_sum bigint, "
    "dwell_count bigint, arrived_on date"
)
AFFINITY_CHANGES_SCHEMA = (
    "user_id string, category string, window_start timestamp, "
    "old_affinity bigint, new_affinity bigint, action string"
)

_HOUR_KEY = ["user_id", "window_start"]
_DWELL = ["dwell_sum", "dwell_count"]
_EVENTS, _METADATA = "events", "metadata"


def _merge_user_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOUR_KEY, "arrived_on").agg(*sums(*measures.USER_COUNTERS))


class DailyLoadJob:
    """Merges each day's new events into the stored hourly user features, however late they arrive.

    The table stores counters per hour and arrival date rather than rates, so each load only needs
    its own events.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.hours = KeyedTable(
            spark, f"{output}/hours", USER_HOURS_SCHEMA, _merge_user_hours
        )
        self._ledger = OffsetLedger(spark, f"{output}/ledger")

    def run(self, events: DataFrame, through: date | None = None) -> list[date]:
        """Load events not covered by a completed load, day by day, and return the dates loaded.

        The counters are computed in a single scan of the log, however many days are pending.
        """
        _, loads = split_loads(
            self._ledger.admit(events, through), self.hours.last_load(_EVENTS)
        )
        # After a crash, the unfinished run and this one can each have a load for the same day.
        for _, run_loads in groupby(loads, attrgetter("run")):
            self._load(events, list(run_loads))
        return [load.day for load in loads]

    def _load(self, events: DataFrame, loads: list[DayLoad]) -> None:
        hour = hour_start("event_s")
        arrival_date = to_utc_date("arrived_at")
        counters = checkpointed(
            filter_timed_events(self._ledger.rows_of(events, loads), "user_id")
            .groupBy(
                "user_id", hour.alias("window_start"), arrival_date.alias("arrived_on")
            )
            .agg(*measures.user_counter_aggs())
        )
        for load in loads:
            daily_counters = counters.filter(col("arrived_on") == str(load.day))
            self.hours.upsert(daily_counters, Load(_EVENTS, load.number))

    def features(self) -> DataFrame:
        """Return hourly user features, each with its number of load dates and the latest one."""
        return (
            self.hours.read()
            .groupBy(*_HOUR_KEY)
            .agg(
                F.sum("events").alias("events"),
                measures.click_rate(F.sum("clicks"), F.sum("events")).alias(
                    "click_rate"
                ),
                measures.avg_dwell_time(*map(F.sum, _DWELL)).alias("avg_dwell_time"),
                count("*").alias("loads"),
                F.max("arrived_on").alias("last_load"),
            )
        )


def _merge_affinities(rows: DataFrame) -> DataFrame:
    """Add signed deltas to the stored counts and drop rows whose count reaches 0."""
    return (
        rows.groupBy(*AFFINITY_KEY).agg(*sums("affinity")).filter(col("affinity") != 0)
    )


def find_category_changes(applied: DataFrame, pending: DataFrame) -> DataFrame:
    """Return content whose category changes when ``pending`` metadata is added to ``applied``.

    Each item has a row with ``weight`` -1 for its old category and one with +1 for its new one.
    """
    category = when(~col("is_tombstone"), col("category"))
    changes = union_by_name(
        applied.withColumn("old_offset", col("log_offset")), pending
    )
    weighted_categories = [
        struct(col(column).alias("category"), lit(weight).alias("weight"))
        for column, weight in (("old", -1), ("new", 1))
    ]
    return (
        changes.groupBy("content_id")
        .agg(
            max_by(category, "old_offset").alias("old"),
            max_by(category, "log_offset").alias("new"),
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .select("content_id", inline(array(*weighted_categories)))
        .filter(col("category").isNotNull())
    )


def compute_affinity_changes(
    events: DataFrame, changes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute affinity updates from category changes, counting only the affected events."""
    affected_events = lookup_join(events, changes, ["content_id"])
    deltas = hourly_affinity(filter_timed_events(affected_events), col("weight"))
    deltas = deltas.withColumnRenamed("affinity", "shift").filter(col("shift") != 0)
    old = null_to_zero("affinity")
    new = old + col("shift")
    return deltas.join(stored, list(AFFINITY_KEY), "left").select(
        *AFFINITY_KEY,
        old.alias("old_affinity"),
        new.alias("new_affinity"),
        when(old == 0, "insert")
        .when(new == 0, "delete")
        .otherwise("update")
        .alias("action"),
    )


class AffinityRefreshJob:
    """Keeps stored affinities in sync with metadata changes.

    ``output/affinities`` holds the counts, and ``output/changes`` holds the last refresh's changes.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.affinities = KeyedTable(
            spark, f"{output}/affinities", AFFINITY_SCHEMA, _merge_affinities
        )
        self.changes = SnapshotTable(
            spark, f"{output}/changes", AFFINITY_CHANGES_SCHEMA
        )
        self._events = OffsetLedger(spark, f"{output}/event_ledger")
        self._metadata = OffsetLedger(spark, f"{output}/metadata_ledger")

    def run(
        self, events: DataFrame, changes: DataFrame, through: date | None = None
    ) -> None:
        """Count new events using the metadata applied so far, then apply the new metadata.

        On the first run, the last day of the changelog is treated as the new metadata.
        """
        event_loads = self._events.admit(events, through)
        change_loads = event_loads and self._metadata.admit(changes, through)
        if not change_loads:
            return
        table = self.affinities
        if not table.exists():
            table.upsert(table.empty(), Load(_METADATA, change_loads[-1].number - 1))
        applied, pending = split_loads(change_loads, table.last_load(_METADATA))
        metadata = self._metadata.rows_of(changes, applied)

        _, pending_event_loads = split_loads(event_loads, table.last_load(_EVENTS))
        new_events = self._events.rows_of(events, pending_event_loads)
        table.upsert(
            compute_current_affinity(new_events, metadata),
            Load(_EVENTS, event_loads[-1].number),
        )

        if pending:
            loaded_events = self._events.rows_of(events, event_loads)
            updates = find_category_changes(
                metadata, self._metadata.rows_of(changes, pending)
            )
            self.changes.replace(
                compute_affinity_changes(loaded_events, updates, table.read())
            )
            delta = col("new_affinity") - col("old_affinity")
            deltas = self.changes.read().withColumn("affinity", delta)
            table.upsert(deltas, Load(_METADATA, pending[-1].number))


def incremental_feature_merge(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Update the hourly user features incrementally, one arrival date at a time.

    Late events are merged into their event-time hours, so the values match a full backfill.
    ``loads`` is the number of distinct dates on which an hour's events arrived.
    """
    job = DailyLoadJob(spark, output or new_work_folder(spark, "daily-load"))
    job.run(USER_EVENTS.read(spark, logs))
    return job.features()


def recategorized_affinity_refresh(
    spark: SparkSession, logs: LogSource, output: str | None = None
) -> DataFrame:
    """Refresh stored affinities with the latest metadata changes.

    Only changed rows are written. The result lists each one as an ``insert``, ``update``
    or ``delete`` with its old and new count.
    """
    job = AffinityRefreshJob(
        spark, output or new_work_folder(spark, "affinity-refresh")
    )
    job.run(USER_EVENTS.read(spark, logs), CONTENT_METADATA.read(spark, logs))
    return job.changes.read()
