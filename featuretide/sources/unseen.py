"""Append-only tables that deduplicate on write, no matter how late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, lag, unix_micros

from featuretide.functions.columns import int_divide
from featuretide.functions.times import DAY, MICROS, MINUTE, to_utc_date
from featuretide.operators.joins import prefilter_by_keys
from featuretide.session import session_settings
from featuretide.sources.logs import TOPIC_MESSAGES
from featuretide.sources.tables import AppendTable, KeyedTable, Load

_BUCKET_US = MINUTE * MICROS
# Maximum time ranges per scan filter. Beyond this, ranges are merged across the smallest gaps.
_MAX_TIME_RANGES = 100
# With many time ranges, whole-stage codegen produces a method too large for the JVM to compile.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_INDEX_WRITER = "commit"


def prune_stored_rows(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    date_col: str | None = None,
) -> DataFrame:
    """Prune ``stored_df`` to a superset of the rows matching ``incoming_df`` on keys and time.

    The ``time_col`` ranges of the incoming rows are pushed down to the scan for data skipping, as
    are ``date_col`` ranges if the table is partitioned by date. An isolated late row adds only its
    own timestamp.
    """
    micros = unix_micros(time_col)
    time_window = Window.orderBy("first")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = col("first") - col("before")
    starts = sorted(
        incoming_df.dropna(subset=time_col)
        .groupBy(int_divide(micros, _BUCKET_US))
        .agg(
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            count("*").alias("rows"),
        )
        .select(
            "first",
            lag("last").over(time_window).alias("before"),
            F.max("last").over(full_window).alias("end"),
            F.sum("rows").over(full_window).alias("rows"),
        )
        .filter(gap.isNull() | (gap > _BUCKET_US))
        .orderBy(desc_nulls_first(gap))
        .take(_MAX_TIME_RANGES)
    )
    if not starts:
        return stored_df.limit(0)

    def build_range_filter(start_us: int, end_us: int) -> str:
        time_filter = f"{time_col} >= timestamp_micros({start_us}) AND {time_col} <= timestamp_micros({end_us})"
        days = [
            f"date_from_unix_date({bound // (DAY * MICROS)})"
            for bound in (start_us, end_us)
        ]
        return (
            f"{time_filter} AND {date_col} >= {days[0]} AND {date_col} <= {days[1]}"
            if date_col
            else time_filter
        )

    ends = [*(start.before for start in starts[1:]), starts[0].end]
    predicate = " OR ".join(
        build_range_filter(start.first, end) for start, end in zip(starts, ends)
    )
    return prefilter_by_keys(
        stored_df.filter(predicate), incoming_df, keys, starts[0].rows
    )


class DeduplicatedTable(AppendTable):
    """An append-only table that skips rows whose ``key`` already exists.

    Rows with the same key must be exact duplicates, and ``time_col`` must never be null. Keys are
    also stored in an index table that is compacted automatically and sorted by time. Index entries
    never expire, and an append scans only the time ranges that could contain a duplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: tuple[str, ...],
        time_col: str,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, utc_date date", partition_by="utc_date"
        )
        self._key = key
        self._time = time_col
        fields = (field for field in self.schema if field.name in (*key, time_col))
        self._seen = KeyedTable(
            spark,
            f"{self.path}/_keys",
            ", ".join(
                f"{field.name} {field.dataType.simpleString()}" for field in fields
            ),
            lambda keys: keys,
            order_by=time_col,
        )

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the table.

        Unless the table is new, ``df`` is evaluated several times. Cache it if it is expensive.
        """
        if load is not None and self.has(load):
            return
        dated_df = df.withColumn("utc_date", to_utc_date(self._time)).select(
            *self.schema.names
        )
        new_df = dated_df.distinct()
        if self.exists():
            candidates = prune_stored_rows(
                self._stored_keys(), dated_df, self._key, self._time
            )
            stored_keys = candidates.select(
                *(col(name).alias(f"_stored_{name}") for name in self._key)
            )
            is_duplicate = [
                col(name).eqNullSafe(col(f"_stored_{name}")) for name in self._key
            ]
            new_df = new_df.join(stored_keys, is_duplicate, "left_anti")
        with session_settings(new_df.sparkSession, _CODEGEN_SETTINGS):
            super().append(new_df, load)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return super().read().drop("utc_date")

    def _stored_keys(self) -> DataFrame:
        """Read the key index, first indexing the previous commit so a crash cannot lose keys."""
        load = Load(_INDEX_WRITER, self.last_sequence())
        self._seen.upsert(
            self.last_appended() if self._seen.exists() else self.read(), load
        )
        return self._seen.read()


def message_table(spark: SparkSession, path: str, schema: str) -> DeduplicatedTable:
    """Return a table for one topic's messages, deduplicated by partition and offset."""
    return DeduplicatedTable(
        spark, path, schema, ("log_partition", "log_offset"), "arrived_at"
    )


def quarantine_table(spark: SparkSession, path: str) -> DeduplicatedTable:
    """Return a table for one topic's rejected messages, with log position, raw value and status."""
    return message_table(spark, path, f"{TOPIC_MESSAGES.schema}, status string")
