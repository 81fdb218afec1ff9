"""Track which rows of an append-only log a batch job has ingested, and in which load.

A high-water mark on arrival time misses late partitions, and one on offsets misses late files.
The ledger instead stores one bit per partition and offset, so each row is loaded exactly once
regardless of arrival order.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    shiftright,
    timestamp_micros,
    unix_date,
)

from featuretide.functions.columns import null_to_zero
from featuretide.functions.times import DAY, MICROS, end_of_day_micros, to_utc_date
from featuretide.operators.joins import broadcast_if_small
from featuretide.sources.tables import AppendTable, Load

_SCHEMA = "run bigint, day date, log_partition bigint, block bigint, bits bigint"
_BLOCK_KEY = ["log_partition", "block"]
_WRITER = "ledger"
# Larger than any date ordinal, so that a load number can encode both the run and the day.
_DAYS = 10_000_000


class DayLoad(NamedTuple):
    """The new rows one run found for one UTC arrival date, spanning ``blocks`` offset blocks."""

    run: int
    day: date
    blocks: int

    @property
    def number(self) -> int:
        """The monotonically increasing load number."""
        return self.run * _DAYS + self.day.toordinal()


class OffsetLedger:
    """Assigns the rows of one log to loads. Each ledger row is a bitmap of 64 offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(spark, path, _SCHEMA)

    def admit(self, log_df: DataFrame, end_date: date | None = None) -> list[DayLoad]:
        """Assign new rows that arrived on or before ``end_date`` to loads, and return all loads.

        The log does not need to retain the rows of earlier loads.
        """
        if end_date is not None:
            log_df = log_df.filter(_arrived_by(end_date))
        new_blocks = (
            log_df.withColumns(_bitmap_position(log_df))
            .groupBy(to_utc_date("arrived_at").alias("day"), *_BLOCK_KEY)
            .agg(bit_or("bit").alias("bits"))
        )
        last_run = self._table.last_load(_WRITER)
        if last_run is not None:
            new_bits = col("bits").bitwiseAND(bitwise_not(null_to_zero("taken")))
            new_blocks = new_blocks.join(
                _merge_bitmaps(self._table.read()), _BLOCK_KEY, "left"
            )
            new_blocks = new_blocks.withColumn("bits", new_bits).filter(
                col("bits") != 0
            )
        run = 0 if last_run is None else last_run + 1
        self._table.append(
            new_blocks.withColumn("run", lit(run).cast("long")), Load(_WRITER, run)
        )
        loads = self._table.read().groupBy("run", "day").count()
        return sorted(DayLoad(*load) for load in loads.collect())

    def rows_of(self, log_df: DataFrame, loads: list[DayLoad]) -> DataFrame:
        """Return the log rows assigned to ``loads``, which must be consecutive."""
        if not loads:
            return log_df.limit(0)
        number = col("run") * _DAYS + unix_date("day") + date(1970, 1, 1).toordinal()
        in_runs = col("run").between(loads[0].run, loads[-1].run)
        entries = self._table.read().filter(
            in_runs & number.between(loads[0].number, loads[-1].number)
        )
        bitmaps = broadcast_if_small(
            _merge_bitmaps(entries), sum(load.blocks for load in loads)
        )

        days = [load.day for load in loads]
        return (
            log_df.filter(
                ~_arrived_by(min(days), days_earlier=1) & _arrived_by(max(days))
            )
            .withColumns(_bitmap_position(log_df))
            .join(bitmaps, _BLOCK_KEY)
            .filter(col("bit").bitwiseAND(col("taken")) != 0)
            .select(*log_df.columns)
        )


def split_loads(
    loads: list[DayLoad], last_load: int | None
) -> tuple[list[DayLoad], list[DayLoad]]:
    """Split loads into those numbered up to and including ``last_load`` and those after it."""
    count = 0 if last_load is None else sum(load.number <= last_load for load in loads)
    return loads[:count], loads[count:]


def _bitmap_position(df: DataFrame) -> dict[str, Column]:
    partition = (
        col("log_partition") if "log_partition" in df.columns else lit(0).cast("long")
    )
    return {
        "log_partition": partition,
        "block": shiftright("log_offset", 6),
        "bit": expr("shiftleft(1L, int(log_offset & 63))"),
    }


def _merge_bitmaps(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_BLOCK_KEY).agg(bit_or("bits").alias("taken"))


def _arrived_by(day: date, days_earlier: int = 0) -> Column:
    """Build a pushdown-friendly predicate for rows that arrived by the end of a day."""
    end_us = end_of_day_micros(day) - days_earlier * DAY * MICROS
    return col("arrived_at") <= timestamp_micros(lit(end_us))
