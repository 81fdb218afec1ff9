"""Detect gaps in which no records arrived."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, unix_seconds

from featuretide.functions.times import floor_to, seconds_between


def find_arrival_gaps(
    df: DataFrame, key: str, threshold_s: Column, end_time: Column | None = None
) -> DataFrame:
    """Return the start, end and duration of each key's arrival gaps longer than ``threshold_s``.

    The gap after a key's last arrival is included only if ``end_time`` is given.

    No such gap fits inside a time bucket of ``threshold_s``, so each bucket is reduced to its first
    and last arrival. Only those rows are sorted, and their count scales with the time range.
    """
    next_arrival = lead("first").over(Window.partitionBy(key).orderBy("stretch"))
    return (
        df.groupBy(
            key, floor_to(unix_seconds("arrived_at"), threshold_s).alias("stretch")
        )
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("gap_start"))
        .select(key, "gap_start", next_arrival.alias("gap_end"))
        .withColumn("gap_end", coalesce("gap_end", lit(end_time)))
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_s") > threshold_s)
    )
