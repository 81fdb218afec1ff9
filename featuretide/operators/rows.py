"""Generic DataFrame helpers used by the domain operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, struct


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once per row.

    After ``withColumn``, Catalyst inlines the expression into every filter that it pushes below
    the projection. It does not push a filter below the generator that produces the filter's input.
    """
    return rows.withColumn(name, explode(array(expr)))


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *also: Column
) -> DataFrame:
    """Return the latest record per key by ``order``, plus any extra aggregates in ``also``.

    This uses an aggregation rather than a ranking window, so every task reduces a hot key to one
    row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), sort_key).alias("_latest"), *also
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def get_newer_records(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, unless ``existing`` has the same or a newer version."""
    existing_versions = existing.select(*keys, struct(*order).alias("_held"))
    latest = latest_by_key(rows, keys, order).join(
        existing_versions, list(keys), "left"
    )
    is_newer = col("_held").isNull() | (struct(*order) > col("_held"))
    return latest.filter(is_newer).drop("_held")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery usable in any other DataFrame."""
    return rows.agg(aggregate).scalar()


def last_arrival(log: DataFrame) -> Column:
    """Return the log's latest arrival timestamp, which serves as its current time."""
    return global_aggregate(log, F.max("arrived_at"))
