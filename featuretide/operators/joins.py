"""Joins and downstream aggregations that stay parallel when keys are skewed."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from featuretide.operators.rows import union_by_name

# With around six numeric columns, this many rows take about 200 MB on each executor.
MAX_BROADCAST_ROWS = 2_000_000

# Target number of rows that one task of a balanced join sorts and passes to any downstream aggregation.
ROWS_PER_TASK = 400_000
# Keep a hot key's salt buckets well below the task size, since several may hash to the same task.
_SHARES_PER_TASK = 16
# A task may grow to this multiple of its target size if that avoids a buffered shuffle write.
_MAX_STRETCH = 4


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric table if its row count, ``rows``, is small enough.

    Spark estimates an aggregate of a large log to be large. It only learns the actual size at
    runtime, after it has started to shuffle the other side of the join.
    """
    return broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Drop most keys of ``table`` that are absent from ``rows``, if ``row_count`` allows a broadcast.

    A broadcast semi join on the key hashes filters the table in its scan stage, so a later join's
    shuffle scales with the size of ``rows``. Above the broadcast limit, the table is not filtered.
    """
    if row_count > MAX_BROADCAST_ROWS:
        return table
    key_hashes = broadcast(rows.select(xxhash64(*keys).alias("_wanted")).distinct())
    return table.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    a hot key across tasks, but only if both sides come directly from a shuffle, which a table just
    grouped by the same keys does not. Adding a hash of the keys to the join condition forces a new
    shuffle on both sides. The hash is seeded with the table's column names so that consecutive
    lookups do not reuse a shuffle either. With ``num_partitions``, both sides are repartitioned into
    at least that many partitions, which AQE neither coalesces nor splits.
    """
    right_keys = {key: f"_table_{key}" for key in keys}
    seed = xxhash64(lit(",".join(table.columns)))
    left_hash = xxhash64(seed, *keys)
    right_hash = xxhash64(seed, *right_keys.values())
    join_condition = left_hash == right_hash
    for key, right_key in right_keys.items():
        join_condition &= col(key) == col(right_key)
    if condition is not None:
        join_condition &= condition
    table = table.withColumnsRenamed(right_keys)
    if num_partitions is not None:
        rows = rows.repartition(num_partitions, left_hash, *keys)
        table = table.repartition(num_partitions, right_hash, *right_keys.values())
    return rows.join(table, join_condition, how).drop(*right_keys.values())


def balanced_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    condition: Column,
    census: DataFrame,
) -> DataFrame:
    """Run a left :func:`lookup_join`, salting hot keys to bound the rows per task at any scale.

    AQE sizes partitions by compressed bytes, so it leaves millions of narrow rows in one task.
    Instead, keys are first counted in ``census``, which is ``rows`` or a cheaper DataFrame with the
    same keys. A hot key's rows are spread over salt buckets, and its rows in ``table`` are
    replicated to each bucket. The counts affect only partitioning, never the join result.
    """
    key_hash = xxhash64(*keys)
    total_rows, hot_keys = _find_hot_keys(census, key_hash)
    if total_rows <= ROWS_PER_TASK:
        return lookup_join(rows, table, keys, "left", condition)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined.select(*df.columns, salt.alias("_share"))

    num_buckets = coalesce("_shares", lit(1))
    return lookup_join(
        with_salt(rows, pmod(xxhash64(*rows.columns), num_buckets)),
        with_salt(table, explode(sequence(lit(0).cast("long"), num_buckets - 1))),
        [*keys, "_share"],
        "left",
        condition,
        _choose_num_partitions(rows.sparkSession, total_rows),
    ).drop("_share")


def balanced_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    census: DataFrame,
) -> DataFrame:
    """Aggregate ``rows`` by high-cardinality ``keys`` that yield nearly one group per row.

    A plain aggregation is limited to the session's number of shuffle partitions, so the groups per
    task grow with the input. Here the partition count is derived from ``census``, a cheap DataFrame
    with the first key of ``rows``. Repartitioning gives up map-side partial aggregation, so any
    value of the first key with more rows than fit in a task uses the plain aggregation. The counts
    affect only partitioning, never the result.
    """
    key_hash = xxhash64(keys[0])
    non_hot_count, hot_counts = _split_counts_by_limit(census, key_hash, ROWS_PER_TASK)
    if non_hot_count <= ROWS_PER_TASK:
        return rows.groupBy(*keys).agg(*aggregates)

    is_hot = key_hash.isin(list(hot_counts))
    repartitioned = rows.filter(~is_hot).repartition(
        _choose_num_partitions(rows.sparkSession, non_hot_count), *keys
    )
    return union_by_name(
        *(
            df.groupBy(*keys).agg(*aggregates)
            for df in (repartitioned, rows.filter(is_hot))
        )
    )


def _choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count for ``rows``: one per ``ROWS_PER_TASK``, and at least one per core.

    Spark streams shuffle output to disk only up to the bypass merge threshold. Above it, each scan
    task buffers its whole file split, which takes more memory than somewhat larger partitions do.
    """
    sc = spark.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    if bypass_threshold < num_partitions <= bypass_threshold * _MAX_STRETCH:
        num_partitions = bypass_threshold
    return max(num_partitions, sc.defaultParallelism)


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> tuple[int, DataFrame]:
    """Return the total row count and a DataFrame of the keys that need several salt buckets.

    ``_hot`` is the key hash and ``_shares`` its bucket count. There are only a few such keys per task.
    """
    bucket_size = math.ceil(ROWS_PER_TASK / _SHARES_PER_TASK)
    non_hot_count, hot_counts = _split_counts_by_limit(rows, key_hash, bucket_size)
    buckets_per_key = {
        key: math.ceil(count / bucket_size) for key, count in hot_counts.items()
    }
    columns = [
        pa.array(values, pa.int64())
        for values in (buckets_per_key.keys(), buckets_per_key.values())
    ]
    table = pa.table(columns, ["_hot", "_shares"])
    return non_hot_count + sum(hot_counts.values()), rows.sparkSession.createDataFrame(
        table
    )


def _split_counts_by_limit(
    rows: DataFrame, key_hash: Column, limit: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count of hashes with at most ``limit`` rows, and per-hash counts for the rest."""
    key_counts = rows.groupBy(key_hash.alias("key")).count()
    # Keys within the limit are summed into a single row with a null key.
    counts = dict(
        key_counts.groupBy(when(col("count") > limit, col("key")))
        .sum("count")
        .collect()
    )
    return counts.pop(None, 0), counts
