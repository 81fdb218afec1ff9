"""As-of (point-in-time) join: match each row to the value in effect for its key at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, when, xxhash64

from featuretide.operators.joins import broadcast_if_small, balanced_lookup_join
from featuretide.operators.rows import union_by_name
from featuretide.operators.running import BlockedOrder, running_max
from featuretide.session import checkpointed

# Maximum number of validity ranges compared per row. A key with more versions is a hot key.
MAX_RANGES = 64

# Block sizes for ordering a hot key's distinct timestamps, suitable for seconds and microseconds.
_TIME_BLOCKS = (2**14, 2**34)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    since: Column,
    value: Column,
    name: str,
    max_ranges: int = MAX_RANGES,
    questions: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name``: the maximum ``value`` among the key's versions with ``since <= at``.

    Timestamps are integers. ``value`` is usually a struct whose leading fields rank the versions.
    Every input row appears exactly once, with null if no version applies.

    Each key's versions become disjoint validity ranges, so ``df`` is joined once and never sorted
    by key and time. For a hot key, this range join would compare too many rows with too many
    ranges. Its value is instead precomputed for each lookup timestamp, and its rows are equi-joined
    on that timestamp. If given, ``questions`` is a cheaper DataFrame with all the keys and times of
    ``df``, used to find the lookup timestamps and the skewed keys with too many rows for one task.
    """
    left = df.withColumn("_at", at)
    questions = left if questions is None else questions.withColumn("_at", at)
    history = versions.select(*keys, since.alias("_from"), value.alias(name))
    history = history.dropna(subset=[*keys, "_from"])

    key_hash = xxhash64(*keys)
    version_counts = history.groupBy(key_hash.alias("_crowded")).count()
    hot_keys = version_counts.filter(col("count") > max_ranges).drop("count")
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        ranges = _build_validity_ranges(history, keys, name)
        return _join_ranges(left, ranges, keys, questions).select(*df.columns, name)

    hot_keys = broadcast_if_small(checkpointed(hot_keys), n_hot_keys)
    left, questions, history = (
        frame.join(hot_keys, key_hash == col("_crowded"), "left")
        for frame in (left, questions, history)
    )
    is_hot = col("_crowded").isNotNull()
    time_key = when(is_hot, col("_at")).otherwise(0)
    ranges = _build_validity_ranges(history.filter(~is_hot), keys, name)
    hot_key_values = _resolve_point_in_time_values(
        history.filter(is_hot), questions.filter(is_hot), keys, name
    )
    return _join_ranges(
        left.withColumn("_instant", time_key),
        union_by_name(ranges.withColumn("_instant", lit(0)), hot_key_values),
        [*keys, "_instant"],
        questions.withColumn("_instant", time_key),
    ).select(*df.columns, name)


def _build_validity_ranges(
    history: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Convert a version history into ``[_from, _until)`` ranges with the value in effect."""
    window = Window.partitionBy(*keys).orderBy("_from")
    # When versions share a timestamp, all but one get an empty range.
    until = lead("_from").over(window).alias("_until")
    return history.select(*keys, "_from", until, F.max(name).over(window).alias(name))


def _resolve_point_in_time_values(
    history: DataFrame, lookups: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return the value in effect at each version or lookup timestamp (``_instant``)."""
    lookup_times = lookups.select(*keys, col("_at").alias("_from")).dropna()
    timeline = (
        union_by_name(history, lookup_times)
        .groupBy(*keys, "_from")
        .agg(F.max(name).alias(name))
    )
    order = BlockedOrder.of_integers(keys, "_from", *_TIME_BLOCKS)
    resolved = running_max(checkpointed(timeline), order, **{name: col(name)})
    return resolved.withColumn("_instant", col("_from"))


def _join_ranges(
    left: DataFrame, ranges: DataFrame, keys: Sequence[str], questions: DataFrame
) -> DataFrame:
    at, until = col("_at"), col("_until")
    in_range = (at >= col("_from")) & (until.isNull() | (at < until))
    return balanced_lookup_join(left, ranges, keys, in_range, questions)
