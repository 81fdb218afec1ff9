"""Sort-based exact deduplication, using only built-in Spark functions.

Normalised texts are range-partitioned using bounds sampled from the corpus. Each partition is
sorted externally so that duplicates are adjacent, and each text is compared in full with the
previous one. Hash collisions therefore never cause false matches.

A range key consists of a text's prefix, its digest and a hash of the id. To limit skew, the digest
spreads texts with a common prefix, and the id hash spreads large duplicate groups over partitions.
Only runs whose text matches a range bound can span partitions; those runs are merged afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    lag,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from featuretide.llm.corpus import (
    WHITE_SPACE,
    materialised,
    deterministic_uniform,
    text_or_empty,
)
from featuretide.operators.joins import broadcast_if_small

_HEAD_BYTES = 16
_CONTENT_KEY_BYTES = _HEAD_BYTES + 32
_KEY_BYTES = _CONTENT_KEY_BYTES + 8
_SAMPLES_PER_RANGE = 64


def find_exact_duplicates(docs: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Exactly one row per group is kept: the one with the most
    code points in its original text, with ties broken by smallest id (nulls last). Identical rows
    are all counted, and at most one of them is kept. Null, empty and blank texts compare equal.

    ``ranges`` defaults to the session's number of shuffle partitions and does not affect results.
    """
    return _assign_duplicate_groups(docs, ranges).drop("text_key")


def drop_exact_duplicates(docs: DataFrame, *, ranges: int | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all input columns."""
    join_keys = ["doc_id", "text_key"]
    duplicate_keys = materialised(
        _assign_duplicate_groups(docs, ranges)
        .filter(col("group_size") > 1)
        .groupBy(*join_keys)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    has_repeated_rows = not duplicate_keys.filter("one_stays").isEmpty()
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_keys.count()).alias(
        "losers"
    )
    keyed_docs = docs.select("doc_id", _text_key(), struct("*").alias("row")).alias(
        "rows"
    )
    join_condition = [
        col(f"rows.{name}").eqNullSafe(col(f"losers.{name}")) for name in join_keys
    ]
    deduplicated = keyed_docs.join(duplicate_keys, join_condition, "left_anti")
    if has_repeated_rows:
        repeated_keys = duplicate_keys.filter("one_stays")
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_keys, join_condition, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(docs: DataFrame, ranges: int | None) -> DataFrame:
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", text_or_empty())
    keyed_docs = _with_sort_keys(texts).withColumn(
        "place", _find_range(col("key"), _sample_range_bounds(texts, ranges))
    )
    runs = materialised(
        _runs(keyed_docs.select("*", "place.*").drop("key", "place"), ranges)
    )

    # Each partition has at most two boundary runs, which keeps this window and broadcast small.
    content_window = Window.partitionBy("content")
    boundary_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.min(struct("rank", "range")).over(content_window).alias("best"),
        F.sum("run_size").over(content_window).alias("total"),
    )
    is_interior_run = col("total").isNull()
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        when(is_interior_run, col("leader"))
        .otherwise(col("best.rank.doc_id"))
        .alias("keep_id"),
        coalesce("total", "run_size").alias("group_size"),
        (col("leads") & (is_interior_run | (col("best.range") == col("range")))).alias(
            "kept"
        ),
        "text_sha256",
        "text_key",
    )


def _text_key() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("text_key")


def _with_sort_keys(texts: DataFrame) -> DataFrame:
    """Compute the normalised bytes, the rank among duplicates (lowest is kept) and the range key."""
    rank = struct(
        (-length("text")).alias("brevity"),
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
    )
    content = regexp_replace("text", f"{WHITE_SPACE}+", "").cast("binary")
    key = concat(
        rpad("content", _HEAD_BYTES, lit(b"\0")),
        unhex("text_sha256"),
        unhex(lpad(F.hex(xxhash64("doc_id")), 16, "0")),
    )
    return (
        texts.select(
            "doc_id", _text_key(), rank.alias("rank"), content.alias("content")
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", key)
    )


def _sample_range_bounds(texts: DataFrame, ranges: int) -> bytes:
    """Return up to ``ranges - 1`` evenly spaced keys from a sorted sample, concatenated."""
    sample_fraction = ranges * _SAMPLES_PER_RANGE / max(texts.count(), 1)
    sample = _with_sort_keys(
        texts.filter(
            deterministic_uniform("doc_id", octet_length("text")) < sample_fraction
        )
    )
    step = floor(size("keys") / ranges) + 1
    keys = sample.agg(sort_array(collect_set("key")).alias("keys"))
    return b"".join(
        keys.select(F.filter("keys", lambda _, i: (i + 1) % step == 0)).first()[0]
    )


def _find_range(key: Column, bounds: bytes) -> Column:
    """Binary search for a key's ``range`` and flag whether an adjacent bound has the same text."""
    num_bounds = len(bounds) // _KEY_BYTES

    def get_bound(index: Column) -> Column:
        bound = substring(lit(bounds), index * _KEY_BYTES + 1, _KEY_BYTES)
        return when(index.between(0, num_bounds - 1), bound)

    def advance_search(index: Column, step: Column) -> Column:
        return when(get_bound(index + step - 1) < key, index + step).otherwise(index)

    def build_result(index: Column) -> Column:
        content_key, lower, upper = (
            substring(full_key, 1, _CONTENT_KEY_BYTES)
            for full_key in (key, get_bound(index - 1), get_bound(index))
        )
        is_on_boundary = content_key.eqNullSafe(lower) | content_key.eqNullSafe(upper)
        return struct(index.alias("range"), is_on_boundary.alias("at_splitter"))

    steps = lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])
    return aggregate(steps, lit(0), advance_search, build_result)


def _runs(df: DataFrame, ranges: int) -> DataFrame:
    """Sort each range partition and number its runs of identical texts.

    Only the first row of each boundary run retains its ``content``.
    """
    sort_window = Window.partitionBy("range").orderBy("content", "rank")
    with_run_starts = df.repartitionById(ranges, "range").withColumns(
        {
            "leads": ~lag("content").over(sort_window).eqNullSafe(col("content")),
            "position": row_number().over(sort_window),
        }
    )
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    starts_boundary_run = col("leads") & col("at_splitter")
    run_aggregates = {
        "leader": F.min("rank").over(run_window)["doc_id"],
        "run_size": count("*").over(run_window),
    }
    return (
        with_run_starts.withColumn("content", when(starts_boundary_run, col("content")))
        .withColumn("run", count_if("leads").over(cumulative_window))
        .withColumns(run_aggregates)
        .drop("at_splitter", "position")
    )
