"""Tests that operators that split hot keys match naive Python reference implementations."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from featuretide.operators import joins
from featuretide.operators.as_of import as_of_join
from featuretide.operators.joins import lookup_join
from featuretide.operators.running import BlockedOrder, preceding_max, running_sum
from featuretide.operators.watermarks import with_last_dropped_window_end
from tests.support.results import multiset, rows_of


def table(spark, names, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=names.split())
    )


@pytest.mark.parametrize("max_ranges", [8, 100, 1000])
def test_as_of_join_returns_max_value_at_or_before_row_time(spark, max_ranges):
    rng = random.Random(1)

    def sample_key_and_time():
        time = rng.choice(
            [rng.randint(-60, 60), rng.randint(-60, 60), rng.randint(-900, 900)]
        )
        return rng.choice(["hot", "hot", "hot", "cold", None]), time

    versions = [(*sample_key_and_time(), rng.randint(0, 40)) for _ in range(300)]
    versions = [
        (key, valid_from, valid_from + noise) for key, valid_from, noise in versions
    ]
    rows = [*(sample_key_and_time() for _ in range(300)), ("other", 0), ("hot", -1000)]

    joined_df = as_of_join(
        table(spark, "key time", [*rows, ("hot", None)]),
        table(spark, "key since value", [*versions, ("hot", None, 10**6)]),
        ["key"],
        at=col("time"),
        since=col("since"),
        value=col("value"),
        name="found",
        max_ranges=max_ranges,
    )

    def get_max_as_of(key, time):
        values = (
            value
            for k, valid_from, value in versions
            if key and k == key and valid_from <= time
        )
        return max(values, default=None)

    expected = [(key, time, get_max_as_of(key, time)) for key, time in rows]
    assert rows_of(joined_df) == multiset(*expected, ("hot", None, None))


def test_lookup_join_matches_only_exact_non_null_keys(spark):
    left_df = table(spark, "key", [("a",), ("a",), ("A",), ("",), (None,)])
    lookup_df = table(spark, "key value", [("a", 1), ("", 2), (None, 3)])
    assert rows_of(lookup_join(left_df, lookup_df, ["key"], "left")) == multiset(
        ("a", 1), ("a", 1), ("A", None), ("", 2), (None, None)
    )


@pytest.mark.parametrize("widths", [(), (7,), (4, 64)])
def test_running_aggregates_are_independent_of_block_widths(spark, widths):
    rng = random.Random(2)
    positions = sorted(rng.sample(range(-500, 500), 300))
    rows = [
        (rng.choice("aab"), position, rng.choice([None, position + rng.randint(0, 99)]))
        for position in positions
    ]
    order = BlockedOrder.of_integers(["group"], "position", *widths)
    df = table(spark, "group position value", rng.sample(rows, len(rows)))

    values_by_group = defaultdict(list)
    expected_maxima = []
    expected_sums = []
    for group, position, value in rows:
        expected_maxima.append((position, max(values_by_group[group], default=None)))
        values_by_group[group] += [] if value is None else [value]
        expected_sums.append((position, sum(values_by_group[group])))

    preceding_max_df = preceding_max(df, order, result=col("value"))
    assert rows_of(preceding_max_df, "position", "result") == multiset(*expected_maxima)
    running_sum_df = running_sum(df.fillna(0), order, result=col("value"))
    assert rows_of(running_sum_df, "position", "result") == multiset(*expected_sums)


@pytest.mark.parametrize(
    ("delay_s", "max_rows"), [(0, 10**6), (30, 10**6), (30, 0), (700, 10**6)]
)
def test_dropped_windows_match_sequential_consumer(
    spark, monkeypatch, delay_s, max_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    rng = random.Random(3)
    lateness = [0, 0, 0, 1, 29, 30, 31, 300, 900, 5000]
    rows = [
        (rng.choice([0, 0, 1]), n, n * 30 - rng.choice(lateness))
        for n in range(-300, 300)
    ]

    max_event_time = defaultdict(lambda: -(10**9))
    expected = []
    for partition, offset, time in rows:
        window_ends = [
            time // 3600 * 3600 + 3600,
            *(time // 300 * 300 + k for k in (300, 600, 900)),
        ]
        closed_ends = [
            end for end in window_ends if end <= max_event_time[partition] - delay_s
        ]
        expected.append((offset, max(closed_ends, default=None)))
        max_event_time[partition] = max(max_event_time[partition], time)

    result_df = with_last_dropped_window_end(
        table(spark, "log_partition log_offset event_s", rows), delay_s
    )
    assert rows_of(result_df, "log_offset", "missed_end") == multiset(*expected)
    assert sum(end is not None for _, end in expected) > 50
