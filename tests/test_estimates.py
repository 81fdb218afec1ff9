"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, when, xxhash64

from featuretide.functions.times import time_text
from featuretide.operators import shared_sql as sql
from featuretide.plans.estimates import (
    approx_active_entities,
    approx_feature_quantiles,
    approx_hot_entities,
    approx_lateness_quantiles,
)
from featuretide.plans.skew import sampled_skew_estimate
from tests.support.results import rows_of, run_sql
from tests.support.rows import to_epoch_millis


@pytest.fixture(scope="module")
def crowded_logs(spark, tmp_path_factory):
    """Write two hours of synthetic logs with cardinality high enough to make every sketch lossy."""
    folder = tmp_path_factory.mktemp("crowded")
    row_id = col("id")
    event_s = to_epoch_millis("10:00:00") // 1000 + row_id % 7200
    id_hash = pmod(xxhash64(row_id), lit(10**8))
    user = when(row_id % 100 == 0, "just hot").when(row_id % 250 == 1, "not hot")
    df = spark.range(0, 300_000, 1, 4).withColumns(
        {
            "log_partition": row_id % 3,
            "log_offset": row_id,
            "arrived_at": timestamp_micros(event_s * 10**6 + id_hash),
            "user_id": user.otherwise(row_id.cast("string")),
            "content_id": when(row_id % 3 == 0, "").when(
                row_id % 3 == 1, id_hash.cast("string")
            ),
            "event_timestamp": time_text(event_s),
            "entity_id": lit("u"),
            "feature_name": lit("avg_dwell_time"),
            "feature_value": id_hash.cast("string"),
            "computed_at": time_text(event_s),
        }
    )
    for name in ("user_events", "feature_updates"):
        df.write.parquet(str(folder / f"{name}.parquet"))
    return folder


@pytest.fixture(params=["awkward_logs", "sample_logs", "crowded_logs"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_values(statement, folder, key_length):
    rows = (tuple(row.values()) for row in run_sql(statement, folder).to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_quantiles(estimates, quantiles, values, error):
    assert estimates == sorted(estimates)
    values = np.array(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_lateness_quantiles(spark, folder):
    delays_by_day = query_exact_values(
        f"""WITH {sql.TIMED}
        SELECT CAST({sql.utc("arrived_at")} AS DATE),
            list((epoch_us(arrived_at) - t * 1000000) / 1e6)
        FROM timed GROUP BY 1""",
        folder,
        key_length=1,
    )
    result = list(rows_of(approx_lateness_quantiles(spark, folder)).elements())
    assert sorted(row[:1] for row in result) == sorted(delays_by_day)
    for day, event_count, *estimates in result:
        (delays,) = delays_by_day[day,]
        assert event_count == len(delays)
        assert_quantiles(estimates, [0.5, 0.95, 0.99, 0.999], delays, error=0.0005)


def test_feature_quantiles(spark, folder):
    groups = query_exact_values(
        f"""WITH {sql.UPDATES}
        SELECT feature_name, CAST({sql.utc("arrived_at")} AS DATE), list(number)
        FROM updates WHERE number IS NOT NULL GROUP BY 1, 2""",
        folder,
        key_length=2,
    )
    result = list(rows_of(approx_feature_quantiles(spark, folder)).elements())
    assert sorted(row[:2] for row in result) == sorted(groups)
    for name, day, update_count, min_value, *estimates, max_value in result:
        (values,) = groups[name, day]
        assert (update_count, min_value, max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert min_value <= estimates[0] and estimates[-1] <= max_value
        assert_quantiles(estimates, [0.05, 0.5, 0.95], values, error=0.01)


def test_active_entities(spark, folder):
    periods = query_exact_values(
        f"""WITH {sql.TIMED},
        periods AS (
            SELECT *, 'hour' AS grain, hour_s AS start FROM timed
            UNION ALL SELECT *, 'day', {sql.floor_to_multiple("t", 86400)} FROM timed)
        SELECT grain, start, count(*), count(DISTINCT user_id), count(DISTINCT content_id)
        FROM periods GROUP BY 1, 2""",
        folder,
        key_length=2,
    )
    result = list(rows_of(approx_active_entities(spark, folder)).elements())
    assert sorted((grain, start.timestamp()) for grain, start, *_ in result) == sorted(
        periods
    )
    for grain, start, event_count, *estimates in result:
        expected_event_count, *distinct_counts = periods[grain, start.timestamp()]
        assert event_count == expected_event_count
        for estimate, count in zip(estimates, distinct_counts, strict=True):
            assert abs(estimate - count) <= 0.05 * count


def test_hot_entities(spark, folder):
    events = run_sql(
        "SELECT user_id AS user, content_id AS content FROM user_events", folder
    )
    result = list(rows_of(approx_hot_entities(spark, folder)).elements())
    for entity_type in events.column_names:
        counts = Counter(events[entity_type].drop_null().to_pylist())
        total = counts.total()
        reported = [row[1:] for row in result if row[0] == entity_type]
        hot_entities = {
            entity for entity, count in counts.items() if count * 100 >= total
        }
        assert hot_entities and hot_entities <= {entity for entity, _, _ in reported}
        for entity, estimate, total_events in reported:
            assert total_events == total
            assert counts[entity] >= 0.005 * total
            assert abs(estimate - counts[entity]) <= 0.005 * total


@pytest.mark.parametrize("folder", ["awkward_logs", "sample_logs"], indirect=True)
def test_sampled_skew(spark, folder):
    counts_by_feature = query_exact_values(
        f"""WITH {sql.BATCH}, {sql.UPDATES}, {sql.PUBLISHED}, {sql.judged("published", "batch")}
        SELECT feature_name, {sql.STATUS_COUNTS} FROM judged GROUP BY 1""",
        folder,
        key_length=1,
    )
    result = rows_of(sampled_skew_estimate(spark, folder))
    assert result == rows_of(sampled_skew_estimate(spark, folder))
    assert sorted(row[:1] for row in result.elements()) == sorted(counts_by_feature)
    for name, published_keys, sample_size, mismatch_rate in result:
        matches, mismatches, pending = counts_by_feature[name,]
        population_size = matches + mismatches
        assert published_keys == population_size + pending
        assert (
            abs(sample_size - population_size / 10)
            <= 1.5 * math.sqrt(population_size) + 3
        )
        if sample_size:
            assert abs(mismatch_rate - mismatches / population_size) <= 2.5 / math.sqrt(
                sample_size
            )
        else:
            assert mismatch_rate is None
