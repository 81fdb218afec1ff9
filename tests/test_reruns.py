"""Tests that reruns pick up new and out-of-order data without writing duplicates."""

from pathlib import Path

import pytest

from featuretide.catalog import QUERIES
from featuretide.jobs.incremental import (
    AffinityRefreshJob,
    incremental_feature_merge,
    recategorized_affinity_refresh,
)
from featuretide.jobs.incremental_sql import INCREMENTAL_FEATURE_MERGE
from featuretide.plans.backfill_sql import CATEGORY_AFFINITY_CURRENT
from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS
from featuretide.sources.tables import KeyedTable
from featuretide.streaming.user_windows import stream_user_features_with_drops
from tests.support.awkward import generate_edge_case_rows
from tests.support.results import assert_matches_sql, multiset, rows_of
from tests.support.rows import to_utc, deliver, event


def write_logs_out_of_order(log_dir, *logs):
    """Write two batches, yielding after each. Partition 1 and every seventh offset arrive late."""

    def is_delayed(row):
        return row.get("log_partition") == 1 or row["log_offset"] % 7 == 0

    rows = generate_edge_case_rows(seed=4)
    for late in (False, True):
        for log in logs:
            deliver(log_dir, log, [row for row in rows[log] if is_delayed(row) == late])
        yield


def test_incremental_merge_includes_late_arriving_rows(spark, logs, output):
    for _ in write_logs_out_of_order(logs, USER_EVENTS):
        hourly_df = incremental_feature_merge(spark, logs, output)
        assert_matches_sql(hourly_df, INCREMENTAL_FEATURE_MERGE, logs)


def test_incremental_merge_recovers_from_crash_with_new_input(
    spark, logs, output, monkeypatch
):
    upsert = KeyedTable.upsert
    batches = write_logs_out_of_order(logs, USER_EVENTS)

    def upsert_and_crash(*args):
        upsert(*args)
        raise OSError("made-up crash")

    next(batches)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        incremental_feature_merge(spark, logs, output)
    next(batches)
    hourly_df = incremental_feature_merge(spark, logs, output)
    assert_matches_sql(hourly_df, INCREMENTAL_FEATURE_MERGE, logs)


def test_affinity_refresh_includes_late_events_and_metadata(spark, logs, output):
    for _ in write_logs_out_of_order(logs, USER_EVENTS, CONTENT_METADATA):
        recategorized_affinity_refresh(spark, logs, output)
        stored_df = AffinityRefreshJob(spark, output).affinities.read()
        assert_matches_sql(stored_df, CATEGORY_AFFINITY_CURRENT, logs)


def test_replay_resumes_with_newly_appended_events(spark, logs, output):
    def append_and_replay(*times):
        deliver(logs, USER_EVENTS, [event(time, arrived=time) for time in times])
        hourly_df = stream_user_features_with_drops(spark, logs, output)
        return rows_of(hourly_df, "window_start", "events")

    assert append_and_replay("10:00:00", "11:30:00") == multiset(
        (to_utc("10:00:00"), 1)
    )
    expected = multiset(
        (to_utc("10:00:00"), 1),
        (to_utc("11:00:00"), 2),
        (to_utc("2025-03-05T08:00:00Z"), 1),
    )
    assert (
        append_and_replay("11:10:00", "2025-03-05T08:00:00Z", "2025-03-06T08:00:00Z")
        == expected
    )
    assert append_and_replay() == expected


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("feature_repair", "serving"),
        ("ingest_feature_messages", "features"),
        ("batch_feature_baseline", ""),
        ("incremental_feature_merge", ""),
    ],
)
def test_rerun_with_unchanged_input_adds_no_files(
    spark, awkward_logs, output, name, table
):
    def run_and_list_files():
        QUERIES[name](spark, awkward_logs, output)
        return set(Path(output, table).rglob("*.parquet"))

    assert run_and_list_files() == run_and_list_files() != set()
