"""Tests for streaming job behavior across successive input batches."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from featuretide.session import session_settings
from featuretide.sources.logs import (
    CONTENT_METADATA,
    USER_EVENTS,
)
from featuretide.streaming.enrich import stream_affinity_temporal
from featuretide.streaming.job import NO_DATA_BATCHES_KEY, RunOptions
from featuretide.streaming.monitors import stream_event_clock, stream_late_event_counter
from featuretide.streaming.user_windows import (
    replay_hourly_windows,
    stream_sliding_user_features,
)
from tests.support.results import multiset, rows_of
from tests.support.rows import to_utc, make_change, deliver, event, make_df, text


def make_watermark_event(time):
    """Build an event that only advances the watermark."""
    return event(time, user=None, content=None)


def test_job_overrides_and_restores_session_config(spark, logs):
    deliver(logs, USER_EVENTS, [event("10:00:00"), make_watermark_event("12:00:00")])
    with session_settings(spark, {NO_DATA_BATCHES_KEY: "false"}):
        original_conf = spark.conf.getAll
        assert stream_sliding_user_features(spark, logs).count() == 12
        assert spark.conf.getAll == original_conf


def test_temporal_join_uses_versions_arriving_before_window_closes(spark, logs, output):
    deliver(logs, CONTENT_METADATA, [make_change("old")])
    deliver(logs, USER_EVENTS, [event("10:10:00"), event("10:40:00")])
    assert stream_affinity_temporal(spark, logs, output).isEmpty()

    future_change = make_change("later", "2030-01-01T00:00:00Z")
    deliver(logs, CONTENT_METADATA, [make_change("new", "10:30:00"), future_change])
    deliver(logs, USER_EVENTS, [event("11:00:30")])
    assert rows_of(stream_affinity_temporal(spark, logs, output)) == multiset(
        ("u", "old", to_utc("10:00:00"), 1), ("u", "new", to_utc("10:00:00"), 1)
    )


def test_stopped_replay_resumes_and_drops_late_events(spark, output):
    def make_click(arrival_day, time):
        return event(time, "click", arrived=f"2025-03-0{arrival_day}T12:00:00Z")

    daily_events = [make_click(day, f"2025-03-0{day}T11:30:00Z") for day in (4, 5, 6)]
    late_events = [make_click(day, "10:00:00") for day in (4, 5, 6)]
    events_df = make_df(spark, USER_EVENTS, [*daily_events, *late_events])

    partial_df = replay_hourly_windows(events_df, output, deliveries=2)
    assert rows_of(partial_df, "window_start", "events") == multiset(
        (to_utc("10:00:00"), 2)
    )
    assert rows_of(
        replay_hourly_windows(events_df, output), "window_start", "events"
    ) == multiset(
        (to_utc("10:00:00"), 2),
        (to_utc("11:00:00"), 1),
        (to_utc("2025-03-05T11:00:00Z"), 1),
    )


def test_day_with_only_null_users_counts_as_batch_but_closes_no_window(spark, output):
    events = [
        event("10:00:00"),
        event("11:30:00"),
        event("23:00:00", user=None, arrived="2025-03-05T12:00:00Z"),
        event("10:00:00", arrived="2025-03-06T12:00:00Z"),
    ]
    hourly_df = replay_hourly_windows(make_df(spark, USER_EVENTS, events), output)
    assert rows_of(hourly_df, "window_start", "events") == multiset(
        (to_utc("10:00:00"), 1)
    )


def test_late_event_counter_rejects_out_of_order_offsets(spark, logs, output):
    deliver(logs, USER_EVENTS, [event("10:00:00", offset=5)])
    stream_late_event_counter(spark, logs, output)
    deliver(logs, USER_EVENTS, [event("10:00:00", offset=4)])
    with pytest.raises(
        StreamingQueryException, match="Offset 4 of partition 0 came after"
    ):
        stream_late_event_counter(spark, logs, output)


def test_job_rejects_existing_tables_without_matching_checkpoint(
    spark, logs, output, tmp_path
):
    deliver(logs, USER_EVENTS, [event("10:00:00")])
    stream_event_clock(spark, logs, output)
    with pytest.raises(ValueError, match="no record of it"):
        stream_event_clock(spark, logs, output, RunOptions(str(tmp_path / "elsewhere")))
