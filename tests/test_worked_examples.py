"""Small test cases with expected results computed by hand, independently of the reference SQL."""

from datetime import date

import pytest

from featuretide.catalog import QUERIES
from featuretide.sources.logs import (
    CONTENT_METADATA,
    FEATURE_UPDATES,
    LOOKUP_REQUESTS,
    USER_EVENTS,
)
from tests.support.results import multiset, rows_of
from tests.support.rows import (
    to_utc,
    make_change,
    deliver,
    event,
    make_request,
    text,
    make_tombstone,
    update,
)

DROPS = "0.numLateRecordsDropped"
WATERMARK = "0.currentInputWatermark"


@pytest.fixture
def run(spark, logs):
    return lambda name, *columns: rows_of(QUERIES[name](spark, logs), *columns)


def test_batch_baseline_computes_all_four_features(logs, run):
    deliver(
        logs, USER_EVENTS, [event("10:00:00", "view", 1001), event("10:01:00", "click")]
    )
    deliver(logs, USER_EVENTS, [event("10:04:59", "like"), event("yesterday", "click")])
    deliver(logs, CONTENT_METADATA, [make_change("news")])
    assert run("batch_feature_baseline") == multiset(
        ("u", "click_rate", 1 / 3, text("10:59:59")),
        ("u", "avg_dwell_time", 333, text("10:59:59")),
        ("u", "affinity_news", 3, text("10:59:59")),
        ("c", "engagement_rate", 1, text("10:14:59")),
    )


def test_event_on_hour_boundary_starts_new_window(logs, run):
    deliver(logs, USER_EVENTS, [event("10:59:59", None), event("11:00:00", "click")])
    assert run("click_rate_hourly") == multiset(
        ("u", to_utc("10:00:00"), 1, 0, 0), ("u", to_utc("11:00:00"), 1, 1, 1)
    )


def test_dwell_time_is_truncated_toward_zero(logs, run):
    dwell_times = {
        "a": [1, 2, 2],
        "b": [-1, -2],
        "c": [None, 4],
        "d": [None],
        "e": [2**31 - 1] * 2,
    }
    events = [
        event("10:00:00", "view", ms, user)
        for user in dwell_times
        for ms in dwell_times[user]
    ]
    deliver(logs, USER_EVENTS, events)
    assert run("avg_dwell_time_hourly", "user_id", "avg_dwell_time") == multiset(
        ("a", 1), ("b", -1), ("c", 4), ("d", None), ("e", 2**31 - 1)
    )


def test_like_without_views_yields_three_sliding_windows_with_zero_rate(logs, run):
    deliver(logs, USER_EVENTS, [event("10:05:00", "like")])
    assert run(
        "engagement_rate_sliding", "window_start", "likes", "engagement_rate"
    ) == multiset(
        (to_utc("09:55:00"), 1, 0),
        (to_utc("10:00:00"), 1, 0),
        (to_utc("10:05:00"), 1, 0),
    )


def test_trailing_frame_includes_lower_bound_and_excludes_current_second(logs, run):
    times = [
        "10:00:00",
        "11:00:00",
        "11:00:00",
        "11:00:01",
        "23:59:59",
        "2025-03-05T00:00:00Z",
    ]
    deliver(logs, USER_EVENTS, [event(time, offset=n) for n, time in enumerate(times)])
    assert run("trailing_user_features", "log_offset", "frame_events") == multiset(
        *enumerate([0, 1, 1, 2, 0, 1])
    )


def test_current_latest_published_and_asof_metadata_semantics(logs, run):
    changes = [
        make_change("b", "10:30:00"),
        make_change(None, "10:45:00"),
        make_change("a", "10:00:00"),
    ]
    deliver(
        logs,
        CONTENT_METADATA,
        [*changes, make_change("x", content="gone"), make_tombstone("gone")],
    )
    deliver(
        logs,
        USER_EVENTS,
        [event(t) for t in ("09:59:59", "10:29:59", "10:30:00", "10:50:00")],
    )
    assert run("metadata_current", "content_id", "category") == multiset(("c", "a"))
    assert run("metadata_latest_published", "content_id", "category") == multiset(
        ("c", "b"), ("gone", "x")
    )
    assert run("category_affinity_asof", "category", "affinity") == multiset(
        ("a", 1), ("b", 1)
    )


def test_version_history_skips_no_op_changes(logs, run):
    next_day = "2025-03-05T08:00:00Z"
    day_after = "2025-03-06T08:00:00Z"
    changes = [("x", "08:00:00"), ("a", "08:00:00"), ("a", next_day), (None, day_after)]
    deliver(logs, CONTENT_METADATA, [make_change(*fields) for fields in changes])
    assert run(
        "metadata_version_history", "version_no", "category", "valid_to"
    ) == multiset((1, "a", to_utc(day_after)), (2, None, None))


def test_late_event_is_dropped_only_from_closed_windows(logs, run):
    times = [
        "11:00:29",
        "10:58:00",
        "11:00:30",
        "10:58:00",
        "11:00:00",
        "11:05:30",
        "10:58:00",
    ]
    events = [event(time, offset=n) for n, time in enumerate(times)]
    deliver(logs, USER_EVENTS, [*events, event("09:00:00", partition=1, offset=9)])
    assert run("late_events", "log_offset", "seconds_behind") == multiset(
        (1, 119), (3, 120), (6, 420)
    )
    assert run(
        "late_window_drops", "log_offset", "window_kind", "window_start"
    ) == multiset(
        (3, "hour", to_utc("10:00:00")),
        (3, "sliding", to_utc("10:45:00")),
        (6, "hour", to_utc("10:00:00")),
        (6, "sliding", to_utc("10:45:00")),
        (6, "sliding", to_utc("10:50:00")),
    )


def test_idle_partition_does_not_stall_watermark(logs, run):
    arrivals = [(0, "10:00:00", "10:00:00"), (1, "09:00:00", "10:00:04")]
    arrivals += [(0, "10:04:00", "10:04:00"), (1, "09:30:00", "10:10:00")]
    deliver(
        logs,
        USER_EVENTS,
        [event(t, partition=p, arrived=arrived_at) for p, t, arrived_at in arrivals],
    )
    assert run(
        "idle_aware_watermark", "slot_start", "slowest_partition", "watermark"
    ) == multiset(
        (to_utc("10:00:00"), 1, to_utc("08:59:30")),
        (to_utc("10:04:00"), 0, to_utc("10:03:30")),
        (to_utc("10:10:00"), 1, to_utc("10:03:30")),
    )
    assert run("idle_partition_periods") == multiset(
        (0, to_utc("10:04:00"), to_utc("10:10:00"), 360),
        (1, to_utc("10:00:04"), to_utc("10:10:00"), 596),
    )


def test_daily_archive_excludes_events_arriving_after_midnight(logs, run):
    late_click = event(
        "23:40:00", "click", content=None, arrived="2025-03-05T00:00:01Z"
    )
    deliver(logs, USER_EVENTS, [event("23:30:00", arrived="23:30:01"), late_click])
    columns = (
        "feature_name",
        "outside_events",
        "batch_value",
        "archive_value",
        "is_skewed",
    )
    assert run("archive_boundary_skew", *columns) == multiset(
        ("click_rate", 1, 0.5, 0, True), ("avg_dwell_time", 1, 0, 0, False)
    )


def test_skew_report_statuses_and_summary(logs, run):
    events = [
        event("10:00:00", kind, user=user)
        for user in "abc"
        for kind in ("view", "click")
    ]
    deliver(logs, USER_EVENTS, events)
    values = [
        ("a", "0.9"),
        ("a", "0.500001"),
        ("b", "0.6"),
        ("c", "half"),
        ("d", "0.5"),
        ("", "1"),
    ]
    deliver(
        logs, FEATURE_UPDATES, [update(value, entity=user) for user, value in values]
    )
    assert run("skew_report", "entity_id", "batch_value", "status") == multiset(
        ("a", 0.5, "YES"), ("b", 0.5, "NO"), ("c", 0.5, "NO"), ("d", None, "PENDING")
    )
    assert run("skew_run_summary") == multiset((6, 0, 6, 1, 2, 1))


def test_lookup_returns_latest_available_write(logs, run):
    updates = [
        update("0.1", arrived="11:00:00"),
        update("0.2", label=None, arrived="11:30:00"),
    ]
    deliver(logs, FEATURE_UPDATES, updates)
    times = ["10:59:59", "11:00:00", "11:30:02"]
    deliver(
        logs,
        LOOKUP_REQUESTS,
        [make_request(n, asked=time) for n, time in enumerate(times)],
    )
    columns = "request_id", "feature_value", "freshness_s"
    assert run("entity_lookup_replay", *columns) == multiset(
        (1, "0.1", 0), (2, "0.2", 2)
    )
    assert run("entity_lookup", *columns) == multiset(
        *((n, "0.2", None) for n in range(3))
    )


def test_publish_delay_percentiles_are_not_interpolated(logs, run):
    updates = [
        update("1", entity=f"u{n}", arrived=f"11:00:{n:02}") for n in range(1, 21)
    ]
    deliver(
        logs, FEATURE_UPDATES, [*updates, update("2", entity="u1", arrived="12:00:00")]
    )
    assert run("feature_publish_delay") == multiset(
        ("click_rate", date(2025, 3, 4), 20, 10, 19, 20)
    )
