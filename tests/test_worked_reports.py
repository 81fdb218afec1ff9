"""Test queries against hand-computed results on small datasets with ties, nulls and boundaries.

Each case returns a query's input logs, the columns to compare and the expected rows.
"""

from datetime import date

import pytest

from featuretide.catalog import QUERIES
from featuretide.sources.logs import ALL_LOGS
from tests.support.ahead import run_ahead
from tests.support.results import multiset, rows_of
from tests.support.rows import (
    to_utc,
    make_change,
    deliver,
    event,
    make_message,
    to_epoch_millis,
    make_reading,
    text,
    make_tombstone,
    update,
)

DAY, NEXT_DAY = date(2025, 3, 4), date(2025, 3, 5)
MIDNIGHT = "2025-03-05T00:00:00Z"
TEN = to_utc("10:00:00")
ELEVEN = to_utc("11:00:00")
LABEL = text("10:59:59")
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def make_user_event(time, event_type="view", dwell=0, user="u", **place):
    """Build an event with no content ID, so it only creates windows for user features."""
    return event(time, event_type, dwell, user, None, **place)


def make_watermark_event(time, **place):
    return make_user_event(time, user=None, **place)


@case
def stream_enrich_live_metadata():
    times = ["08:59:59", "09:00:00", "10:00:00", "11:00:00", "12:00:00"]
    events = [event("never", offset=n, arrived=time) for n, time in enumerate(times)]
    changes = [
        make_change("news", offset=2, arrived="09:00:00"),
        make_change("resent", offset=1, arrived="10:00:00"),
        make_tombstone(offset=3, arrived="11:00:00"),
        make_change(None, offset=4, arrived="12:00:00"),
    ]
    logs = dict(
        user_events=[*events, make_user_event("never", offset=5)],
        content_metadata=changes,
    )
    states = ["unknown", "known", "known", "deleted", "known", "unknown"]
    categories = [None, "news", "news", None, None, None]
    return logs, "log_offset metadata_state category", zip(range(6), states, categories)


@case
def stream_drop_resent_events():
    events = [
        event("10:00:00", user=None),
        event("10:00:00", user=None, partition=1, arrived="2025-03-10T00:00:00Z"),
        event("10:00:00", user=""),
        event("10:00:01", user=None),
        event("never"),
    ]
    expected = [(None, TEN), ("", TEN), (None, to_utc("10:00:01"))]
    return dict(user_events=events), "user_id row_time", expected


@case
def stream_skew_monitor():
    updates = [
        *(update(value) for value in (" 1.000009", "1", "1", "1.00002", "NaN", None)),
        update("1", label="noon"),
        update("1", entity=""),
        update(None, "avg_dwell_time", arrived="10:59:59.999999"),
    ]
    logs = dict(
        user_events=[make_user_event("10:00:00", "click", None)],
        feature_updates=updates,
    )
    return logs, "", [("click_rate", ELEVEN, 3, 3, 1), ("avg_dwell_time", TEN, 1, 0, 0)]


@case
def stream_current_engagement():
    events = [
        event("10:15:00", "like"),
        *(event(time) for time in ("10:05:00", "10:05:00", "10:04:59")),
        event("10:14:59", "share", content="d"),
    ]
    expected = [
        ("c", to_utc("10:20:00"), 2, 1, 0.5),
        ("d", to_utc("10:15:00"), 0, 1, 0),
    ]
    return dict(user_events=events), "", expected


@case
def stream_batch_parity():
    """Stream matches batch for in-order events and stable metadata. The first two windows have no baseline."""
    events = [
        event("10:00:00", dwell=7),
        event("10:04:59", "like"),
        make_watermark_event("11:00:30"),
    ]
    hourly_rows = [
        (name, 1, 0, 0) for name in ("click_rate", "avg_dwell_time", "affinity_news")
    ]
    logs = dict(user_events=events, content_metadata=[make_change("news")])
    return logs, "", [*hourly_rows, ("engagement_rate", 1, 0, 2)]


@case
def stream_health_monitor():
    metrics = [
        make_reading(
            "10:00:00", "currentInputWatermark", str(to_epoch_millis("09:59:00"))
        ),
        make_reading("11:00:00", "currentInputWatermark", str(-(2**63))),
        *(
            make_reading("11:00:00", "0.numLateRecordsDropped", n)
            for n in ("1.5", "1.5", "2.75", "x")
        ),
        make_reading("12:00:30", "numLateRecordsDropped", "99", status="FAILED"),
    ]
    updates = [update("1"), update("1", "engagement_rate", entity="")]
    logs = dict(
        job_metrics=metrics, feature_updates=updates, user_events=[event("10:00:00")]
    )
    return (
        logs,
        "",
        [(to_utc("12:00:30"), 3600, None, 4, to_epoch_millis("09:59:00"), 60)],
    )


@case
def hybrid_features():
    updates = [update("5", "avg_dwell_time"), update("2", "ctr"), update("x", "ctr")]
    updates.append(update("3", "a"))
    logs = dict(
        user_events=[make_user_event("10:00:00", "click", None)],
        feature_updates=updates,
    )
    expected = [
        ("click_rate", 1, "batch", False),
        ("avg_dwell_time", None, "batch", True),
        ("ctr", None, "stream", True),
        ("a", 3, "stream", True),
    ]
    return logs, "feature_name feature_value source in_stream", expected


@case
def replayed_features():
    """The late like is dropped from its hourly and first sliding windows; the other partition is unaffected."""
    events = [
        make_watermark_event("11:00:30"),
        event("10:59:00", "like"),
        event("10:58:00", dwell=4, partition=1),
    ]
    logs = dict(
        user_events=[*events, make_watermark_event("11:05:30")],
        content_metadata=[make_change("news")],
    )
    expected = [
        ("click_rate", LABEL, 0),
        ("avg_dwell_time", LABEL, 4),
        ("affinity_news", LABEL, 1),
        ("engagement_rate", LABEL, 0),
        ("engagement_rate", text("11:04:59"), 1),
    ]
    return logs, "feature_name computed_at feature_value", expected


@case
def skew_by_feature_day():
    events = [make_user_event("23:00:00", "click", user=user) for user in "abc"]
    stream_values = [("a", "9"), ("a", "1"), ("b", "0.5"), ("c", "x"), ("d", "1")]
    updates = [
        update(value, label="23:59:59", entity=user) for user, value in stream_values
    ]
    updates += [update("1", label=MIDNIGHT), update("1", label="noon")]
    expected = [
        ("click_rate", DAY, 1, 2, 1, 0.25, 0.5),
        ("click_rate", NEXT_DAY, 0, 0, 1, None, None),
    ]
    return dict(user_events=events, feature_updates=updates), "", expected


@case
def missing_feature_windows():
    events = [
        make_user_event(time, dwell=None)
        for time in ("09:00:00", "10:00:00", "11:00:30")
    ]
    updates = [update("wrong"), update("1", "avg_dwell_time", "noon")]
    expected = [
        ("u", "click_rate", text("09:59:59"), 0, True),
        ("u", "avg_dwell_time", text("09:59:59"), None, False),
        ("u", "avg_dwell_time", LABEL, None, False),
    ]
    logs = dict(
        user_events=[*events, make_user_event("09:00:00", user="")],
        feature_updates=updates,
    )
    return logs, "", expected


@case
def feature_distribution_skew():
    """The empirical CDFs of the batch values (0, 1) and stream values (1, 1, 1, 3) differ most at 0."""
    events = [make_user_event("10:00:00"), make_user_event("11:00:00", "click")]
    values = ["9", "1", "1.0", "1e0", "3", "NaN"]
    updates = [update(value, entity=user) for user, value in zip("aabcde", values)]
    logs = dict(user_events=events, feature_updates=updates)
    return logs, "", [("click_rate", 2, 4, 0.5, 1.5, 0.5)]


@case
def late_data_skew():
    events = [
        make_watermark_event("11:00:29"),
        make_user_event("10:00:00"),
        make_watermark_event("11:00:30"),
        make_user_event("10:59:59", "click"),
        make_user_event("10:00:00", dwell=None, user="v"),
    ]
    expected = [
        ("u", "click_rate", LABEL, 2, 1, 0.5, 0, True),
        ("u", "avg_dwell_time", LABEL, 2, 1, 0, 0, False),
        ("v", "click_rate", LABEL, 1, 1, 0, None, True),
        ("v", "avg_dwell_time", LABEL, 1, 1, None, None, False),
    ]
    return dict(user_events=events), "", expected


@case
def metadata_version_skew():
    versions = [
        ("old", "10:10:00"),
        ("tied", "10:30:00"),
        ("new", "10:30:00"),
        (None, "10:50:00"),
    ]
    changes = [*(make_change(*version) for version in versions), make_tombstone()]
    events = [event(time) for time in ("10:09:59", "10:10:00", "10:30:00", "10:50:00")]
    expected = [("u", "old", TEN, 0, 1), ("u", "new", TEN, 4, 1)]
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def skew_cause_attribution():
    events = [
        event("10:00:00"),
        make_user_event("11:00:30", user="v"),
        make_user_event("10:01:00", "click"),
    ]
    changes = [make_change("old"), make_change("new", "10:00:01")]
    expected = [
        ("u", "click_rate", ELEVEN, False, False, True),
        ("u", "affinity_old", ELEVEN, False, True, False),
        ("u", "affinity_new", ELEVEN, False, True, False),
        ("v", "click_rate", to_utc("12:00:00"), True, False, False),
        ("v", "avg_dwell_time", to_utc("12:00:00"), True, False, False),
    ]
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def category_affinity_current():
    changes = [
        make_change("later", "23:00:00"),
        make_change(""),
        make_change("gone", content="d"),
        make_tombstone("d"),
    ]
    events = [event(time) for time in ("10:00:00", "10:59:59", "11:00:00", "never")]
    events += [event("10:00:00", content=content_id) for content_id in ("d", "C", None)]
    expected = [("u", "", TEN, 2), ("u", "", ELEVEN, 1)]
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def feature_freshness():
    updates = [
        update("1", arrived="10:00:50"),
        update(None, arrived="10:00:00"),
        update("1", entity="v", arrived="10:00:29.5"),
        update("1", entity="", arrived="10:01:00"),
    ]
    return (
        dict(feature_updates=updates),
        "",
        [("click_rate", 2, to_utc("10:00:29.5"), 30.5, 45.25, 60)],
    )


@case
def feature_outages():
    times = ["10:00:00", "10:10:00", "10:10:00", "10:20:00.5"]
    updates = [update("1", "engagement_rate", arrived=time) for time in times]
    updates += [update("1", "engagement_rate", entity="", arrived="10:15:00")]
    updates += [update("1", arrived=time) for time in ("08:00:00", "10:00:00")]
    expected = [("engagement_rate", to_utc("10:10:00"), to_utc("10:20:00.5"), 600.5)]
    return dict(feature_updates=updates), "", expected


@case
def watermark_lag_timeline():
    watermarks = {
        "09:00:00": "08:00:00",
        "10:00:00": "09:58:00",
        "11:00:00": "10:30:00",
    }
    metrics = [
        make_reading(polled_at, "currentInputWatermark", str(to_epoch_millis(t)))
        for polled_at, t in watermarks.items()
    ]
    metrics.append(make_reading("12:00:00", "currentInputWatermark", "0"))
    events = [
        event("09:59:00", arrived="10:00:00"),
        event("09:00:00", arrived="10:30:00"),
    ]
    latest_event_ms = to_epoch_millis("09:59:00")
    expected = [
        (to_utc("09:00:00"), None, 0),
        (TEN, latest_event_ms, 60),
        (ELEVEN, latest_event_ms, 0),
    ]
    logs = dict(job_metrics=metrics, user_events=events)
    return logs, "polled_at latest_event_ms lag_s", expected


@case
def watermark_delay_sweep():
    events = [
        make_watermark_event("11:00:30"),
        make_watermark_event("10:59:30"),
        make_watermark_event("08:00:00", partition=1),
        make_watermark_event("never"),
    ]
    expected = [(delay, 3, 1, 1, 1) for delay in (0, 10, 30)]
    return (
        dict(user_events=events),
        "",
        expected + [(delay, 3, 0, 0, 0) for delay in (60, 90, 300, 3600)],
    )


@case
def topic_inventory():
    duplicate_message = make_message("t", "é", "k", offset=4)
    other_messages = [
        make_message("t", None, "K", offset=9, arrived="13:00:00"),
        make_message("t", "", offset=7),
    ]
    expected = [
        ("t", 0, 3, 2, 4, 9, 2, 1, 2, to_utc("13:00:00")),
        ("T", 0, 1, 0, 1, 1, 0, 1, 0, to_utc("12:00:00")),
    ]
    return (
        dict(
            topic_messages=[
                *[duplicate_message] * 3,
                *other_messages,
                make_message("T", None, offset=1),
            ]
        ),
        "",
        expected,
    )


@case
def event_quality_report():
    events = [
        *(event("10:00:00", dwell=dwell) for dwell in (999, 1000, 60_000, 60_001)),
        event("10:00:00", "click", 1),
        event("10:00:00", "View", 5),
        event("2025-02-30T10:00:00Z", None, None, "", None, arrived=MIDNIGHT),
    ]
    expected = [(DAY, 6, 0, 0, 1, 0, 3, 0, 2), (NEXT_DAY, 1, 1, 1, 1, 1, 0, 1, 0)]
    return dict(user_events=events), "", expected


@case
def unmatched_content():
    changes = [
        make_change("x"),
        make_tombstone(),
        make_change(None, content="d"),
        make_change("", content="e"),
    ]
    events = [
        event("10:00:00", content=content_id)
        for content_id in ("c", "c", "d", "e", "", None)
    ]
    events += [event("11:00:00", user="v"), event("12:00:00", user=None)]
    expected = [
        ("c", "deleted", 3, 2, TEN, ELEVEN),
        ("d", "no_category", 1, 1, TEN, TEN),
        ("", "no_metadata", 1, 1, TEN, TEN),
    ]
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def enrich_events_asof():
    changes = [
        make_change(None, "11:00:00", offset=1),
        make_change("tied", "10:00:00", offset=2),
        make_change("news", "10:00:00", offset=3),
        make_change("undated", "never", offset=4),
        make_tombstone(offset=5),
    ]
    events = [
        event(time, user=None)
        for time in ("09:59:59", "10:00:00", "10:00:00", "11:00:00")
    ]
    logs = dict(user_events=events, content_metadata=changes)
    return (
        logs,
        "row_time category version_offset",
        [*[(TEN, "news", 3)] * 2, (ELEVEN, None, 1)],
    )


@case
def trending_content():
    view_counts = {"few": 4, "liked": 5, "seen": 6, **dict.fromkeys("abcdefghZ", 5)}
    events = [
        event("10:00:00", content=content_id)
        for content_id, n in view_counts.items()
        for _ in range(n)
    ]
    events += [
        event("10:00:00", "like", content=content_id) for content_id in ("few", "liked")
    ]
    ranking = list(enumerate(["liked", "seen", *"Zabcdefg"], 1))
    return dict(user_events=events), "place content_id", ranking * 3


@case
def user_top_categories():
    changes = [make_change(category, content=category) for category in "abZz"]
    events = [event("10:00:00", content=content_id) for content_id in "zzabZ?"]
    expected = [("u", 1, "z", 2, 0.4), ("u", 2, "Z", 1, 0.2), ("u", 3, "a", 1, 0.2)]
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def creator_engagement_rollup():
    changes = [
        make_change("news"),
        make_change(None, content="d", creator=None),
        make_tombstone("e"),
    ]
    events = [event("10:00:00", content=content_id) for content_id in "cce"]
    expected = [
        (DAY, "creator", "news", "k", 2, 2, 0, 0),
        (DAY, "creator", None, None, 1, 0, 1, 0),
        (DAY, "category", "news", None, 2, 2, 0, 0),
        (DAY, "category", None, None, 1, 0, 1, 0),
        (DAY, "total", None, None, 3, 2, 1, 0.5),
    ]
    events.append(event("23:59:59", "like", content="d"))
    return dict(user_events=events, content_metadata=changes), "", expected


@case
def feature_history():
    values_by_label = {
        "spelled": ["1", "1.0"],
        "nulled": ["1", None],
        "same": [None, None],
        "": ["1"],
    }
    updates = [
        update(value, label=label, arrived=arrived_at)
        for label, values in values_by_label.items()
        for value, arrived_at in zip(values, ("11:00:00", "10:00:00"))
    ]
    expected = [("spelled", "1.0", True), ("nulled", None, True), ("same", None, False)]
    columns = "computed_at feature_value value_changed writes first_arrived_at"
    return dict(feature_updates=updates), columns, [(*row, 2, TEN) for row in expected]


@case
def user_feature_vectors():
    feature_names = [
        "click_rate",
        "click_rate",
        "affinity_a",
        "affinity_Z",
        "affinity_",
        "affinity_b",
    ]
    updates = [
        update(*pair)
        for pair in zip(["0.5", "x", "1", " 2 ", "3", None], feature_names)
    ]
    updates += [
        update("7", "avg_dwell_time", entity="v"),
        update("1", "ctr", entity="w"),
    ]
    expected = [("u", None, None, ("", "Z", "a"), (3, 2, 1)), ("v", None, 7, (), ())]
    return dict(feature_updates=updates), "", expected


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_case(session, name):
        logs, columns, expected = CASES[name]()
        for log in ALL_LOGS:
            deliver(root / name, log, logs.get(log.name, []))
        return rows_of(QUERIES[name](session, root / name), *columns.split()), multiset(
            *expected
        )

    with run_ahead(
        request, spark, test_query_gives_the_worked_result, run_case
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_gives_the_worked_result(request, outcomes, name):
    actual, expected = outcomes[request.node.nodeid].result()
    assert actual == expected
