"""Tests that batch jobs can be rerun and resumed, and write the expected tables."""

import json
import logging
from bisect import bisect
from datetime import date

from featuretide.jobs.comparison import (
    SkewReportJob,
    batch_feature_baseline,
    skew_report,
)
from featuretide.jobs.feature_log import (
    CompactionJob,
    FeatureIngestJob,
    ValidationJob,
    compact,
    feature_message_encode,
)
from featuretide.jobs.incremental import (
    AffinityRefreshJob,
    DailyLoadJob,
    incremental_feature_merge,
    recategorized_affinity_refresh,
)
from featuretide.jobs.incremental_sql import INCREMENTAL_FEATURE_MERGE
from featuretide.jobs.repair import RepairJob, feature_repair
from featuretide.plans.backfill_sql import CATEGORY_AFFINITY_CURRENT
from featuretide.plans.skew import read_comparison_logs
from featuretide.sources.logs import (
    CONTENT_METADATA,
    FEATURE_TOPIC,
    FEATURE_UPDATES,
    TOPIC_MESSAGES,
    USER_EVENTS,
)
from tests.support.awkward import generate_edge_case_rows
from tests.support.results import assert_matches_sql, multiset, rows_of
from tests.support.rows import (
    to_utc,
    deliver,
    event,
    make_df,
    make_message,
    text,
    update,
)


def test_baseline_overwrites_on_rerun_and_requires_no_metadata(spark, logs, output):
    deliver(logs, USER_EVENTS, [event("10:00:00", "click")])
    batch_feature_baseline(spark, logs, output)
    deliver(logs, USER_EVENTS, [event("10:01:00", "view", 10)])
    baseline = batch_feature_baseline(spark, logs, output)
    assert rows_of(baseline, "feature_name", "feature_value") == multiset(
        ("click_rate", 0.5), ("avg_dwell_time", 5), ("engagement_rate", 0)
    )


def test_skew_report_returns_and_logs_totals(spark, logs, output, caplog):
    caplog.set_level(logging.INFO, "featuretide")
    job = SkewReportJob(spark, output)
    deliver(logs, USER_EVENTS, [event("10:00:00", "click")])
    assert job.run(*read_comparison_logs(spark, logs)) == dict(
        matches=0, mismatches=0, pending=0
    )
    deliver(logs, FEATURE_UPDATES, [update("1.0"), update("7", "avg_dwell_time")])
    assert job.run(*read_comparison_logs(spark, logs)) == dict(
        matches=1, mismatches=1, pending=0
    )
    assert "1 match, 1 differ and 0 are pending" in caplog.text


def test_skew_report_logs_message_and_returns_empty_without_events(
    spark, awkward_logs, logs, output, caplog
):
    assert not skew_report(spark, awkward_logs, output).isEmpty()
    deliver(logs, FEATURE_UPDATES, [update("1.0")])
    assert skew_report(spark, logs, output).isEmpty()
    assert "event log is empty" in caplog.text


def test_repairs_are_served_until_newer_update_is_published(spark, logs, output):
    users = ["unserved", "behind", "wrong", "right", "ahead"]
    events = [event("10:00:00", "click", None, user, None) for user in users]
    deliver(logs, USER_EVENTS, [*events, event("11:00:30", user=None, content=None)])
    published = [
        update("1.0", label="09:59:59", entity="behind"),
        update("0.5", entity="wrong"),
        update("1", entity="right"),
        update("0.25", label="11:59:59", entity="ahead"),
    ]
    deliver(logs, FEATURE_UPDATES, published)

    def read_served_rates():
        rates = (
            RepairJob(spark, output)
            .serving.read()
            .filter("feature_name = 'click_rate'")
        )
        return dict(rows_of(rates, "entity_id", "feature_value").keys())

    repairs = feature_repair(spark, logs, output)
    assert rows_of(
        repairs.filter("feature_name = 'click_rate'"), "entity_id", "action"
    ) == multiset(("unserved", "insert"), ("behind", "advance"), ("wrong", "correct"))
    assert read_served_rates() == dict(
        unserved="1.0", behind="1.0", wrong="1.0", right="1", ahead="0.25"
    )

    deliver(logs, FEATURE_UPDATES, [update("0.75", label="11:59:59", entity="wrong")])
    assert feature_repair(spark, logs, output).isEmpty()
    assert read_served_rates()["wrong"] == "0.75"


def test_no_repairs_remain_after_appending_repairs_to_log(spark, logs):
    deliver(logs, USER_EVENTS, [event("10:00:00", "like", None), event("12:00:00")])
    repairs = rows_of(feature_repair(spark, logs))
    assert len(repairs) == 3
    updates = [
        update(None if value is None else str(value), name, computed_at, entity)
        for entity, name, value, computed_at, _ in repairs
    ]
    deliver(logs, FEATURE_UPDATES, updates)
    assert feature_repair(spark, logs).isEmpty()


def test_daily_load_resumes_without_previously_loaded_events(
    spark, awkward_logs, output
):
    events = USER_EVENTS.read(spark, awkward_logs)
    first_day = date(2025, 3, 8)
    second_day = date(2025, 3, 9)
    assert DailyLoadJob(spark, output).run(events, through=first_day) == [first_day]

    job = DailyLoadJob(spark, output)
    assert job.run(events, through=first_day) == []
    new_events = events.filter("arrived_at >= TIMESTAMP '2025-03-09 00:00:00Z'")
    assert job.run(new_events) == [second_day, date(2025, 3, 10)]
    assert job.run(events) == []
    assert_matches_sql(job.features(), INCREMENTAL_FEATURE_MERGE, awkward_logs)


def test_affinity_refresh_matches_full_recompute(spark, awkward_logs, output):
    events, changes = (
        log.read(spark, awkward_logs) for log in (USER_EVENTS, CONTENT_METADATA)
    )
    for end_date in (date(2025, 3, 8), None, None):
        job = AffinityRefreshJob(spark, output)
        job.run(events, changes, end_date)
    assert {"insert", "delete"} <= {
        action for (action,) in rows_of(job.changes.read(), "action")
    }
    assert_matches_sql(job.affinities.read(), CATEGORY_AFFINITY_CURRENT, awkward_logs)


def write_logs_incrementally(log_dir, *logs):
    """Write the logs in three batches split at intraday cutoffs, yielding after each batch."""
    rows = generate_edge_case_rows(seed=3)
    cutoffs = [to_utc("2025-03-09T06:00:00Z"), to_utc("2025-03-09T14:00:00Z")]
    for batch_id in range(3):
        for log in logs:
            batch = [
                row
                for row in rows[log]
                if bisect(cutoffs, row["arrived_at"]) == batch_id
            ]
            deliver(log_dir, log, batch)
        yield


def test_incremental_merge_handles_partial_days(spark, logs, output):
    for _ in write_logs_incrementally(logs, USER_EVENTS):
        hourly_features = incremental_feature_merge(spark, logs, output)
        assert_matches_sql(hourly_features, INCREMENTAL_FEATURE_MERGE, logs)


def test_affinity_refresh_handles_appends_to_both_logs(spark, logs, output):
    for _ in write_logs_incrementally(logs, USER_EVENTS, CONTENT_METADATA):
        recategorized_affinity_refresh(spark, logs, output)
        stored_affinities = AffinityRefreshJob(spark, output).affinities.read()
        assert_matches_sql(stored_affinities, CATEGORY_AFFINITY_CURRENT, logs)


def test_feature_ingest_is_idempotent(spark, output):
    fields = {"entity_id": "u", "feature_name": "click_rate", "computed_at": "noon"}
    values = [
        {**fields, "feature_value": "0.1"},
        {**fields, "feature_value": 2},
        '{"cut',
        "{}",
    ]
    messages = make_df(
        spark, TOPIC_MESSAGES, [make_message(FEATURE_TOPIC, v) for v in values] * 2
    )
    for _ in range(2):
        job = FeatureIngestJob(spark, output)
        job.run(messages)
        assert rows_of(job.features.read(), "computed_at", "feature_value") == multiset(
            ("noon", "2")
        )
        assert rows_of(job.quarantine.read(), "message_value", "status") == multiset(
            ('{"cut', "malformed"), ("{}", "missing_field")
        )


def test_validation_quarantines_invalid_rows_with_first_failed_check(spark, output):
    invalid_rows = {
        "missing_field": update("x", "ctr", label=""),
        "key_mismatch": update("x", "ctr", key="other"),
        "unknown_feature": update("x", "ctr", label="noon"),
        "bad_time": update("x", label="noon"),
        "misaligned": update("x", label="10:04:59"),
        "not_numeric": update(None),
        "out_of_range": update("1.5", "affinity_news"),
    }
    valid_rows = [
        update("1"),
        update("1.5", "engagement_rate", "10:04:59"),
        update("2.0", "affinity_"),
    ]
    job = ValidationJob(spark, output)
    job.run(make_df(spark, FEATURE_UPDATES, [*invalid_rows.values(), *valid_rows]))
    assert rows_of(
        job.quarantine.read(), "problem", "log_offset", "feature_value"
    ) == multiset(
        *(
            (problem, row["log_offset"], row["feature_value"])
            for problem, row in invalid_rows.items()
        )
    )


def test_compaction_is_idempotent(spark, awkward_logs, output):
    job = CompactionJob(spark, output)
    job.run(FEATURE_UPDATES.read(spark, awkward_logs))
    compacted = job.compacted.read().select(*FEATURE_UPDATES.columns)
    assert rows_of(compact(compacted)) == multiset(
        *((*row, 0, 0) for row in rows_of(compacted))
    )


def test_message_encoding_round_trips(spark, logs):
    entity = ' "ü"\\\n\U0001f600'
    deliver(
        logs,
        FEATURE_UPDATES,
        [update(None, entity=entity, key="stale"), update("1", None)],
    )
    ((_, key, value),) = rows_of(feature_message_encode(spark, logs))
    assert key == f"{entity}:click_rate"
    assert json.loads(value) == {
        "entity_id": entity,
        "feature_name": "click_rate",
        "feature_value": None,
        "computed_at": text("10:59:59"),
    }
