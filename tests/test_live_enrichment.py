"""Tests that enrichment output is the same whether the metadata stream leads, lags or is idle."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from featuretide.sources.logs import CONTENT_METADATA, USER_EVENTS
from featuretide.sources.tables import AppendTable, SnapshotTable
from featuretide.streaming.enrich import LiveEnrichmentJob, stream_enrich_live_metadata
from featuretide.streaming.enrich_sql import STREAM_ENRICH_LIVE_METADATA
from featuretide.streaming.job import RunOptions
from tests.support.awkward import generate_edge_case_rows
from tests.support.results import assert_matches_sql, multiset, rows_of
from tests.support.rows import make_change, deliver, event

ROWS = generate_edge_case_rows(seed=6)


@pytest.mark.parametrize(
    ("leading", "lagging"),
    [(USER_EVENTS, CONTENT_METADATA), (CONTENT_METADATA, USER_EVENTS)],
)
def test_handles_either_log_lagging_across_restarts(
    spark, logs, output, leading, lagging
):
    deliver(logs, leading, ROWS[leading])
    lagging_rows = sorted(ROWS[lagging], key=lambda row: row["arrived_at"])
    for batch in (
        lagging_rows[: len(lagging_rows) // 2],
        lagging_rows[len(lagging_rows) // 2 :],
    ):
        deliver(logs, lagging, batch)
        stream_enrich_live_metadata(spark, logs, output, more_to_come=True)
    enriched = stream_enrich_live_metadata(spark, logs, output)
    assert_matches_sql(enriched, STREAM_ENRICH_LIVE_METADATA, logs)
    assert LiveEnrichmentJob(spark, output).overtaken.read().isEmpty()


@pytest.mark.parametrize(
    ("table", "write"), [(SnapshotTable, "replace"), (AppendTable, "append")]
)
def test_emits_events_exactly_once_after_crash(
    spark, logs, output, monkeypatch, table, write
):
    original_write = getattr(table, write)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("made-up crash")

    deliver(
        logs,
        USER_EVENTS,
        [event(None, arrived=time) for time in ("09:00:00", "10:00:00")],
    )
    deliver(logs, CONTENT_METADATA, [make_change("old", arrived="10:00:00")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(table, write, write_and_crash)
        stream_enrich_live_metadata(spark, logs, output, more_to_come=True)
    deliver(logs, CONTENT_METADATA, [make_change("disordered", arrived="09:59:45")])
    enriched = stream_enrich_live_metadata(spark, logs, output)
    expected = multiset(("unknown", None), ("known", "disordered"))
    assert rows_of(enriched, "metadata_state", "category") == expected


def test_emits_events_after_idle_timeout_and_reports_late_metadata(spark, logs, output):
    deliver(logs, CONTENT_METADATA, [make_change("news", arrived="09:00:00")])
    deliver(logs, USER_EVENTS, [event("10:00:00", arrived="10:00:00")])
    job = LiveEnrichmentJob(spark, output)
    options = RunOptions(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_enrich_live_metadata, spark, logs, output, options, False, 2
        )
        deadline = time.monotonic() + 90
        while (
            not job.results.exists()
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert rows_of(future.result(), "category") == multiset(("news",))

    changes = [
        make_change("late", arrived="10:00:00"),
        make_change("timely", arrived="10:00:01"),
    ]
    deliver(logs, CONTENT_METADATA, changes)
    assert rows_of(
        stream_enrich_live_metadata(spark, logs, output), "category"
    ) == multiset(("news",))
    assert rows_of(job.overtaken.read(), "category") == multiset(("late",))
