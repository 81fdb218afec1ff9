"""Tests for the CLI and its supported data sources."""

import json
import time
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featuretide import cli
from featuretide.catalog import QUERIES
from featuretide.jobs.comparison import skew_report
from featuretide.jobs.feature_log import feature_message_encode
from featuretide.session import session_settings
from featuretide.sources.kafka import KafkaTopics
from featuretide.sources.logs import (
    CONTENT_METADATA,
    EVENT_MESSAGES,
    EVENT_TOPIC,
    FEATURE_TOPIC,
    FEATURE_UPDATES,
    LOOKUP_REQUESTS,
    METADATA_TOPIC,
    TOPIC_MESSAGES,
    USER_EVENTS,
    LogFiles,
)
from featuretide.streaming.monitors import EventClockJob, stream_event_clock
from tests.support.results import multiset, rows_of
from tests.support.rows import (
    to_utc,
    deliver,
    event,
    to_epoch_millis,
    make_request,
    text,
    update,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*arguments):
        cli.main(list(map(str, arguments)))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_help_lists_every_query():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in QUERIES)


def test_health_uses_given_time_or_wall_clock(run, logs, output):
    deliver(logs, FEATURE_UPDATES, [update("1", arrived="11:00:00")])
    arguments = "stream_health_monitor", "--data", logs, "--output", output
    assert "|90.0|" in run(*arguments, "--now", "2025-03-04T11:01:30")
    freshness_s = run("health", "--store", output).splitlines()[3].split("|")[2]
    assert float(freshness_s) == pytest.approx(
        time.time() - to_epoch_millis("11:00:00") / 1000, abs=120
    )


def test_superseded_folders_are_listed_for_retention(run, logs, output):
    for hour in ("10:00:00", "11:00:00"):
        deliver(logs, USER_EVENTS, [event(hour)])
        run("batch_feature_baseline", "--data", logs, "--output", output, "--show", 0)
    superseded_dir, current_dir = sorted(Path(output, "baseline").glob("0*"))
    stdout = run("superseded", superseded_dir.parent)
    assert str(superseded_dir) in stdout and str(current_dir) not in stdout


def test_report_reads_json_and_does_not_overwrite_export(run, tmp_path, output):
    (tmp_path / "user_events.json").write_text(
        json.dumps(event("10:00:00", "click"), default=str)
    )
    arguments = (
        "click_rate_hourly",
        "--data",
        tmp_path,
        "--format",
        "json",
        "--export",
        output,
    )
    run(*arguments)
    with pytest.raises(Exception, match="already exists"):
        run(*arguments)
    assert pq.read_table(output)["click_rate"].to_pylist() == [1.0]


def test_max_files_limits_files_per_micro_batch(spark, run, logs, output):
    deliver(logs, USER_EVENTS, [event("10:00:00")])
    run("stream_event_clock", "--data", logs, "--output", output, "--max-files", 1)
    assert len(EventClockJob(spark, output).clock.live_folders()) == 2


def test_watermark_delay_is_configurable(run, logs, output):
    deliver(
        logs, USER_EVENTS, [event("10:01:00"), event("10:00:29"), event("10:00:00")]
    )
    arguments = "stream_late_event_counter", "--data", logs, "--output", output
    assert "|0|3|0|1|0|0|" in run(*arguments, "--watermark-delay", 45)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["late_events"], "No location was given for user_events"),
    ],
)
def test_missing_arguments_exit_with_error_message(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert complaint in capsys.readouterr().err


@pytest.fixture
def topics(tmp_path, logs):
    """Provide a fake Kafka source backed by synthetic Parquet records in the connector's schema."""
    feature = {"entity_id": "u", "feature_name": "affinity_news", "feature_value": "1"}
    messages = [
        (
            EVENT_TOPIC,
            None,
            {"user_id": "u", "content_id": "c", "timestamp": text("10:00:00")},
        ),
        (EVENT_TOPIC, None, {"timestamp": "never"}),
        (EVENT_TOPIC, None, "no object"),
        (METADATA_TOPIC, b"c", {"category": "news"}),
        (METADATA_TOPIC, b"gone", None),
        (
            FEATURE_TOPIC,
            b"u:affinity_news",
            {**feature, "computed_at": text("10:59:59")},
        ),
    ]
    records = [
        {
            "key": key,
            "value": value and json.dumps(value).encode(),
            "topic": topic,
            "partition": 0,
            "offset": offset,
            "timestamp": to_utc("12:00:00"),
        }
        for offset, (topic, key, value) in enumerate(messages)
    ]
    pq.write_to_dataset(pa.Table.from_pylist(records), tmp_path / "broker")
    return KafkaTopics(
        "unused", {"path": str(tmp_path / "broker")}, LogFiles(logs), "parquet"
    )


def test_typed_logs_are_decoded_from_their_topics(spark, topics, logs):
    changes = CONTENT_METADATA.read(spark, topics)
    assert changes.dtypes == CONTENT_METADATA.read(spark, logs).dtypes
    assert rows_of(changes, "content_id", "is_tombstone") == multiset(
        ("c", False), ("gone", True)
    )
    assert rows_of(skew_report(spark, topics), "status") == multiset(("YES",))
    with session_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        assert rows_of(stream_event_clock(spark, topics)) == multiset(
            (2, 1, to_epoch_millis("10:00:00"))
        )


@pytest.mark.parametrize(
    ("log", "subscribed", "limit"),
    [
        (EVENT_MESSAGES, "user-events", "9"),
        (CONTENT_METADATA, "content-metadata", None),
        (TOPIC_MESSAGES, "user-events,content-metadata,feature-store", "9"),
    ],
)
def test_stream_subscribes_to_log_topics_from_earliest_offsets(
    spark, log, subscribed, limit
):
    mock_spark = mock.MagicMock()
    log.follow(mock_spark, KafkaTopics("broker", {"maxOffsetsPerTrigger": "9"}))
    options = mock_spark.readStream.options.call_args.kwargs
    assert options.pop("maxOffsetsPerTrigger", None) == limit
    assert options == {
        "kafka.bootstrap.servers": "broker",
        "subscribe": subscribed,
        "startingOffsets": "earliest",
    }


def test_logs_without_topic_fall_back_to_files(spark, topics, logs):
    deliver(logs, LOOKUP_REQUESTS, [make_request(1)])
    assert LOOKUP_REQUESTS.read(spark, topics).count() == 1


def test_messages_are_sent_as_keyed_records(spark, logs, output):
    deliver(logs, FEATURE_UPDATES, [update("0.5", entity="ü")])
    sink = KafkaTopics("unused", {"path": output}, connector="parquet")
    feature_message_encode(spark, logs, send=sink.send)
    (record,) = pq.read_table(Path(output)).to_pylist()
    assert (record["topic"], record["key"]) == (FEATURE_TOPIC, "ü:click_rate".encode())
    assert json.loads(record["value"])["feature_value"] == "0.5"
