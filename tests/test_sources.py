"""Tests for log file discovery across path formats and directory layouts."""

import pytest

from featuretide.sources.logs import USER_EVENTS, LogFiles
from featuretide.streaming.monitors import stream_event_clock
from tests.support.results import multiset, rows_of
from tests.support.rows import deliver, event, make_df, to_epoch_millis

EVENTS = [event("10:00:00", partition=0), event("11:00:00", partition=1)]
EXPECTED_CLOCK = multiset((2, 0, to_epoch_millis("11:00:00")))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_paths_support_uris_and_special_characters(spark, tmp_path, scheme):
    log_dir = tmp_path / "ü, x=1"
    deliver(log_dir, USER_EVENTS, EVENTS)
    for _ in range(2):
        clock_df = stream_event_clock(
            spark, f"{scheme}{log_dir}/", f"{scheme}{log_dir}/output"
        )
        assert rows_of(clock_df) == EXPECTED_CLOCK


@pytest.mark.parametrize("pattern", ["", "/*.parquet", "/{file}"])
def test_reads_log_from_directory_glob_or_file(spark, tmp_path, pattern):
    deliver(tmp_path, USER_EVENTS, EVENTS)
    (file,) = (tmp_path / "user_events.parquet").iterdir()
    logs = LogFiles(
        paths={"user_events": str(file.parent) + pattern.format(file=file.name)}
    )
    assert USER_EVENTS.read(spark, logs).count() == 2
    assert rows_of(stream_event_clock(spark, logs)) == EXPECTED_CLOCK


def test_stream_warns_when_log_is_missing(spark, tmp_path, caplog):
    assert rows_of(stream_event_clock(spark, tmp_path)) == multiset((0, 0, 0))
    assert "user_events.parquet does not exist yet" in caplog.text


@pytest.mark.parametrize(
    ("subfolder", "columns"),
    [("2025/03", []), ("", ["day"]), ("", ["day", "log_partition"])],
)
def test_batch_and_stream_read_nested_and_partitioned_directories(
    spark, tmp_path, subfolder, columns
):
    events_df = make_df(spark, USER_EVENTS, EVENTS)
    path = str(tmp_path / "user_events.parquet" / subfolder)
    events_df.selectExpr("*", "'monday' AS day").write.parquet(
        path, partitionBy=columns
    )
    assert rows_of(USER_EVENTS.read(spark, tmp_path)) == rows_of(events_df)

    streamed_rows = multiset()
    writer = USER_EVENTS.follow(spark, tmp_path).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.update(rows_of(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert streamed_rows == rows_of(events_df)
