"""Builders for synthetic log rows.

Times are either ``"HH:MM:SS"`` on 4 March 2025 or full timestamps. Offsets default to an
auto-incrementing counter.
"""

import itertools
import json
import re
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_offsets = itertools.count(1)


def text(time):
    """Expand a time of day to an ISO 8601 timestamp string. Return other values unchanged."""
    is_time_of_day = time is not None and re.fullmatch(r"\d\d:\d\d:\d\d(\.\d+)?", time)
    return f"2025-03-04T{time}Z" if is_time_of_day else time


def to_utc(time):
    """Convert a time string or datetime to a UTC datetime."""
    timestamp = (
        time if isinstance(time, datetime) else datetime.fromisoformat(text(time))
    )
    return timestamp.astimezone(UTC)


def to_epoch_millis(time):
    """Convert a time string or datetime to epoch milliseconds."""
    return round(to_utc(time).timestamp() * 1000)


def _make_log_position(offset, arrived):
    return {
        "log_offset": next(_offsets) if offset is None else offset,
        "arrived_at": to_utc(arrived),
    }


def event(
    time,
    event_type="view",
    dwell=0,
    user="u",
    content="c",
    partition=0,
    offset=None,
    arrived="12:00:00",
):
    return {
        **_make_log_position(offset, arrived),
        "log_partition": partition,
        "user_id": user,
        "content_id": content,
        "event_type": event_type,
        "dwell_time_ms": dwell,
        "event_timestamp": text(time),
    }


def make_change(
    category,
    published_at="00:00:00",
    content="c",
    creator="k",
    offset=None,
    arrived="00:00:00",
):
    return {
        **_make_log_position(offset, arrived),
        "content_id": content,
        "category": category,
        "creator_id": creator,
        "publish_timestamp": text(published_at),
        "is_tombstone": False,
    }


def make_tombstone(content="c", offset=None, arrived="00:00:00"):
    return {
        **make_change(None, None, content, None, offset, arrived),
        "is_tombstone": True,
    }


def update(
    value,
    feature_name="click_rate",
    label="10:59:59",
    entity="u",
    key=None,
    offset=None,
    arrived="11:00:30",
):
    return {
        **_make_log_position(offset, arrived),
        "message_key": key or f"{entity}:{feature_name}",
        "entity_id": entity,
        "feature_name": feature_name,
        "feature_value": value,
        "computed_at": text(label),
    }


def make_message(topic, value, key=None, partition=0, offset=None, arrived="12:00:00"):
    return {
        **_make_log_position(offset, arrived),
        "topic": topic,
        "log_partition": partition,
        "message_key": key,
        "message_value": json.dumps(value) if isinstance(value, dict) else value,
    }


def make_reading(
    polled_at, metric, value, vertex="v", job="j", position=0, status="RUNNING"
):
    return {
        "polled_at": to_utc(polled_at),
        "job_position": position,
        "job_id": job,
        "job_status": status,
        "vertex_id": vertex,
        "metric_id": metric,
        "metric_value": value,
    }


def make_request(request_id, entity="u", asked="12:00:00"):
    return {
        "request_id": request_id,
        "requested_at": to_utc(asked),
        "entity_id": entity,
    }


def _table(log, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(log.schema)))


def make_df(spark, log, rows):
    """Create a DataFrame from the rows using the log's schema."""
    return spark.createDataFrame(_table(log, rows))


def deliver(log_dir, log, rows):
    """Atomically append the rows to a log in ``log_dir`` as a single Parquet file."""
    target = Path(log_dir) / f"{log.name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(log, rows), target / "_next")
    (target / "_next").rename(target / f"{uuid.uuid4().hex}.parquet")
