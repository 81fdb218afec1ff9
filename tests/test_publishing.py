"""Tests for per-key message ordering and health metrics in the publishing jobs."""

import json
import random
import time
from pathlib import Path

import pytest
from featuretide.jobs.feature_log import feature_message_encode
from featuretide.sources.logs import (
    EVENT_TOPIC,
    FEATURE_UPDATES,
    JOB_METRICS,
)
from featuretide.streaming.monitors import stream_health_monitor
from tests.support.results import multiset, rows_of
from tests.support.rows import to_utc, deliver, make_message, make_reading, text, update


class FakeTopic(list):
    """Collects sent messages, reversing partitions to simulate out-of-order task completion."""

    def send(self, messages):
        for partition in reversed(messages.rdd.glom().collect()):
            self.extend(
                (row.message_key, json.loads(row.message_value)) for row in partition
            )

    def per_key(self, field):
        values = {}
        for key, payload in self:
            values.setdefault(key, []).append(payload[field])
        return values


def make_raw_event(time, user="u"):
    return make_message(
        EVENT_TOPIC, {"user_id": user, "content_id": "", "timestamp": text(time)}
    )


def test_republishing_preserves_offset_order_per_key(spark, logs):
    updates = [update(f"{n:03}", entity=f"u{n % 5}", offset=n) for n in range(99)]
    random.Random(1).shuffle(updates)
    for part in range(9):
        deliver(logs, FEATURE_UPDATES, updates[part::9])
    topic = FakeTopic()
    feature_message_encode(spark, logs, send=topic.send)
    assert len(topic) == 99
    assert all(
        values == sorted(values) for values in topic.per_key("feature_value").values()
    )


def test_health_monitor_merges_partial_polls_and_reports_staleness_at_given_time(
    spark, logs, output
):
    drops = "numLateRecordsDropped"
    watermark = "currentInputWatermark"
    deliver(logs, FEATURE_UPDATES, [update("1", arrived="11:00:00")])
    first_batch = [
        make_reading("10:00:00", watermark, "1000"),
        make_reading(
            "11:00:00", watermark, "2000", job="second in the list", position=1
        ),
        make_reading("11:00:10", drops, "5"),
    ]
    deliver(logs, JOB_METRICS, first_batch)
    columns = "click_rate_freshness_s", "late_events_dropped", "watermark_ms"
    assert rows_of(stream_health_monitor(spark, logs, output), *columns) == multiset(
        (10, 5, 2000)
    )

    second_batch = [
        make_reading("11:00:00", drops, "1"),
        make_reading("11:00:10", drops, "7", vertex="w"),
    ]
    deliver(logs, JOB_METRICS, [*second_batch, first_batch[-1]])
    health_df = stream_health_monitor(spark, logs, output, now=to_utc("12:00:00"))
    assert rows_of(health_df, *columns) == multiset((3600, 12, 1000))
