"""Generate random logs with a high rate of edge cases.

All data is synthetic, and much of it is deliberately malformed. Low-cardinality IDs and timestamps
produce ties, and keys are skewed: the first ID of each kind appears in about half of the rows.
"""

import json
import random
from datetime import timedelta

from featuretide.sources.logs import (
    CONTENT_METADATA,
    EVENT_TOPIC,
    FEATURE_TOPIC,
    FEATURE_UPDATES,
    JOB_METRICS,
    LOOKUP_REQUESTS,
    METADATA_TOPIC,
    TOPIC_MESSAGES,
    USER_EVENTS,
)
from tests.support.rows import (
    to_utc,
    make_change,
    event,
    make_message,
    make_reading,
    make_request,
    make_tombstone,
    update,
)

# The logs span three UTC dates and the start of daylight saving time in the test time zone.
START = to_utc("2025-03-08T22:00:00Z")
SPAN_S = 28 * 3600

USER_IDS = ["u1", "u2", "u3", "U1", " u1", "", None, "ü", "c1", "a:b", "x" * 300]
CONTENT_IDS = ["c1", "c2", "c3", "c4", "c5", "C1", "c1 ", "", "\U0001f600", "\uff5e"]
CATEGORIES = [
    "news",
    "sci-fi",
    "News",
    "",
    None,
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uff5e",
]
EVENT_TYPES = ["view", "click", "click", "like", "like", "share", "View", "hover", None]
DWELL_TIMES = [
    0,
    1,
    2,
    999,
    1000,
    60000,
    60001,
    -1,
    -7,
    2**31 - 1,
    -(2**31),
    None,
    None,
]
FEATURE_NAMES = [
    *(
        "engagement_rate",
        "click_rate",
        "click_rate",
        "avg_dwell_time",
        "avg_dwell_time",
    ),
    *(
        "affinity_news",
        "affinity_",
        "affinity_\U0001f600",
        "affinity_\uff5e",
        "ctr",
        "",
        None,
    ),
]
FEATURE_VALUES = [
    *(
        "0",
        "0.0",
        "-0.0",
        "1",
        "1.0",
        "0.5",
        "0.500009",
        "0.50002",
        " 2 ",
        "+3",
        "1e0",
        "-1",
    ),
    *("2.5", ".5", "1.", "1e999", "NaN", "Infinity", "1.0d", "0x10", "1_0", "\t1"),
    *('a"\\\n', "", None),
]
EDGE_CASE_TIMES = [
    *("1970-01-01T00:00:00Z", "1969-12-31T23:59:59Z", "1969-12-31T16:02:00Z"),
    *("1582-10-10T00:00:00Z", "2024-02-29T23:59:59Z", "2025-02-29T10:00:00Z"),
    *("2025-03-09T24:00:00Z", "2025-03-09T10:00:60Z", "2025-13-09T10:00:00Z"),
    *(
        "2025-03-09T10:00:00z",
        "2025-03-09 10:00:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09",
    ),
    *(
        "2025-03-09T10:00:00.5Z",
        "2025-03-09T10:00:00.1234Z",
        "2025-03-09T10:00:00+02:00",
    ),
    *(" 2025-03-09T10:00:00Z", "2025-03-09T10:00:00Z\n", "2025-3-9T10:00:00.0Z"),
    *("2025-03-09T10:00:0 Z", "2025-03-09T10:00:0.Z", "2025-03-09T10:00:0ZZ"),
    *(
        "+025-03-09T10:00:00Z",
        "\uff12025-03-09T10:00:00Z",
        "1741514400000",
        "soon",
        "",
        None,
    ),
]
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{}{}",
    "{},{}",
    "{'a': 1}",
    "{}",
]
INVALID_DWELL_TIMES = ["5", "", 1.5, 5.0, 2**31, True, [1], {}]
METRICS = [
    *("0.numLateRecordsDropped", "1.numLateRecordsDropped", "0.numlaterecordsdropped"),
    *("0.currentInputWatermark", "1.currentInputWatermark", "0.numRecordsIn", None),
]
EDGE_CASE_READINGS = [
    "0",
    "0.5",
    "2.5",
    "-3",
    "1e15",
    "-9223372036854775808",
    "NaN",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def hot(self, values):
        return values[0] if self.random() < 0.45 else self.choice(values)

    def instant(self, progress=None):
        """Return a timestamp on or near a window boundary, within one of a few activity bursts."""
        elapsed_s = SPAN_S * (self.random() if progress is None else progress)
        burst_index, offset_s = divmod(int(elapsed_s), 7200)
        jitter_s = self.choice([-1, 0, 0, 1, 29, 30, 31, 150])
        return START + timedelta(
            seconds=burst_index * 7200 + (offset_s // 1800 - 1) * 300 + jitter_s
        )

    def arrival(self, progress=None):
        return self.instant(progress) + timedelta(
            microseconds=self.choice([0, 0, 1, 4_999_999])
        )

    def time_text(self, progress=None):
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_TIMES)
        return self.instant(progress).strftime("%Y-%m-%dT%H:%M:%SZ")

    def offsets(self, count):
        offset = 0
        for i in range(count):
            offset += self.choice([1] * 60 + [20_000, 2**37])
            yield offset, i / count


def _events(rng):
    for offset, progress in rng.offsets(1500):
        lateness = rng.choice([0] * 12 + [0.02, 0.1, 0.95])
        row = event(
            rng.time_text(max(progress - lateness, 0)),
            rng.hot(EVENT_TYPES),
            rng.choice(DWELL_TIMES),
            rng.hot(USER_IDS),
            rng.hot([*CONTENT_IDS, "unlisted", None]),
            rng.hot([0, 1, 7]),
            offset,
            rng.arrival(progress),
        )
        yield row
        if rng.random() < 0.05:
            yield {**row, "log_partition": 2, "arrived_at": rng.arrival()}
    yield event(None, partition=9, offset=0, arrived=START)


def _generate_changes(rng):
    for offset, _ in rng.offsets(400):
        # Give the first content ID enough versions for the as-of join to treat it as a hot key.
        content_id = CONTENT_IDS[0] if rng.random() < 0.85 else rng.choice(CONTENT_IDS)
        if rng.random() < 0.15:
            yield make_tombstone(content_id, offset, rng.arrival())
        else:
            category = rng.hot(CATEGORIES)
            creator_id = rng.hot(["k1", "k2", None])
            yield make_change(
                category, rng.time_text(), content_id, creator_id, offset, rng.arrival()
            )


def _generate_updates(rng):
    for offset, _ in rng.offsets(1200):
        feature_name = rng.hot(FEATURE_NAMES)
        entity_id = rng.hot(
            CONTENT_IDS if feature_name == "engagement_rate" else USER_IDS
        )
        window_end = rng.instant().replace(minute=0, second=0) + timedelta(
            hours=1, seconds=-1
        )
        computed_at = rng.choice(
            [window_end.strftime("%Y-%m-%dT%H:%M:%SZ"), rng.time_text()]
        )
        key = "stray" if rng.random() < 0.05 else None
        yield update(
            rng.choice(FEATURE_VALUES),
            feature_name,
            computed_at,
            entity_id,
            key,
            offset,
            rng.arrival(),
        )


def _encode_payload(rng, row, fields):
    payload = {
        name: row[name]
        for name in rng.sample(fields, len(fields))
        if rng.random() < 0.97
    }
    if rng.random() < 0.05:
        payload[rng.choice(fields)] = rng.choice([12, -3, 10**12])
    if rng.random() < 0.1:
        payload[rng.choice(["extra", "error", "sealed", "User_Id"])] = {
            "nested": [1, {"a": None}]
        }
    if "dwell_time_ms" in fields and rng.random() < 0.05:
        payload["dwell_time_ms"] = rng.choice(INVALID_DWELL_TIMES)
    value = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.12:
        corrupted = [
            value[:-1],
            value[:20],
            f"{value} x",
            f"{value},",
            f"[{value}]",
            f" {value}\n",
        ]
        return rng.choice([*EDGE_CASE_JSON, *corrupted, f'{value}],"more":[1'])
    return value


def _generate_messages(rng, events, changes, updates):
    def to_messages(topic, row, key, fields):
        value = None if row.get("is_tombstone") else _encode_payload(rng, row, fields)
        log_metadata = row.get("log_partition", 0), row["log_offset"], row["arrived_at"]
        return [make_message(topic, value, key, *log_metadata)] * rng.choice(
            [1] * 9 + [3]
        )

    for row in events:
        fields = ["user_id", "content_id", "event_type", "dwell_time_ms", "timestamp"]
        yield from to_messages(
            EVENT_TOPIC, {**row, "timestamp": row["event_timestamp"]}, None, fields
        )
    for row in changes:
        key = None if rng.random() < 0.05 else row["content_id"]
        fields = ["content_id", "category", "creator_id", "publish_timestamp"]
        yield from to_messages(METADATA_TOPIC, row, key, fields)
    for row in updates:
        fields = ["entity_id", "feature_name", "feature_value", "computed_at"]
        yield from to_messages(FEATURE_TOPIC, row, row["message_key"], fields)
    yield make_message("User-Events", {"user_id": "u1"}, offset=1, arrived=START)


def _generate_readings(rng):
    for _ in range(120):
        polled_at = rng.arrival()
        for job_id in rng.sample(["j1", "j2", "j3"], rng.randint(1, 3)):
            position = rng.randint(0, 1)
            status = rng.hot(["RUNNING", "FAILED", "running"])
            for _ in range(rng.randint(1, 8)):
                metric = rng.choice(METRICS)
                is_watermark = "Watermark" in (metric or "")
                valid_value = (
                    int(rng.instant().timestamp() * 1000)
                    if is_watermark
                    else rng.randint(0, 50)
                )
                value = rng.choice(
                    [str(valid_value), str(valid_value), rng.choice(EDGE_CASE_READINGS)]
                )
                row = make_reading(
                    polled_at,
                    metric,
                    value,
                    rng.hot(["v", None]),
                    job_id,
                    position,
                    status,
                )
                yield from [row] * rng.choice([1, 1, 2])


def generate_edge_case_rows(seed):
    """Return a mapping from each log to its generated rows, in random order."""
    rng = _RandomDataGenerator(seed)
    events = list(_events(rng))
    changes = list(_generate_changes(rng))
    updates = list(_generate_updates(rng))
    entity_ids = [*USER_IDS, *CONTENT_IDS, "u%", "nobody"]
    logs = {
        USER_EVENTS: events,
        CONTENT_METADATA: changes,
        FEATURE_UPDATES: updates,
        TOPIC_MESSAGES: list(_generate_messages(rng, events, changes, updates)),
        JOB_METRICS: list(_generate_readings(rng)),
        LOOKUP_REQUESTS: [
            make_request(n, rng.hot(entity_ids), rng.arrival()) for n in range(150)
        ],
    }
    for rows in logs.values():
        rng.shuffle(rows)
    return logs
