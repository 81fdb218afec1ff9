"""Event-time and watermark helpers. Event time is the timestamp reported by the client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featuretide.functions.times import epoch_seconds
from featuretide.functions.windows import WATERMARK_DELAY_S
from featuretide.operators.rows import global_aggregate, with_column_once


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_s``, the event time in epoch seconds; null if the timestamp string is invalid."""
    return with_column_once(events, "event_s", epoch_seconds("event_timestamp"))


def filter_timed_events(events: DataFrame, *required: str) -> DataFrame:
    """Add ``event_s`` and drop events with an invalid time or a null in any ``required`` column."""
    valid_events = with_event_time(events)
    for name in ("event_s", *required):
        valid_events = valid_events.filter(col(name).isNotNull())
    return valid_events


def earliest_event_s(events: DataFrame) -> Column:
    """Return the earliest valid event time in the log."""
    return global_aggregate(events, F.min(epoch_seconds("event_timestamp")))


def final_watermark_s(events: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> Column:
    """Return the watermark at the end of the log. Windows that end at or before it are closed."""
    return global_aggregate(events, F.max(epoch_seconds("event_timestamp")) - delay_s)
