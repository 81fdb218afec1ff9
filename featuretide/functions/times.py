"""UTC time arithmetic on epoch seconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from featuretide.functions.columns import ColumnOrName, as_column, int_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_EPOCH_DATE = date(1970, 1, 1)
_STRICT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_LENIENT_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,3})?\z"


def _interval_since_epoch(naive_timestamp: Column) -> Column:
    """Return the interval from the epoch to a timezone-naive timestamp, or null if invalid."""
    return naive_timestamp.try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )


def epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a timestamp string to epoch seconds, returning null if it is invalid.

    The string must match ``yyyy-MM-ddTHH:mm:ssZ`` exactly and be a valid date and time.
    """
    text = as_column(text)
    return when(
        text.rlike(_STRICT_TIMESTAMP_PATTERN),
        _interval_since_epoch(substring(text, 1, 19)).cast("long"),
    )


def lenient_epoch_millis(text: ColumnOrName) -> Column:
    """Parse a timestamp string to epoch milliseconds; T, Z and fractional seconds are optional."""
    normalized = replace(replace(text, lit("T"), lit(" ")), lit("Z"))
    millis = int_divide(
        _interval_since_epoch(normalized), expr("INTERVAL '0.001' SECOND")
    )
    return when(normalized.rlike(_LENIENT_TIMESTAMP_PATTERN), millis)


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round down to a multiple of ``step``, including for negative (pre-epoch) values."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def hour_start(seconds: ColumnOrName) -> Column:
    """Return the start of the UTC hour as a timestamp."""
    return timestamp_seconds(floor_to(seconds, HOUR))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(int_divide(floor_to(seconds, DAY), DAY).cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_seconds(timestamp))


def end_of_day_micros(day: date) -> int:
    """Return the inclusive end of a UTC date in epoch microseconds."""
    return ((day - _EPOCH_DATE).days + 1) * DAY * MICROS - 1


def time_text(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH:mm:ssZ``.

    Avoids ``date_format``, which uses the session time zone.
    """

    def format_field(period_s: int, unit_s: int) -> Column:
        return lpad(
            int_divide(pmod(seconds, lit(period_s)), unit_s).cast("string"), 2, "0"
        )

    time_of_day = concat_ws(
        ":",
        format_field(DAY, HOUR),
        format_field(HOUR, MINUTE),
        format_field(MINUTE, 1),
    )
    return concat(utc_date(seconds).cast("string"), lit("T"), time_of_day, lit("Z"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS
