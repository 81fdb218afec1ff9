"""Tests for column expressions. The malformed input strings are synthetic."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from featuretide.functions.measures import published_value_matches
from featuretide.functions.text import as_number
from featuretide.functions.times import (
    epoch_seconds,
    lenient_epoch_millis,
    time_text,
    utc_date,
)
from featuretide.functions.windows import HOURLY, SLIDING, TimeWindows
from tests.support.rows import to_utc, to_epoch_millis

VALID_TIMES = [
    "2025-03-04T09:30:00Z",
    "2025-03-09T02:30:00Z",
    "2024-02-29T23:59:59Z",
    "1970-01-01T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "1582-10-10T00:00:00Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
INVALID_TIMES = [
    "2025-02-30T00:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-03-04T09:30:60Z",
    "2025-03-04T09:30:00+02:00",
    "2025-03-04t09:30:00z",
    " 2025-03-04T09:30:00Z",
    "2025-03-04T09:30:00Z\n",
    "2025-03-04T09:30:00.1234Z",
    "2025-03-04",
    "1741080600",
    "",
    None,
]


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies an expression to strings and returns results keyed by input."""

    def apply_expression(expression, inputs):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(inputs), pa.string())})
        )
        return dict(df.select("text", expression(col("text"))).collect())

    return apply_expression


def test_strict_parsing_requires_exact_format_and_valid_timestamp(evaluate):
    expected = {
        text: to_epoch_millis(text) // 1000 for text in VALID_TIMES
    } | dict.fromkeys(INVALID_TIMES)
    expected |= {"2025-03-04 09:30:00": None, "2025-03-04T09:30:00.5Z": None}
    assert evaluate(epoch_seconds, expected) == expected


def test_lenient_parsing_allows_missing_designators_and_fractional_seconds(evaluate):
    base_ms = to_epoch_millis("09:30:00")
    expected = {text: to_epoch_millis(text) for text in VALID_TIMES} | dict.fromkeys(
        INVALID_TIMES
    )
    expected |= {
        "2025-03-04 09:30:00": base_ms,
        "2025-03-04T09:30:00.5Z": base_ms + 500,
        "Z2025-03-04T09:30:00.025ZZ": base_ms + 25,
        "1969-12-31T23:59:59.999Z": -1,
    }
    assert evaluate(lenient_epoch_millis, expected) == expected


def test_timestamp_strings_round_trip(evaluate):
    formatted = evaluate(lambda column: time_text(epoch_seconds(column)), VALID_TIMES)
    assert formatted == {text: text for text in VALID_TIMES}


def test_dates_are_computed_in_utc(evaluate):
    dates = evaluate(lambda column: utc_date(epoch_seconds(column)), VALID_TIMES)
    assert dates == {text: to_utc(text).date() for text in VALID_TIMES}


def test_windows_are_start_inclusive_and_end_exclusive(evaluate):
    def get_window_ends(column):
        return array(
            *HOURLY.ends(column.cast("long")), *SLIDING.ends(column.cast("long"))
        )

    expected = {
        "-1": [0, 0, 300, 600],
        "0": [3600, 300, 600, 900],
        "300": [3600, 600, 900, 1200],
    }
    assert evaluate(get_window_ends, expected) == expected


@pytest.mark.parametrize(("length_s", "slide_s"), [(900, 400), (300, 900), (900, 0)])
def test_window_length_must_be_multiple_of_slide(length_s, slide_s):
    with pytest.raises(ValueError, match="multiple of its slide"):
        TimeWindows(length_s, slide_s)


def test_as_number_parses_only_finite_decimals(evaluate):
    expected = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E-5": 1e-5}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1.0d", "0x10", "1,5", "1 2", "", None]
    )
    assert evaluate(as_number, expected) == expected


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (
            0.5,
            {
                "0.5": True,
                "0.500009": True,
                "0.50002": False,
                "NaN": False,
                None: False,
            },
        ),
        (None, {None: True, "": False, "None": False, "0": False}),
    ],
)
def test_published_value_matches_within_tolerance(evaluate, value, expected):
    reference = lit(value).cast("double")
    assert (
        evaluate(lambda column: published_value_matches(column, reference), expected)
        == expected
    )
