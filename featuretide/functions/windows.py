"""Event-time window definitions for feature aggregation."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, timestamp_seconds, when

from featuretide.functions.columns import ColumnOrName, as_column
from featuretide.functions.times import HOUR, MINUTE, epoch_seconds, floor_to, time_text

WATERMARK_DELAY_S = 30


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of ``length_s`` seconds that start at every multiple of ``slide_s``.

    Each window is identified by its exclusive end, in epoch seconds.
    """

    length_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s or self.length_s % self.slide_s:
            raise ValueError(
                "A window's length must be a positive multiple of its slide."
            )

    def first_end(self, seconds: ColumnOrName) -> Column:
        """Return the end of the earliest window containing the given time."""
        return floor_to(seconds, self.slide_s) + self.slide_s

    def ends(self, seconds: ColumnOrName) -> list[Column]:
        """Return the ends of all windows containing the given time, in ascending order."""
        first_end = self.first_end(seconds)
        return [first_end + offset for offset in range(0, self.length_s, self.slide_s)]

    def starts(self, seconds: ColumnOrName) -> Column:
        """Return an array of start timestamps for all windows containing the given time."""
        return array(
            *(timestamp_seconds(end - self.length_s) for end in self.ends(seconds))
        )

    def closed_count(self, seconds: ColumnOrName, watermark_s: Column) -> Column:
        """Count the windows containing the given time that the watermark has closed.

        Returns 0 if the watermark is null.
        """
        closed_flags = (
            when(end <= watermark_s, 1).otherwise(0) for end in self.ends(seconds)
        )
        return reduce(operator.add, closed_flags)


HOURLY = TimeWindows(HOUR, HOUR)
SLIDING = TimeWindows(15 * MINUTE, 5 * MINUTE)
SLIDING_HOUR = TimeWindows(HOUR, 5 * MINUTE)


def computed_at(window_end: ColumnOrName = "window_end") -> Column:
    """Return a window's feature store label: its last second as a timestamp string."""
    return time_text(as_column(window_end) - 1)


def parse_window_end(label: ColumnOrName = "computed_at") -> Column:
    """Parse a ``computed_at`` label into the exclusive window end, or null if it is invalid."""
    return epoch_seconds(label) + 1
