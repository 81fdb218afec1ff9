"""Validation and parsing for string fields in the logs, which are never trimmed or case-folded."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from featuretide.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def all_non_empty(*names: str) -> Column:
    """Check that all columns are non-null and non-empty. The result is never null."""
    return reduce(
        operator.and_, (col(name).isNotNull() & (col(name) != "") for name in names)
    )


def as_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1.0d`` and hexadecimal.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
