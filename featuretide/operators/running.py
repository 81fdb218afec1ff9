"""Running aggregates over groups that are too large for one task.

A window partitioned by, say, log partition sorts the whole partition in one task. This module uses
a hierarchical prefix scan instead: the ordered rows are split into blocks, a window runs within
each block, the block totals are scanned recursively, and the aggregate of all preceding blocks is
joined back to each block's rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, struct

from featuretide.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_zero,
    int_divide,
)
from featuretide.session import checkpointed


@dataclass(frozen=True)
class BlockedOrder:
    """The row ordering within each group, and how it is split into blocks.

    ``by`` lists the grouping columns, which must not be null; wrap nullable ones in a struct.
    ``blocks`` go from finest to coarsest, and each must be non-decreasing in ``position``.
    """

    by: Sequence[str]
    position: Column
    blocks: Sequence[Column]

    @classmethod
    def of_integers(
        cls, by: Sequence[str], position: ColumnOrName, *block_sizes: int
    ) -> "BlockedOrder":
        """Split an integer position into blocks of each size; each size must divide the next."""
        return cls(
            by,
            as_column(position),
            [int_divide(position, size) for size in block_sizes],
        )


@dataclass(frozen=True)
class _RunningAggregate:
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


_MAX = _RunningAggregate(F.max, greatest)
_SUM = _RunningAggregate(
    F.sum, lambda in_block, prefix: null_to_zero(in_block) + null_to_zero(prefix)
)


def running_max(df: DataFrame, order: BlockedOrder, **values: Column) -> DataFrame:
    """Add the running maximum of each value, including the current row."""
    return _with_running_aggregate(df, order, values, _MAX, inclusive=True)


def preceding_max(df: DataFrame, order: BlockedOrder, **values: Column) -> DataFrame:
    """Add the maximum of each value over all preceding rows; null for a group's first row."""
    return _with_running_aggregate(df, order, values, _MAX, inclusive=False)


def running_sum(df: DataFrame, order: BlockedOrder, **values: Column) -> DataFrame:
    """Add the running sum of each value, including the current row."""
    return _with_running_aggregate(df, order, values, _SUM, inclusive=True)


def with_previous(df: DataFrame, order: BlockedOrder, *cols: str) -> DataFrame:
    """Add ``previous``: a struct of ``cols`` lagged by one row; null for a group's first row."""
    return preceding_max(
        df, order, previous=struct(order.position.alias("position"), *cols)
    )


def _with_running_aggregate(
    df: DataFrame,
    order: BlockedOrder,
    values: dict[str, Column],
    aggregator: _RunningAggregate,
    inclusive: bool,
) -> DataFrame:
    levels = {
        f"_level_{i}": level for i, level in enumerate([order.position, *order.blocks])
    }
    prepared = df.withColumns({**levels, **values})
    return _scan(
        prepared, order.by, list(levels), list(values), aggregator, inclusive
    ).drop(*levels)


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    level_cols: Sequence[str],
    value_cols: Sequence[str],
    aggregator: _RunningAggregate,
    inclusive: bool,
) -> DataFrame:
    order_col, *block_cols = level_cols
    partition_cols = [*group_cols, *block_cols]
    window_spec = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    in_block = df.withColumns(
        {name: aggregator.aggregate(name).over(window_spec) for name in value_cols}
    )
    if not block_cols:
        return in_block

    totals = df.groupBy(*partition_cols).agg(
        *(aggregator.aggregate(name).alias(name) for name in value_cols)
    )
    if len(block_cols) > 1:
        # The next level reads the totals twice, so checkpoint them to avoid two more input scans.
        totals = checkpointed(totals)
    prefix_cols = {name: f"_before_{name}" for name in value_cols}
    prefixes = _scan(
        totals, group_cols, block_cols, value_cols, aggregator, inclusive=False
    ).withColumnsRenamed(prefix_cols)
    return (
        in_block.join(prefixes, partition_cols, "left")
        .withColumns(
            {
                name: aggregator.combine(name, prefix_col)
                for name, prefix_col in prefix_cols.items()
            }
        )
        .drop(*prefix_cols.values())
    )
