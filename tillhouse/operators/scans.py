"""Ordered window functions for groups of any size, up to the whole table.

A plain window sorts each group in one task. Here the rows are range-partitioned into evenly sized
blocks, so a large group spans many. The window runs within each block, and the values carried
across block boundaries come from a summary with one row per group and block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, zero_if_null
from tillhouse.sources.scratch import materialize

_GROUP = "_group"
_POSITION = "_position"
_BLOCK = "_block"


class Scan(NamedTuple):
    """A window function split into three steps so that it can be evaluated across blocks."""

    summary: Column
    """The partial aggregate for one block."""
    inherited: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry from the summaries and an ordered window over the group's blocks."""
    result: Callable[[Column, WindowSpec], Column]
    """Computes a row's value from its block's carry and an ordered window over the block's rows."""


def _cumulative_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> Scan:
    """Build a scan that sums ``value`` up to and including each row, treating nulls as 0."""
    return Scan(
        F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_preceding_frame(blocks)),
        lambda carry, rows: zero_if_null(carry)
        + zero_if_null(F.sum(value).over(_cumulative_frame(rows))),
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Build a scan that sums ``value`` over the whole group."""
    return Scan(
        F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_unbounded_frame(blocks)),
        lambda carry, rows: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(rows))
        ),
    )


def lag_value(value: ColumnOrName) -> Scan:
    """Build a scan for the previous row's ``value``, which is null for a group's first row."""
    return _build_offset_scan(value, F.max_by, F.lag)


def lead_value(value: ColumnOrName) -> Scan:
    """Build a scan for the next row's ``value``, which is null for a group's last row."""
    return _build_offset_scan(value, F.min_by, F.lead)


def _build_offset_scan(
    value: ColumnOrName, boundary_agg: Callable, shift: Callable
) -> Scan:
    def get_offset_value(carry: Column, rows: WindowSpec) -> Column:
        in_same_block = shift(_BLOCK).over(rows).isNotNull()
        return F.when(in_same_block, shift(value).over(rows)).otherwise(carry)

    return Scan(
        boundary_agg(value, _POSITION),
        lambda summary, blocks: shift(summary).over(blocks),
        get_offset_value,
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each group of ``keys`` in ascending ``order``.

    Nulls sort first, and null keys form groups. Without keys the whole table is one group.
    """
    keyed = rows.withColumns(
        {_GROUP: _to_struct(keys or [F.lit(0)]), _POSITION: _to_struct(order)}
    )
    # Range bounds come from a sample, so materialize the rows to ensure that both downstream plans
    # see the same blocks.
    partitioned = keyed.repartitionByRange(_GROUP, _POSITION)
    blocks = materialize(
        partitioned.withColumn(_BLOCK, F.spark_partition_id()), "blocks"
    )
    block_window = Window.partitionBy(_GROUP, _BLOCK).orderBy(_POSITION)
    results = [
        scan.result(F.col(f"_inherited_{name}"), block_window).alias(name)
        for name, scan in scans.items()
    ]
    return _with_block_carry(blocks, scans).select(*rows.columns, *results)


def _to_struct(columns: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(columns))
    )


def _with_block_carry(blocks: DataFrame, scans: dict[str, Scan]) -> DataFrame:
    if len(blocks.inputFiles()) <= 1:
        return blocks.withColumns({f"_inherited_{name}": F.lit(None) for name in scans})
    summaries = blocks.groupBy(_GROUP, _BLOCK).agg(
        *(scan.summary.alias(name) for name, scan in scans.items())
    )
    group_window = Window.partitionBy(_GROUP)
    carry_df = summaries.select(
        _GROUP,
        _BLOCK,
        F.count("*").over(group_window).alias("_block_count"),
        *(
            scan.inherited(F.col(name), group_window.orderBy(_BLOCK)).alias(
                f"_inherited_{name}"
            )
            for name, scan in scans.items()
        ),
    )
    return blocks.join(
        carry_df.filter(F.col("_block_count") > 1), [_GROUP, _BLOCK], "left"
    )
