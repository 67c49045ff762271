"""Per-group operators that use partial aggregation to avoid processing a group in a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, quoted
from tillhouse.operators.joins import SALT_COLUMN, join_matching_nulls, get_salt_count


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``version_cols`` for each key. Nulls sort lowest.

    The remaining columns break ties in schema order, so the result never depends on row order.
    ``aggregates`` are computed over all rows of the key, and add or replace columns.
    """
    other_cols = [
        name for name in rows.columns if name not in (*keys, *version_cols, *aggregates)
    ]
    latest_row = F.max(F.struct(*map(quoted, (*version_cols, *other_cols)))).alias(
        "_winner"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = (
        rows.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )
    return latest.select(*map(quoted, dict.fromkeys([*rows.columns, *aggregates])))


class GroupTotal(NamedTuple):
    """An aggregate ``function`` (sum, min or max) of ``value``, grouped by ``keys``."""

    function: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    keys: Sequence[str]


def with_group_totals(
    rows: DataFrame, spread_by: str, **totals: GroupTotal
) -> DataFrame:
    """Add group aggregates to every row without shuffling a whole group to one partition.

    Each group is salted by a hash of ``spread_by``, a column that varies within it. The window runs
    over one partial aggregate per salt bucket, and the results are joined back on keys and salt.
    """
    salted_keys = [
        *dict.fromkeys(key for total in totals.values() for key in total.keys),
        SALT_COLUMN,
    ]
    salt_count = get_salt_count(rows.sparkSession, per_partition=2)
    salted = rows.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(spread_by), salt_count))
    partial_totals = salted.groupBy(*salted_keys).agg(
        *(total.function(total.value).alias(name) for name, total in totals.items())
    )
    group_totals = partial_totals.withColumns(
        {
            name: total.function(name).over(Window.partitionBy(*total.keys))
            for name, total in totals.items()
        }
    )
    return join_matching_nulls(salted, group_totals, salted_keys, "left").drop(
        SALT_COLUMN
    )
