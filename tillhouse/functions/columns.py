"""Column helpers shared by the other expression modules and the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote an externally supplied identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def weighted_sum(value: ColumnOrName, weight: Column | None) -> Column:
    """Sum ``value * weight`` over a group, or just ``value`` if ``weight`` is None."""
    return F.sum(value if weight is None else as_column(value) * weight)


def sum_where(count: ColumnOrName, condition: Column) -> Column:
    """Sum a count column over the rows that match a condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(count))))
