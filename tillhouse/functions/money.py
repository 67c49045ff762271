"""Monetary arithmetic that is exact to the cent, regardless of row order.

The layers store amounts as doubles. Summing them directly makes the last digits, and therefore
ranking ties, depend on partitioning. Decimals avoid this but aggregate several times slower.
Instead, each amount is split into whole units and remaining cents, which doubles sum without
error up to 2**53 units. The cents are integral unless the amount has more than two decimal places.

A total is the double nearest to its exact value. Above 2**46 a double loses cent precision, so
totals that will be re-aggregated should be kept as separate units and cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, weighted_sum

MONEY_TYPE = "decimal(20,2)"


def _split(amount: ColumnOrName) -> tuple[Column, Column]:
    value = as_column(amount).cast("double")
    cents = F.rint(value * 100)
    return cents, value - cents / 100


def split_units_and_cents(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into units and cents, each of which sums exactly across aggregation stages."""
    value = as_column(amount).cast("double")
    units = F.rint(value)
    cents = (value - units) * 100
    return units, F.when(_split(value)[1] == 0, F.rint(cents)).otherwise(cents)


def parts_to_double(units: ColumnOrName, cents: ColumnOrName) -> Column:
    """Combine units and cents into the nearest double."""
    units, cents = as_column(units), as_column(cents)
    return F.when(F.abs(units) < 2**46, (units * 100 + cents) / 100).otherwise(
        units + cents / 100
    )


def parts_to_decimal(units: ColumnOrName, cents: ColumnOrName) -> Column:
    """Combine units and cents into a decimal with two places, or null on overflow."""
    cents_as_units = (as_column(cents) / 100).try_cast("decimal(32,8)")
    return (as_column(units).try_cast("decimal(24,0)") + cents_as_units).try_cast(
        MONEY_TYPE
    )


def exact_sum(amount: ColumnOrName, weight: Column | None = None) -> Column:
    """Return the optionally weighted sum of amounts as a double, or null if there are no values."""
    return parts_to_double(
        *(weighted_sum(part, weight) for part in split_units_and_cents(amount))
    )


def money_sum(amount: ColumnOrName, weight: Column | None = None) -> Column:
    """Sum like :func:`exact_sum`, but return a decimal with two places, or null on overflow."""
    return parts_to_decimal(
        *(weighted_sum(part, weight) for part in split_units_and_cents(amount))
    )


def exact_multiply(amount: ColumnOrName, factor: Column | int) -> Column:
    """Multiply an amount by an integer exactly: 0.10 * 3 is 0.30, not 0.30000000000000004."""
    cents, remainder = _split(amount)
    return cents * factor / 100 + remainder * factor


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents as a double, integral for amounts with up to two decimal places."""
    cents, remainder = _split(amount)
    return cents + remainder * 100


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` to two places, ties away from zero. Return null if the count is 0."""
    return F.round(F.try_divide(to_cents(total), count)) / 100
