"""Column expressions for UTC dates, months and hours.

Everything is derived from seconds since the epoch, so neither the session's nor the machine's time
zone can move a purchase into another month or hour.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
MONTHS_PER_YEAR = 12
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY

_EPOCH = date(1970, 1, 1)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return the datetime for midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed between two timestamps.

    Subtracting them directly would be affected by daylight saving time in the session time zone.
    """
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_day_start(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month, a cheaper grouping key than its label."""
    return F.trunc(utc_day(instant), "month")


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def to_epoch_month(day: ColumnOrName) -> Column:
    """Convert a date to the number of months since January 1970."""
    return (F.year(day) - _EPOCH.year) * MONTHS_PER_YEAR + F.month(day) - 1


def from_epoch_month(epoch_month: ColumnOrName) -> Column:
    """Return the first day of the given epoch month (see :func:`to_epoch_month`)."""
    return F.add_months(F.lit(_EPOCH.isoformat()).cast("date"), epoch_month)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2024-03``."""
    return F.date_format(day, "yyyy-MM")


def year_month(instant: ColumnOrName) -> Column:
    """Format a timestamp's UTC month as ``yyyy-MM``, e.g. ``2024-03``."""
    return month_label(utc_day(instant))


def parse_month_label(label: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM`` label into the first day of that month."""
    return as_column(label).cast("date")


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as a label from ``0000`` to ``2300``."""
    return F.lpad((as_column(hour) * 100).cast("string"), 4, "0")


def parse_hour_label(label: ColumnOrName) -> Column:
    """Parse an hour label into an integer: ``0000`` is 0 and ``1000`` is 10."""
    return F.substring(label, 1, 2).cast("int")
