"""Parse dates and numbers from strings. Invalid input returns null, regardless of ANSI mode.

A regex guards each cast because Spark's casts are too permissive for payment data: they accept
``12d`` as a double, and ``10:30:00`` as a timestamp on whichever day the job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r" ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)"
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?\d+)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with optional time, fraction and offset (defaults: midnight, UTC)."""
    text = F.trim(text)
    with_timezone = (
        F.when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(_is_full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    # Add missing seconds, since Spark only accepts a time zone after the seconds field.
    with_seconds = F.regexp_replace(with_timezone, r"([ T]\d\d?:\d\d)(?!:)", "$1:00")
    return F.coalesce(
        with_timezone.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse an ISO date with no time component."""
    text = F.trim(text)
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    text = F.lower(F.trim(text))
    return F.when(text.isin("true", "false"), text == "true")


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer, returning null on 64-bit overflow."""
    text = F.trim(text)
    return F.when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent as a finite double."""
    text = F.trim(text)
    amount = text.try_cast("double")
    return F.when(
        _is_full_match(text, _NUMBER_PATTERN + _EXPONENT_PATTERN)
        & (F.abs(amount) < float("inf")),
        amount,
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a decimal and truncate toward zero (``2.7`` is 2), returning null on 32-bit overflow."""
    text = F.trim(text)
    integer_part = F.substring_index(text, ".", 1)
    count = F.when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return F.when(_is_full_match(text, _NUMBER_PATTERN), count)
