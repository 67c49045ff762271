"""Tests for parsing, money, calendar and hour column expressions."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import micros, table, utc
from tests.comparing import collect_rows
from tillhouse.functions import calendar, money, parsing, text
from tillhouse.functions.columns import floor_div
from tillhouse.session import session_settings


def applied(spark, column_fn, data_type, values) -> dict:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(values, (row[0] for row in collect_rows(df.select(column_fn("value")))))
    )


TIMESTAMP_CASES = {
    "2025-01-05": micros("2025-01-05"),
    " 2025-01-05 10:00:00 ": micros("2025-01-05T10:00"),
    "2025-01-05T10:00:00.25Z": micros("2025-01-05T10:00:00.25"),
    "2025-01-31T23:00:00-03:00": micros("2025-02-01T02:00"),
    "2025-01-05 10:30": micros("2025-01-05T10:30"),
    "2024-03-10 02:30:00": micros("2024-03-10T02:30"),
    **dict.fromkeys(
        ["", "n/a", "2025-02-30", "31/01/2025", "10:30:00", "2025-01-05 25:00", None]
    ),
}
AMOUNT_CASES = {
    **{
        "12.50": 12.5,
        "+12.5": 12.5,
        "1.25E+01": 12.5,
        " -3 ": -3.0,
        ".5": 0.5,
        "5.": 5.0,
    },
    **dict.fromkeys(["", "12,50", "$5", "12d", "0x10", "NaN", "1e999", "１２", None]),
}
COUNT_CASES = {
    **{"3": 3, "03": 3, "2.7": 2, "-1.7": -1, "-.9": 0, "2147483647.9": 2147483647},
    **{"0.99999999999999999999": 0},
    **dict.fromkeys(["", "3x", "2147483648", "1e2", ".", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, expected",
    [
        (parsing.parse_instant, TIMESTAMP_CASES),
        (parsing.parse_amount, AMOUNT_CASES),
        (parsing.parse_count, COUNT_CASES),
    ],
)
def test_malformed_input_parses_to_null(spark, parse, expected, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert applied(spark, parse, "string", list(expected)) == expected


def test_sums_are_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**9), 10**11)) / 100 for _ in range(2000)]
    df = table(spark, "amount double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        total = df.repartition(num_partitions).agg(money.exact_sum("amount")).first()[0]
        assert total == float(sum(amounts))


def test_sums_preserve_fractional_cents(spark):
    df = table(spark, "amount double", [(0.004,), (0.004,), (None,)])
    assert df.agg(money.exact_sum("amount"), money.money_sum("amount")).first() == (
        0.008,
        Decimal("0.01"),
    )


def test_money_sums_are_exact_beyond_double_precision(spark):
    df = table(spark, "amount double", [(9999999999.99,)] * 1001)
    total = df.agg(money.money_sum("amount", F.lit(99))).first()[0]
    assert total == Decimal("9999999999.99") * 1001 * 99
    assert df.agg(money.money_sum("amount", F.lit(10**6))).first()[0] is None


def test_means_round_exact_halves_away_from_zero(spark):
    df = table(
        spark, "total double, n int", [(2.01, 2), (-2.01, 2), (3.01, 3), (None, 0)]
    )
    means_df = df.select(money.rounded_mean("total", "n"))
    assert collect_rows(means_df) == [(1.01,), (-1.01,), (1.0,), (None,)]


def test_labels_use_utc_regardless_of_session_time_zone(spark):
    def format_labels(value):
        hour = calendar.hour_label(calendar.utc_hour(value))
        return F.concat_ws(" ", calendar.year_month(value), hour)

    expected = {
        utc("2024-03-01"): "2024-03 0000",
        utc("2024-02-29T23:59:59.999999"): "2024-02 2300",
        utc("1969-12-31T09:31"): "1969-12 0900",
    }
    assert applied(spark, format_labels, "timestamp", list(expected)) == expected


def test_floor_div_rounds_down_exactly(spark):
    numbers = [-7, -1, 0, 7, 2**62 + 1]
    quotients = applied(spark, lambda value: floor_div(value, 3), "bigint", numbers)
    assert quotients == {number: number // 3 for number in numbers}


def test_name_normalization_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {" CAFÉ ": "cafÉ", "A\t": "a\t", "  ": None, None: None}
    assert applied(spark, text.plain_name, "string", list(expected)) == expected
