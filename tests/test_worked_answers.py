"""Test report sections, trends and audits against hand-computed results on small datasets."""

from decimal import Decimal

import pytest

from tests.builders import merchants, purchases
from tests.comparing import assert_same_rows
from tillhouse.insights import trends
from tillhouse.merchants import audits
from tillhouse.plans import report
from tillhouse.plans.sales import RawSales
from tillhouse.quality import values


def make_sale(merchant_id, purchase_date, amount, **overrides):
    base_fields = {
        "merchant_id": merchant_id,
        "purchase_date": purchase_date,
        "purchase_amount": amount,
    }
    return {**base_fields, **overrides}


def wrap_cell_section(section):
    return lambda sales: section(report.sales_cells(sales))


# A and B tie at 2.01 in city 1, as do their hourly totals. The averages for A and C end in half
# a cent, which exercises rounding.
REPORT_SALES = [
    make_sale("A", "2024-01-01T09:00", "1.00", installments=1),
    make_sale("A", "2024-01-02T09:59", "1.01", installments=2),
    make_sale("B", "2024-01-03T08:00", "2.01"),
    make_sale("C", None, "-1.00", city_id=None),
    make_sale("C", None, "-1.01", city_id=None),
    make_sale("C", None, None, city_id=None, installments=1),
]
EACH = Decimal("2.01")
BOTH = Decimal("4.02")
REFUNDED = Decimal("-2.01")
SECTION_CASES = {
    "top merchants": (
        report.top_merchants,
        [
            ("A", "2024-01", 1, 2.01, 1),
            ("B", "2024-01", 1, 2.01, 2),
            ("C", None, None, -2.01, 1),
        ],
    ),
    "average sale": (
        report.average_sale,
        [("B", 7, 2.01), ("A", 7, 1.01), ("C", 7, -1.01)],
    ),
    "peak hours": (
        report.peak_hours,
        [
            ("food", "0800", EACH, 1),
            ("food", "0900", EACH, 2),
            ("food", None, REFUNDED, 3),
        ],
    ),
    "popularity": (
        report.merchant_popularity,
        [
            (None, "food", "C", 3, None, None, None),
            (1, "food", "A", 2, 3, 3, 1.0),
            (1, "food", "B", 1, 3, 3, 1.0),
        ],
    ),
    "cells": (
        report.sales_cells,
        [
            (1, "food", "2024-01", "0900", EACH, 2, 1.5),
            (1, "food", "2024-01", "0800", EACH, 1, 0.0),
            (None, "food", None, None, REFUNDED, 3, 0.33),
        ],
    ),
    "cities": (wrap_cell_section(report.top_cities), [(1, BOTH), (None, REFUNDED)]),
    "months": (
        wrap_cell_section(report.monthly_trend),
        [("2024-01", BOTH), (None, REFUNDED)],
    ),
    "hours": (
        wrap_cell_section(report.hourly_activity),
        [(8, 1, EACH), (9, 2, EACH), (None, 3, REFUNDED)],
    ),
}

# A ranks first in January and wins the tie-break in February. March has no sales, and B ranks
# first in April. The three dates fall on a Monday, a Thursday and a Monday.
MONTHLY_SALES = [
    make_sale("A", "2024-01-01", 30),
    make_sale("B", "2024-01-01", 10),
    make_sale("A", "2024-02-01", 10),
    make_sale("B", "2024-02-01", 10, state_id=8),
    make_sale("B", "2024-04-01", 25, state_id=None),
    make_sale("C", "2024-04-01", 5),
    make_sale(None, None, 99, city_id=None, state_id=None),
]


@pytest.fixture
def monthly(spark):
    return purchases(spark, *MONTHLY_SALES)


@pytest.fixture
def dated_sales(spark):
    return RawSales(purchases(spark, *MONTHLY_SALES[:-1]), merchants(spark))


@pytest.mark.parametrize("name", SECTION_CASES)
def test_report_sections(spark, name):
    section, expected = SECTION_CASES[name]
    assert_same_rows(
        section(RawSales(purchases(spark, *REPORT_SALES), merchants(spark))), expected
    )


def test_seasonality(monthly):
    assert_same_rows(
        trends.seasonality(monthly),
        [
            ("food", 1, 40.0, 4 / 3, True),
            ("food", 2, 20.0, 2 / 3, False),
            ("food", 4, 30.0, 1.0, False),
        ],
    )


def test_weekday_pattern(monthly):
    assert_same_rows(
        trends.weekday_pattern(monthly),
        [("food", 1, 35.0, 35 / 27.5, True), ("food", 4, 20.0, 20 / 27.5, False)],
    )


def test_monthly_growth_includes_months_without_sales(monthly):
    assert_same_rows(
        trends.monthly_growth(monthly),
        [
            (1, "2024-01", 40.0, None, None, 40.0),
            (1, "2024-02", 20.0, -0.5, None, 30.0),
            (1, "2024-03", 0.0, -1.0, None, 20.0),
            (1, "2024-04", 30.0, None, None, 50 / 3),
        ],
    )


def test_cohorts(monthly):
    assert_same_rows(
        trends.merchant_cohorts(monthly),
        [
            ("2024-01", 0, 2, 2, 1.0, 40.0, 20.0),
            ("2024-01", 1, 2, 2, 1.0, 20.0, 10.0),
            ("2024-01", 3, 2, 1, 0.5, 25.0, 25.0),
            ("2024-04", 0, 1, 1, 1.0, 5.0, 5.0),
        ],
    )


def test_detects_city_state_conflicts(monthly):
    assert_same_rows(
        values.find_city_state_conflicts(monthly), [(1, 8, 1, 10.0, 7, 0.2)]
    )


def test_detects_outliers_exceeding_ten_times_baseline_amount(spark):
    amounts = ["100.01", "-100.01", "100.00", *["10.00"] * 200]
    purchases_df = purchases(
        spark, *({"purchase_amount": amount} for amount in amounts)
    )
    assert_same_rows(
        values.find_amount_outliers(purchases_df),
        [(1, "M1", "food", 100.01, 10.0), (2, "M1", "food", -100.01, 10.0)],
    )


def test_merchant_id_is_repairable_only_with_unique_match(spark):
    purchases_df = purchases(
        spark, *({"merchant_id": raw_id} for raw_id in ("m1 ", "m1 ", "M1", " x", None))
    )
    merchants_df = merchants(spark, ("M1", "A"), ("M1", "B"), ("X", "C"), ("x", "D"))
    assert_same_rows(
        audits.find_repairable_ids(purchases_df, merchants_df), [("m1 ", "M1", 2, 20.0)]
    )
