"""Build the eight report tables directly from the raw files, bypassing the stored layers."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.layers import RawInputs
from tillhouse.jobs.summaries import compute_control_totals
from tillhouse.plans import report
from tillhouse.plans.gold import CELL_GRAIN, MERCHANT_GRAIN, MONTH_AND_CITY
from tillhouse.plans.sales import RawSales, Sales, AggregatedSales
from tillhouse.session import run_concurrently
from tillhouse.sources.files import validate_paths
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import store_concurrently


class ReportSection(NamedTuple):
    """A report section's control total column and the sort applied on read."""

    measure: str
    in_order: Callable[[DataFrame], DataFrame]


def _order_by_asc(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.orderBy(*columns)


SECTIONS = {
    "report_top_merchants": ReportSection(
        "purchase_total", _order_by_asc(*MONTH_AND_CITY, "rank")
    ),
    "report_average_sale": ReportSection("avg_purchase_amount", report.by_average_sale),
    "report_peak_hours": ReportSection(
        "total_sales", _order_by_asc("category", "rank")
    ),
    "report_merchant_popularity": ReportSection("tx_count", report.by_popularity),
    "report_sales_cells": ReportSection("sales_amount", _order_by_asc(*CELL_GRAIN)),
    "top_cities": ReportSection("total_sales", report.by_city_sales),
    "monthly_trend": ReportSection("sales_amount", _order_by_asc("year_month")),
    "hourly_activity": ReportSection("total_sales_count", _order_by_asc("hour_int")),
}


def write_report(spark: SparkSession, inputs: RawInputs, report_path: str) -> None:
    """Overwrite each section's Parquet directory. Purchases are scanned twice, not eight times."""
    validate_paths(spark, inputs.paths, {"report": report_path})
    sales = RawSales(*inputs.read(spark))
    run_concurrently(
        spark,
        [
            lambda: store_concurrently(_build_merchant_sections(sales), report_path),
            lambda: store_concurrently(_build_cell_sections(sales), report_path),
        ],
    )


def read_section(spark: SparkSession, report_path: str, name: str) -> DataFrame:
    """Read a full report section in its configured sort order."""
    return SECTIONS[name].in_order(spark.read.parquet(f"{report_path}/{name}"))


def summarize_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Return the row count and control total of each stored section."""
    sections = {
        name: (partial(read_section, spark, report_path, name), section.measure)
        for name, section in SECTIONS.items()
    }
    return compute_control_totals(spark, "section", sections)


def _build_merchant_sections(sales: Sales) -> dict[str, DataFrame]:
    placeholder_cols = {"installment_total": F.lit(None).cast("bigint")}
    pruned_totals = (
        sales.by(*MERCHANT_GRAIN).drop("amount").withColumns(placeholder_cols)
    )
    totals = AggregatedSales(materialize(pruned_totals, "merchant-totals"))
    return {
        "report_top_merchants": report.top_merchants(totals),
        "report_average_sale": report.average_sale(totals),
        "report_merchant_popularity": report.merchant_popularity(totals),
    }


def _build_cell_sections(sales: Sales) -> dict[str, DataFrame]:
    totals = materialize(sales.by(*CELL_GRAIN), "cell-totals")
    cells = report.to_sales_cells(totals)
    return {
        "report_peak_hours": report.peak_hours(AggregatedSales(totals)),
        "report_sales_cells": cells,
        "top_cities": report.top_cities(cells),
        "monthly_trend": report.monthly_trend(cells),
        "hourly_activity": report.hourly_activity(cells),
    }
