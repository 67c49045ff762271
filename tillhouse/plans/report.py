"""Business report sections: the Gold queries, rounded and sorted for presentation.

Values are rounded before ranking and sorting, so the order matches the displayed figures. The city,
month and hour sections sum cells that are already rounded, so totals reconcile across sections.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import parse_hour_label
from tillhouse.functions.money import parts_to_decimal, rounded_mean
from tillhouse.operators.ranking import ranking_order, top_k_per_group
from tillhouse.plans import gold
from tillhouse.plans.sales import AMOUNT_PARTS, Sales

PREVIEW_ROWS = 40


def top_merchants(sales: Sales, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchants per month and city, ranked by sales rounded to cents."""
    keys = ("merchant_name", *gold.MONTH_AND_CITY)
    totals = sales.by(*keys).select(*keys, F.round("amount", 2).alias("purchase_total"))
    return top_k_per_group(
        totals, gold.MONTH_AND_CITY, "purchase_total", "merchant_name", k
    )


def average_sale(sales: Sales) -> DataFrame:
    """Return the average sale per merchant and state, rounded to cents, in descending order."""
    mean = rounded_mean("amount", "amount_count").alias("avg_purchase_amount")
    means = sales.by("merchant_name", "state_id").select(
        "merchant_name", "state_id", mean
    )
    return by_average_sale(means)


def by_average_sale(means: DataFrame) -> DataFrame:
    """Apply the sort order of :func:`average_sale`."""
    return means.orderBy(
        F.desc_nulls_last("avg_purchase_amount"), "merchant_name", "state_id"
    )


def peak_hours(sales: Sales, k: int = 3) -> DataFrame:
    """Return the top ``k`` hours by sales for each category, with decimal totals."""
    total = parts_to_decimal(*AMOUNT_PARTS).alias("total_sales")
    totals = sales.by("category", "hour").select("category", "hour", total)
    return top_k_per_group(totals, ["category"], "total_sales", "hour", k)


def merchant_popularity(sales: Sales) -> DataFrame:
    """Return transaction counts per merchant, city and category, in descending order."""
    return by_popularity(gold.merchant_popularity(sales))


def by_popularity(popularity: DataFrame) -> DataFrame:
    """Apply the sort order of :func:`merchant_popularity`.

    Most merchants have only one purchase in a city. Using the merchant name as a tiebreaker avoids
    skewed sort partitions and makes the preview deterministic.
    """
    return popularity.orderBy(
        F.desc("tx_count"),
        "city_id",
        F.desc("category_share"),
        "merchant_name",
        "category",
    )


def preview_popularity(
    popularity: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows of the popularity section, as printed in the report."""
    return by_popularity(popularity).limit(num_rows)


def sales_cells(sales: Sales, grain: Sequence[str] = gold.CELL_GRAIN) -> DataFrame:
    """Return decimal sales totals, counts and rounded average installments at ``grain``."""
    return to_sales_cells(sales.by(*grain), grain)


def to_sales_cells(
    totals: DataFrame, grain: Sequence[str] = gold.CELL_GRAIN
) -> DataFrame:
    """Select the :func:`sales_cells` columns from totals already aggregated to ``grain``."""
    return totals.select(
        *grain,
        parts_to_decimal(*AMOUNT_PARTS).alias("sales_amount"),
        F.col("tx_count").alias("sales_count"),
        rounded_mean("installment_total", "tx_count").alias("avg_installments"),
    )


def top_cities(cells: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by sales, in descending order."""
    totals = cells.groupBy("city_id").agg(F.sum("sales_amount").alias("total_sales"))
    return by_city_sales(totals).limit(k)


def by_city_sales(totals: DataFrame) -> DataFrame:
    """Apply the sort order of :func:`top_cities`."""
    return totals.orderBy(*ranking_order("total_sales", "city_id"))


def monthly_trend(cells: DataFrame) -> DataFrame:
    """Return monthly sales in chronological order for the line chart."""
    totals = cells.groupBy("year_month").agg(
        F.sum("sales_amount").alias("sales_amount")
    )
    return totals.orderBy("year_month")


def hourly_activity(cells: DataFrame) -> DataFrame:
    """Return transaction counts and sales per hour of the day for the bar chart."""
    totals = cells.groupBy(parse_hour_label("hour").alias("hour_int")).agg(
        F.sum("sales_count").alias("total_sales_count"),
        F.sum("sales_amount").alias("total_sales_amount"),
    )
    return totals.orderBy("hour_int")
