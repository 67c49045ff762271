"""Gold layer aggregations that answer the five business questions.

Merchants are grouped by name, so ids that share a name count as one. Null keys form groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.sales import Sales, AggregatedSales, split_amount
from tillhouse.sources.scratch import materialize

MONTH_AND_CITY = ("year_month", "city_id")

# Aggregates at these two grains answer all five questions.
MERCHANT_GRAIN = ("year_month", "state_id", "city_id", "category", "merchant_name")
CELL_GRAIN = ("city_id", "category", "year_month", "hour")

# Column order of the two tables partitioned by month. Partitioning moves ``year_month`` to the end.
TOP_MERCHANT_COLUMNS = (
    *MONTH_AND_CITY,
    "merchant_name",
    "purchase_total",
    "sales_count",
    "rank",
)
CELL_COLUMNS = (*CELL_GRAIN, "sales_amount", "sales_count", "avg_installments")


def top_merchants(sales: Sales, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchants by sales in each month and city (question 1)."""
    totals = sales.by(*MONTH_AND_CITY, "merchant_name").withColumnsRenamed(
        {"amount": "purchase_total", "tx_count": "sales_count"}
    )
    ranked = top_k_per_group(
        totals, MONTH_AND_CITY, "purchase_total", "merchant_name", k
    )
    return ranked.select(*TOP_MERCHANT_COLUMNS)


def average_sale(sales: Sales) -> DataFrame:
    """Return the average sale per merchant and state, in descending order (question 2)."""
    avg_amount = F.try_divide("amount", "amount_count").alias("avg_amount")
    averages = sales.by("merchant_name", "state_id").select(
        "merchant_name", "state_id", avg_amount
    )
    return averages.orderBy(
        F.desc_nulls_last("avg_amount"), "merchant_name", "state_id"
    )


def peak_hours(sales: Sales, k: int = 3) -> DataFrame:
    """Return the top ``k`` hours of the day by sales in each category (question 3)."""
    total = F.col("amount").alias("total_sales")
    totals = sales.by("category", "hour").select("category", "hour", total)
    return top_k_per_group(totals, ["category"], "total_sales", "hour", k)


def category_share(sales: Sales) -> DataFrame:
    """Return each category's share of its city's transactions, excluding null cities."""
    counts = sales.by("city_id", "category").filter(F.isnotnull("city_id"))
    return counts.select(
        "city_id",
        "category",
        F.col("tx_count").alias("category_tx_count"),
        F.sum("tx_count").over(Window.partitionBy("city_id")).alias("city_tx_total"),
    ).withColumn("category_share", F.col("category_tx_count") / F.col("city_tx_total"))


def merchant_popularity(sales: Sales) -> DataFrame:
    """Count transactions per merchant, city and category, and add the category share (question 4).

    Purchases without a city are counted but get a null share. The shares are materialized first, so
    that their size is known, and are then broadcast if they fit.
    """
    keys = ("city_id", "category", "merchant_name")
    shares = materialize(category_share(sales), "category-shares")
    return lookup_join(
        sales.by(*keys).select(*keys, "tx_count"), shares, keys[:2], match_nulls=True
    )


def sales_cells(sales: Sales) -> DataFrame:
    """Return sales, count and mean installments per city, category, month and hour (question 5)."""
    return to_sales_cells(sales.by(*CELL_GRAIN))


def to_sales_cells(totals: DataFrame) -> DataFrame:
    """Project totals that are already at ``CELL_GRAIN`` to the :func:`sales_cells` schema."""
    return totals.select(
        *CELL_GRAIN,
        F.col("amount").alias("sales_amount"),
        F.col("tx_count").alias("sales_count"),
        (F.col("installment_total") / F.col("tx_count")).alias("avg_installments"),
    )


def cells_to_sales(cells: DataFrame) -> Sales:
    """Convert stored cells to ``Sales`` at their grain. ``amount_count`` isn't stored, so is null."""
    measures = {
        **split_amount("sales_amount"),
        "tx_count": F.col("sales_count"),
        "amount_count": F.lit(None).cast("bigint"),
        "installment_total": F.rint(F.col("avg_installments") * F.col("sales_count")),
    }
    return AggregatedSales(cells.withColumns(measures))
