"""Cleaning steps, Gold tables and report sections, computed directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import cleaning, gold, report
from tillhouse.plans.sales import read_sales
from tillhouse.sources.tables import Tables


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's date and numeric columns and fill in default values."""
    return cleaning.normalize(Tables(spark, data_dir).feed)


def enrich_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows (cleaned purchases with merchant names) without writing the layer."""
    tables = Tables(spark, data_dir)
    return cleaning.to_bronze(tables.transactions, tables.merchants)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows (Bronze plus month, hour and installment flag) without writing a layer."""
    tables = Tables(spark, data_dir)
    return cleaning.to_silver(tables.transactions, tables.merchants)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by sales for each month and city."""
    return gold.top_merchants(read_sales(spark, data_dir))


def average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sale amount per merchant and state, in descending order."""
    return gold.average_sale(read_sales(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours of the day by sales for each category."""
    return gold.peak_hours(read_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of transactions per city."""
    return gold.category_share(read_sales(spark, data_dir))


def merchant_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per merchant, city and category, with the category's share of the city."""
    return gold.merchant_popularity(read_sales(spark, data_dir))


def sales_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, count and average installments per city, category, month and hour."""
    return gold.sales_cells(read_sales(spark, data_dir))


def report_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants per month and city, ranked by sales rounded to cents."""
    return report.top_merchants(read_sales(spark, data_dir))


def report_average_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sale per merchant and state, rounded to cents, in descending order."""
    return report.average_sale(read_sales(spark, data_dir))


def report_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hours by sales for each category, with decimal totals."""
    return report.peak_hours(read_sales(spark, data_dir))


def report_merchant_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts per merchant, city and category, in descending order."""
    return report.merchant_popularity(read_sales(spark, data_dir))


def report_popularity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 combinations of merchant, city and category by transaction count."""
    return report.preview_popularity(
        gold.merchant_popularity(read_sales(spark, data_dir))
    )


def report_sales_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales cells with decimal totals and rounded average installments."""
    return report.sales_cells(read_sales(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by total sales."""
    return report.top_cities(_aggregate_cells_by("city_id", spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales in chronological order."""
    return report.monthly_trend(_aggregate_cells_by("year_month", spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and sales per hour of the day."""
    return report.hourly_activity(_aggregate_cells_by("hour", spark, data_dir))


def _aggregate_cells_by(key: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by ``key`` only. Amounts are whole cents, so this cheaper grain sums the same."""
    return report.sales_cells(read_sales(spark, data_dir), [key])
