"""Entry points that run the analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.insights import cities, demand, estimates, importance, trends
from tillhouse.insights.refunds import settle_refunds
from tillhouse.plans.sales import read_sales
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import Tables, store


def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between city and category, overall and per month."""
    return cities.category_association(Tables(spark, data_dir).transactions)


def city_category_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three categories by transaction count, with lift over all cities."""
    return cities.top_categories_by_city(read_sales(spark, data_dir))


def city_sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's sales, merchant density, ticket size, concentration and category mix."""
    return cities.sales_factors(Tables(spark, data_dir).transactions)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and active merchants overall, by state, by city and by category within city."""
    return cities.compute_subtotals(Tables(spark, data_dir).transactions)


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-of-year seasonality for each category."""
    return trends.seasonality(Tables(spark, data_dir).transactions)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-of-week seasonality for each category."""
    return trends.weekday_pattern(Tables(spark, data_dir).transactions)


def city_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly sales with month-over-month and year-over-year growth."""
    return trends.monthly_growth(Tables(spark, data_dir).transactions)


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each city's daily transaction count against its previous four weeks."""
    return trends.detect_daily_anomalies(Tables(spark, data_dir).transactions)


def new_merchant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and sales by month for each monthly cohort of new merchants."""
    return trends.merchant_cohorts(Tables(spark, data_dir).transactions)


def approx_merchant_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active merchants per city by month, by year and overall from stored sketches."""
    sketches = estimates.build_merchant_sketches(Tables(spark, data_dir).transactions)
    return estimates.estimate_merchant_density(
        store(sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles per state and category."""
    return estimates.estimate_amount_quantiles(Tables(spark, data_dir).transactions)


def approx_popular_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's dominant merchants by transaction count without a full ranking."""
    return estimates.find_dominant_merchants(Tables(spark, data_dir).transactions)


def sampled_monthly_trend(
    spark: SparkSession, data_dir: str, inverse_fraction: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the monthly trend and its standard error from a deterministic sample."""
    path = Tables(spark, data_dir).path("card_transactions")
    sample = estimates.draw_sample(spark, path, inverse_fraction, seed)
    return estimates.estimate_monthly_trend(sample, inverse_fraction)


def city_merchant_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores for cities and merchants."""
    return importance.city_merchant_importance(Tables(spark, data_dir).transactions)


def expected_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed demand with a model of local preference, local trend and seasonality."""
    return demand.fit_expected_demand(Tables(spark, data_dir).transactions)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original purchases and write monthly net sales with the matches."""
    tables = Tables(spark, data_dir)
    output_path = create_scratch_dir(spark, "refunds")
    return settle_refunds(tables.transactions, tables.transaction_cards, output_path)
