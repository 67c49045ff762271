"""Sales trends: seasonality, growth, daily anomalies and merchant cohort retention.

Purchases are aggregated by period first, so window sizes are bounded by the number of periods.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    MONTHS_PER_YEAR,
    month_label,
    to_epoch_month,
    from_epoch_month,
    utc_day,
    utc_month,
)
from tillhouse.functions.columns import floor_div, zero_if_null
from tillhouse.functions.money import exact_sum, to_cents
from tillhouse.functions.text import category_or_unknown
from tillhouse.operators.quantiles import at_percent, values_at
from tillhouse.operators.ranking import ranking_order
from tillhouse.operators.timelines import fill_gaps
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


def seasonality(transactions: DataFrame) -> DataFrame:
    """Compute each category's mean sales and seasonal index by month of the year.

    The index is relative to the category's average month. Every month with sales in any category
    is included, and counts as 0 for categories without sales.
    """
    return _compute_seasonal_index(transactions, utc_month, F.month, "month_of_year")


def weekday_pattern(transactions: DataFrame) -> DataFrame:
    """Compute :func:`seasonality` by UTC day of the week (1 = Monday, 7 = Sunday)."""
    return _compute_seasonal_index(
        transactions, utc_day, lambda day: F.weekday(day) + 1, "day_of_week"
    )


def _compute_seasonal_index(
    transactions: DataFrame,
    period_fn: Callable[[str], Column],
    season_fn: Callable[[str], Column],
    season_col: str,
) -> DataFrame:
    """Compute seasonal indices from mean sales over each season's periods, e.g. all Decembers."""
    period = period_fn("purchase_date").alias("period")
    period_totals = (
        filter_not_null(transactions, "purchase_date")
        .groupBy(category_or_unknown().alias("category"), period)
        .agg(exact_sum("purchase_amount").alias("amount"))
        .withColumn(season_col, season_fn("period"))
    )
    period_totals = materialize(period_totals, "category-periods")

    def collect_season_map(value_col: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(season_col, value_col)))

    occurrences = period_totals.groupBy(season_col).agg(
        F.count_distinct("period").alias("occurrences")
    )
    totals = (
        period_totals.groupBy("category", season_col)
        .agg(to_cents(exact_sum("amount")).alias("cents"))
        .groupBy("category")
        .agg(collect_season_map("cents").alias("cents"))
        .withColumn(
            "observed", occurrences.agg(collect_season_map("occurrences")).scalar()
        )
        .select(
            "category", "cents", F.explode("observed").alias(season_col, "occurrences")
        )
    )
    season_mean = zero_if_null(F.try_element_at("cents", season_col)) / F.col(
        "occurrences"
    )
    category_window = Window.partitionBy("category")
    category_mean = F.avg("mean").over(category_window)
    rank = F.row_number().over(
        category_window.orderBy(*ranking_order("mean", season_col))
    )
    return totals.withColumn("mean", season_mean).select(
        "category",
        season_col,
        (F.col("mean") / 100).alias("avg_sales"),
        F.when(category_mean > 0, F.col("mean") / category_mean).alias(
            "seasonal_index"
        ),
        (rank == 1).alias("is_peak"),
    )


def monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute monthly sales per city, with MoM and YoY growth and a 3-month trailing average.

    Missing months are zero-filled from each city's first month to the latest month of any city.
    """
    totals = (
        filter_not_null(transactions, "city_id", "purchase_date")
        .groupBy("city_id", utc_month("purchase_date").alias("month"))
        .agg(zero_if_null(to_cents(exact_sum("purchase_amount"))).alias("cents"))
        .withColumn("month", to_epoch_month("month"))
    )
    totals = materialize(totals, "city-months")
    filled_totals = fill_gaps(
        totals, ["city_id"], "month", "cents", totals.agg(F.max("month")).scalar()
    )
    city_window = Window.partitionBy("city_id").orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        prior_cents = F.lag("cents", lag_months).over(city_window)
        return F.when(prior_cents > 0, (F.col("cents") - prior_cents) / prior_cents)

    return filled_totals.select(
        "city_id",
        month_label(from_epoch_month("month")).alias("year_month"),
        (F.col("cents") / 100).alias("sales_amount"),
        compute_growth(1).alias("month_growth"),
        compute_growth(MONTHS_PER_YEAR).alias("year_growth"),
        (F.avg("cents").over(city_window.rowsBetween(-2, 0)) / 100).alias(
            "trailing_avg"
        ),
    )


def detect_daily_anomalies(
    transactions: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_difference: int = 3,
) -> DataFrame:
    """Return days with a ``spike`` or ``drop`` in a city's transaction count, including zero counts.

    The count must differ from the mean of the preceding ``baseline_days`` by at least
    ``min_difference`` and by more than ``z_threshold`` standard deviations.
    """
    day = F.unix_date(utc_day("purchase_date")).alias("day")
    daily_counts = (
        filter_not_null(transactions, "city_id", "purchase_date")
        .groupBy("city_id", day)
        .count()
    )
    city_window = Window.partitionBy("city_id").orderBy("day")

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(city_window.rowsBetween(Window.unboundedPreceding, 0))
            - value
        )

    def sum_baseline(cumsum_col: str) -> Column:
        return F.col(cumsum_col) - F.lag(cumsum_col, baseline_days).over(city_window)

    # Scale by the number of baseline days so both threshold checks use exact integer arithmetic.
    count = F.col("count").cast("decimal(13,0)")
    total = F.col("total").cast("decimal(15,0)")
    scaled_deviation = count * baseline_days - total
    scaled_variance = F.col("squares") * baseline_days - total * total
    return (
        fill_gaps(daily_counts, ["city_id"], "day", "count")
        .withColumns(
            {
                "total": sum_preceding(F.col("count")),
                "squares": sum_preceding(count * count),
            }
        )
        .withColumns(
            {"total": sum_baseline("total"), "squares": sum_baseline("squares")}
        )
        .filter(F.abs(scaled_deviation) >= min_difference * baseline_days)
        .filter(scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        .select(
            "city_id",
            F.date_from_unix_date("day").alias("sales_day"),
            F.col("count").alias("tx_count"),
            (F.col("total") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
            F.when(scaled_deviation > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def merchant_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for merchant cohorts, defined by month of first sale."""
    cohort_keys = ["cohort", "month_age"]
    merchant_months = (
        filter_not_null(transactions, "merchant_id", "purchase_date")
        .groupBy("merchant_id", utc_month("purchase_date").alias("month"))
        .agg(zero_if_null(to_cents(exact_sum("purchase_amount"))).alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("merchant_id")))
        .withColumn("month_age", to_epoch_month("month") - to_epoch_month("cohort"))
    )
    histogram = materialize(
        merchant_months.groupBy(*cohort_keys, "cents").count(), "merchant-months"
    )
    totals = histogram.groupBy(*cohort_keys).agg(
        F.sum("count").alias("active_merchants"),
        (F.sum(F.col("cents") * F.col("count")) / 100).alias("sales_amount"),
    )
    median_bounds = values_at(
        histogram,
        cohort_keys,
        "cents",
        lower=at_percent(50),
        upper=lambda count: floor_div(count, 2) + 1,
    )
    cohort_size = F.max("active_merchants").over(Window.partitionBy("cohort"))
    return totals.join(median_bounds, cohort_keys).select(
        month_label("cohort").alias("cohort_month"),
        "month_age",
        cohort_size.alias("cohort_size"),
        "active_merchants",
        (F.col("active_merchants") / cohort_size).alias("active_share"),
        "sales_amount",
        ((F.col("lower") + F.col("upper")) / 200).alias("median_merchant_sales"),
    )
