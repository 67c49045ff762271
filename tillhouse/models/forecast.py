"""Forecast each city's monthly sales top-down, as a share of a seasonal forecast for all cities."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    MONTHS_PER_YEAR,
    month_label,
    to_epoch_month,
    utc_midnight,
    utc_month,
)
from tillhouse.functions.columns import zero_if_null, sum_where
from tillhouse.functions.money import exact_sum
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null

# Exponential decay factor: a month's weight in a city's share, relative to the following month.
_MONTHLY_DECAY = 0.8

# Cap amounts this many doublings above the 99th percentile so outliers don't distort the trend.
_OUTLIER_DOUBLINGS = 2


def forecast_city_sales(
    transactions: DataFrame, cutoff: datetime, months: int = 3
) -> DataFrame:
    """Forecast ``months`` months of sales from the cutoff for each city with earlier purchases.

    City-level series are too noisy to estimate seasonality, so the total across cities is forecast
    as the same month last year times year-over-year growth, then allocated by each city's recent
    share. The output includes ``forecast_sales``, ``actual_sales`` and a ``naive_sales`` baseline
    equal to sales in the last month before the cutoff.
    """
    cutoff_utc = cutoff.astimezone(timezone.utc)
    if cutoff_utc != utc_midnight(cutoff_utc.year, cutoff_utc.month, 1):
        raise ValueError("the cutoff must be the start of a UTC month")
    first_month = utc_month(F.lit(cutoff))
    monthly_sales = _aggregate_monthly_city_sales(transactions, first_month)
    history = monthly_sales.filter(F.col("offset") < 0)

    horizon = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    total_forecast = _forecast_monthly_totals(history, months)[F.col("offset")]
    return (
        _compute_city_shares(history)
        .withColumn("offset", horizon)
        .join(monthly_sales, ["city_id", "offset"], "left")
        .select(
            "city_id",
            month_label(F.add_months(first_month, "offset")).alias("year_month"),
            zero_if_null("sales").alias("actual_sales"),
            "naive_sales",
            F.greatest(F.round(F.col("share") * total_forecast, 2), F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )


def _aggregate_monthly_city_sales(
    transactions: DataFrame, first_month: Column
) -> DataFrame:
    """Aggregate raw ``sales`` and outlier-capped ``regular`` sales by city and month ``offset``.

    The same scan builds a log2 histogram of amounts, which is enough to derive and apply the cap.
    """
    amount = F.col("purchase_amount").cast("double")
    amount_bin = F.ceil(F.log2(F.abs(amount) + 1)).alias("size")
    histogram = (
        filter_not_null(transactions, "city_id", "purchase_date")
        .groupBy("city_id", utc_month("purchase_date").alias("month"), amount_bin)
        .agg(
            exact_sum(amount).alias("sales"),
            F.count("*").alias("count"),
            F.sum(F.signum(amount)).alias("net_count"),
        )
        .withColumn("offset", to_epoch_month("month") - to_epoch_month(first_month))
    )
    histogram = materialize(histogram, "city-months")
    p99_bin = histogram.filter(F.col("offset") < 0).agg(
        F.percentile("size", 0.99, F.col("count"))
    )
    max_bin = F.lit(p99_bin.first()[0]) + _OUTLIER_DOUBLINGS
    capped_sales = F.when(
        F.col("size") > max_bin, F.col("net_count") * F.pow(2, max_bin)
    )
    return histogram.groupBy("city_id", "offset").agg(
        exact_sum("sales").alias("sales"),
        zero_if_null(exact_sum(F.coalesce(capped_sales, "sales"))).alias("regular"),
    )


def _recency_weight() -> Column:
    return F.pow(_MONTHLY_DECAY, -F.col("offset"))


def _aggregate_monthly_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("offset").agg(exact_sum("regular").alias("regular"))


def _compute_city_shares(history: DataFrame) -> DataFrame:
    weighted_sales = F.sum(F.col("regular") * _recency_weight())
    city_totals = history.groupBy("city_id").agg(
        weighted_sales.alias("weighted"),
        zero_if_null(F.max(F.when(F.col("offset") == -1, F.col("sales")))).alias(
            "naive_sales"
        ),
    )
    return city_totals.withColumn(
        "share", F.try_divide("weighted", history.agg(weighted_sales).scalar())
    )


def _forecast_monthly_totals(history: DataFrame, months: int) -> Column:
    """Forecast monthly totals as an array, using the recent mean if prior-year data is missing."""
    same_month_window = Window.partitionBy(
        F.pmod("offset", F.lit(MONTHS_PER_YEAR))
    ).orderBy("offset")
    prior_year_window = same_month_window.rangeBetween(
        -MONTHS_PER_YEAR, -MONTHS_PER_YEAR
    )
    totals = _aggregate_monthly_totals(history).withColumn(
        "earlier", F.max("regular").over(prior_year_window)
    )

    is_comparable = (F.col("offset") >= -MONTHS_PER_YEAR) & (F.col("earlier") > 0)
    yoy_growth = F.try_divide(
        sum_where("regular", is_comparable), sum_where("earlier", is_comparable)
    )
    recent_mean = F.try_divide(
        F.sum(F.col("regular") * _recency_weight()), F.sum(_recency_weight())
    )

    def forecast_month(offset: int) -> Column:
        prior_year_sales = F.max(
            F.when(F.col("offset") == offset - MONTHS_PER_YEAR, F.col("regular"))
        )
        return F.coalesce(prior_year_sales * yoy_growth, prior_year_sales, recent_mean)

    return totals.agg(F.array(*map(forecast_month, range(months)))).scalar()
