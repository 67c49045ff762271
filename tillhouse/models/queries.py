"""Model jobs that read from a data directory, train on data before a cutoff and score later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_midnight
from tillhouse.functions.text import category_is_missing
from tillhouse.models.amounts import AmountModel
from tillhouse.models.categories import CategoryModel
from tillhouse.models.features import split_by_cutoff
from tillhouse.models.forecast import forecast_city_sales
from tillhouse.models.installments import InstallmentModel
from tillhouse.models.recommendations import recommend_cities
from tillhouse.models.segments import segment_by_hours
from tillhouse.plans.cleaning import is_installment
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import Tables, filter_not_null, store

DEFAULT_CUTOFF = utc_midnight(2024, 10, 1)


def category_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Impute missing categories, and also score holdout purchases for evaluation."""
    transactions = Tables(spark, data_dir).transactions
    training, _ = split_by_cutoff(transactions, cutoff)
    to_score = transactions.filter(
        category_is_missing() | (F.col("purchase_date") >= cutoff)
    )
    source_columns = ("transaction_id", "merchant_id", "purchase_date", "category")
    predictions = CategoryModel.fit(training).predict(to_score)
    return predictions.select(*source_columns, "predicted_category", "confidence")


def city_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual sales per city for the three months starting at the cutoff."""
    return forecast_city_sales(Tables(spark, data_dir).transactions, cutoff)


def installment_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted installment probability and actual label for each holdout purchase."""
    training, holdout = split_by_cutoff(Tables(spark, data_dir).transactions, cutoff)
    predictions = InstallmentModel.fit(training).predict(holdout)
    label = is_installment().cast("int").alias("is_installment")
    return predictions.select("transaction_id", label, "probability")


def expected_sale_amount(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual holdout amounts with predictions from location, category and payment plan."""
    transactions = filter_not_null(
        Tables(spark, data_dir).transactions, "purchase_amount"
    )
    training, holdout = split_by_cutoff(transactions, cutoff)
    predictions = AmountModel.fit(training).predict(holdout)
    actual_amount = F.col("purchase_amount").cast("double")
    return predictions.select("transaction_id", actual_amount, "predicted_amount")


def merchant_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment merchants by hourly activity, write the segment profiles and return the assignments."""
    segmentation = segment_by_hours(Tables(spark, data_dir).transactions)
    store(segmentation.segments, create_scratch_dir(spark, "segment-profiles"))
    return segmentation.merchants


def merchant_city_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the top three new cities for each merchant."""
    training, _ = split_by_cutoff(Tables(spark, data_dir).transactions, cutoff)
    return recommend_cities(training)
