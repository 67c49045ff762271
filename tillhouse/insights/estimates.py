"""Aggregations based on sketches and samples, with minimal shuffle regardless of input size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_label, utc_month
from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import exact_multiply, exact_sum
from tillhouse.functions.text import category_or_unknown
from tillhouse.insights.cities import ALL
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


def build_merchant_sketches(transactions: DataFrame, precision: int = 13) -> DataFrame:
    """Build a storable HyperLogLog sketch of the active merchants per city and month.

    Each takes at most ``2**precision`` bytes; the default gives a standard error of about 1%.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("merchant_id"), precision)
    return (
        filter_not_null(transactions, "city_id", "merchant_id", "purchase_date")
        .groupBy("city_id", utc_month("purchase_date").alias("month"))
        .agg(F.count("*").alias("tx_count"), sketch.alias("sketch"))
    )


def estimate_merchant_density(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct merchants per city by month, year and ``all``."""
    periods = F.array(month_label("month"), F.date_format("month", "yyyy"), F.lit(ALL))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("city_id", "period")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("merchant_estimate"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per state and category.

    Each is an observed amount with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount = F.col("purchase_amount").cast("double")
    return (
        filter_not_null(transactions, "purchase_amount")
        .groupBy("state_id", category_or_unknown().alias("category"))
        .agg(
            F.count("*").alias("amount_count"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.percentile_approx(amount, list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(quantiles)})
        .drop("quantiles")
    )


def find_dominant_merchants(
    transactions: DataFrame, min_percent: int = 2, num_buckets: int = 512
) -> DataFrame:
    """Return counts for merchants with at least ``min_percent`` of their city's transactions.

    The first scan counts transactions in a fixed number of hash buckets per city. A heavy hitter's
    bucket must also meet the threshold, so the second scan counts only those few buckets by
    merchant (Fang et al., "Computing iceberg queries efficiently", 1998). The counts are exact.
    """
    purchases = filter_not_null(transactions, "city_id", "merchant_id").select(
        "city_id",
        "merchant_id",
        F.pmod(F.xxhash64("merchant_id"), num_buckets).alias("bucket"),
    )
    is_dominant = F.col("count") * 100 >= F.col("city_tx_total") * min_percent
    candidate_buckets = (
        purchases.groupBy("city_id", "bucket")
        .count()
        .withColumn("city_tx_total", F.sum("count").over(Window.partitionBy("city_id")))
        .filter(is_dominant)
        .drop("count")
    )
    return (
        lookup_join(
            purchases,
            materialize(candidate_buckets, "buckets"),
            ["city_id", "bucket"],
            "inner",
        )
        .groupBy("city_id", "merchant_id", "city_tx_total")
        .count()
        .filter(is_dominant)
        .select(
            "city_id",
            "merchant_id",
            F.col("count").alias("tx_estimate"),
            "city_tx_total",
        )
    )


def draw_sample(
    spark: SparkSession, path: str, inverse_fraction: int, seed: int
) -> DataFrame:
    """Sample each row, including duplicates, independently at a rate of ``1 / inverse_fraction``.

    Rows are selected by a hash of their file position. Unlike ``DataFrame.sample``, this returns
    the same sample from the same files regardless of cluster size.
    """
    hash_columns = ("_metadata.file_name", "_metadata.row_index", "transaction_id")
    normalized_hash = F.xxhash64(F.lit(seed), *hash_columns) / 2.0**64 + 0.5
    return spark.read.parquet(path).filter(normalized_hash < 1 / inverse_fraction)


def estimate_monthly_trend(sample: DataFrame, inverse_fraction: int) -> DataFrame:
    """Return monthly Horvitz-Thompson count and sales estimates, with the sales standard error."""
    amount = zero_if_null(F.col("purchase_amount").cast("double"))
    sample_totals = sample.groupBy(utc_month("purchase_date").alias("month")).agg(
        F.count("*").alias("sample_rows"),
        exact_sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
    )
    return sample_totals.select(
        month_label("month").alias("year_month"),
        "sample_rows",
        (F.col("sample_rows") * inverse_fraction).alias("estimated_count"),
        exact_multiply("total", inverse_fraction).alias("estimated_sales"),
        F.sqrt(F.col("squares") * (inverse_fraction * (inverse_fraction - 1))).alias(
            "sales_std_error"
        ),
    )
