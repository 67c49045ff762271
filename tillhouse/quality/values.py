"""Detect values that pass type validation but still distort the Gold tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_sum, to_cents
from tillhouse.functions.text import category_or_unknown
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import at_percent, values_at
from tillhouse.operators.ranking import ranking_order
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


def find_city_state_conflicts(transactions: DataFrame) -> DataFrame:
    """Return totals for city/state pairs where the state is not the city's most frequent state.

    These purchases produce average sales for merchants in states where they may never have sold.
    """
    totals = _aggregate_sales(
        filter_not_null(transactions, "city_id", "state_id"), "city_id", "state_id"
    )
    window = Window.partitionBy("city_id")
    top_state = F.first("state_id").over(
        window.orderBy(*ranking_order("tx_count", "state_id"))
    )
    share = F.col("tx_count") / F.sum("tx_count").over(window)
    with_top_state = totals.withColumns(
        {"usual_state_id": top_state, "city_share": share}
    )
    return with_top_state.filter(F.col("state_id") != F.col("usual_state_id"))


def find_category_variants(transactions: DataFrame) -> DataFrame:
    """Find categories that differ from a more frequent one only in case, padding or Unicode form.

    Each variant gets separate peak hours and shares that should count toward ``usual_spelling``.
    """
    spellings = _aggregate_sales(filter_not_null(transactions, "category"), "category")
    window = Window.partitionBy(F.collate(F.trim("category"), "UNICODE_CI"))
    canonical = F.first("category").over(
        window.orderBy(*ranking_order("tx_count", "category"))
    )
    with_canonical = spellings.withColumn("usual_spelling", canonical)
    return with_canonical.filter(F.col("category") != F.col("usual_spelling"))


def find_amount_outliers(transactions: DataFrame, factor: int = 10) -> DataFrame:
    """Find purchases and refunds above ``factor`` times their category's p99 sale amount.

    A single outlier can distort a monthly ranking or a merchant's average. Categories with fewer
    than 100 sales use their maximum as the p99, and categories with no sales are skipped.
    """
    purchases = filter_not_null(transactions, "purchase_amount").select(
        "transaction_id",
        "merchant_id",
        category_or_unknown().alias("category"),
        F.col("purchase_amount").cast("double"),
        to_cents("purchase_amount").alias("cents"),
    )
    counts = purchases.filter(F.col("cents") > 0).groupBy("category", "cents").count()
    quantiles = values_at(
        materialize(counts, "sizes"), ["category"], "cents", p99=at_percent(99)
    )
    with_p99 = lookup_join(
        purchases, materialize(quantiles, "high-amounts"), ["category"], "inner"
    )
    outliers = with_p99.filter(F.abs("cents") > F.col("p99") * factor)
    return outliers.withColumn("category_p99", F.col("p99") / 100).select(
        "transaction_id", "merchant_id", "category", "purchase_amount", "category_p99"
    )


def _aggregate_sales(transactions: DataFrame, *keys: str) -> DataFrame:
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("tx_count"),
        exact_sum("purchase_amount").alias("sales_amount"),
    )
