"""Category mix and sales drivers by city.

Window functions run over counts per city and category, so their input does not grow with
transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_label, utc_month
from tillhouse.functions.money import exact_sum
from tillhouse.functions.text import UNKNOWN_CATEGORY, category_or_unknown
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans import gold
from tillhouse.plans.sales import Sales

ALL = "all"


def category_association(transactions: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for city and category, per month and for ``all``.

    V ranges from 0 (every city has the same mix) to 1 (the city determines the category).
    """
    monthly = (
        transactions.filter(F.isnotnull("city_id"))
        .groupBy(utc_month("purchase_date").alias("month"), "city_id", _category())
        .count()
    )
    periods = F.array_compact(F.array(month_label("month"), F.lit(ALL)))
    cells = (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period", "city_id", "category")
        .agg(F.sum("count").alias("observed"))
    )

    def marginal_total(*keys: str) -> Column:
        return (
            F.sum("observed")
            .over(Window.partitionBy("period", *keys))
            .cast("decimal(18,0)")
        )

    # Scaling by n makes observed and expected counts integers, so their differences are exact.
    cells = cells.withColumn("n", marginal_total())
    cells = cells.withColumn(
        "scaled", marginal_total("city_id") * marginal_total("category")
    )
    n, scaled_expected = F.col("n"), F.col("scaled")
    observed_cells_term = F.sum(
        F.pow(F.col("observed") * n - scaled_expected, 2) / scaled_expected
    )
    empty_cells_term = (n * n - F.sum(scaled_expected)).cast("double")
    stats = cells.groupBy("period", "n").agg(
        F.count_distinct("city_id").alias("city_count"),
        F.count_distinct("category").alias("category_count"),
        ((observed_cells_term + empty_cells_term) / n).alias("chi_square"),
    )
    city_dof = F.col("city_count") - 1
    category_dof = F.col("category_count") - 1
    max_chi_square = n * F.least(city_dof, category_dof)
    return stats.select(
        "period",
        n.cast("bigint").alias("tx_count"),
        "city_count",
        "category_count",
        "chi_square",
        (city_dof * category_dof).alias("degrees_of_freedom"),
        F.sqrt(F.try_divide("chi_square", max_chi_square)).alias("cramers_v"),
    )


def top_categories_by_city(sales: Sales, k: int = 3) -> DataFrame:
    """Return each city's top ``k`` known categories by transaction count.

    A ``lift`` above 1 means the category's share in the city exceeds its overall share.
    """
    shares = gold.category_share(sales).withColumnRenamed(
        "category_tx_count", "tx_count"
    )
    category_total = F.sum("tx_count").over(Window.partitionBy("category"))
    overall_share = category_total / shares.agg(F.sum("tx_count")).scalar()
    with_lift = shares.withColumn("lift", F.col("category_share") / overall_share)
    known_categories = with_lift.filter(F.col("category") != UNKNOWN_CATEGORY)
    top_categories = top_k_per_group(
        known_categories, ["city_id"], "tx_count", "category", k
    )
    return top_categories.select(
        "city_id", "category", "rank", "tx_count", "category_share", "lift"
    )


def sales_factors(transactions: DataFrame) -> DataFrame:
    """Return each city's sales, merchant density, ticket size, concentration and category mix.

    ``concentration`` is the Herfindahl index of the merchants' shares of transactions, and
    ``category_entropy`` is the Shannon entropy of the category shares.
    """
    city_transactions = transactions.filter(F.isnotnull("city_id"))
    return (
        _aggregate_category_mix(city_transactions)
        .join(_aggregate_merchant_mix(city_transactions), "city_id", "left")
        .select(
            "city_id",
            "tx_count",
            "sales_amount",
            "avg_amount",
            F.coalesce("merchant_count", F.lit(0)).alias("merchant_count"),
            "tx_per_merchant",
            "top5_share",
            "concentration",
            "category_entropy",
        )
    )


def _aggregate_category_mix(city_transactions: DataFrame) -> DataFrame:
    category_totals = city_transactions.groupBy("city_id", _category()).agg(
        F.count("*").alias("count"),
        F.count("purchase_amount").alias("amount_count"),
        exact_sum("purchase_amount").alias("amount"),
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("city_id"))
    return (
        category_totals.withColumn("share", share)
        .groupBy("city_id")
        .agg(
            F.sum("count").alias("tx_count"),
            exact_sum("amount").alias("sales_amount"),
            F.try_divide(exact_sum("amount"), F.sum("amount_count")).alias(
                "avg_amount"
            ),
            F.sum(-F.col("share") * F.ln("share")).alias("category_entropy"),
        )
    )


def _aggregate_merchant_mix(city_transactions: DataFrame) -> DataFrame:
    merchant_counts = (
        city_transactions.filter(F.isnotnull("merchant_id"))
        .groupBy("city_id", "merchant_id")
        .count()
    )
    top_merchants = top_k_per_group(
        merchant_counts, ["city_id"], "count", "merchant_id", 5
    )
    top5_counts = top_merchants.groupBy("city_id").agg(
        F.sum("count").alias("top5_count")
    )
    city_stats = merchant_counts.groupBy("city_id").agg(
        F.count("*").alias("merchant_count"),
        F.sum("count").alias("identified_count"),
        F.avg("count").alias("tx_per_merchant"),
        (F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2)).alias("concentration"),
    )
    top5_share = F.col("top5_count") / F.col("identified_count")
    return city_stats.join(top5_counts, "city_id").withColumn("top5_share", top5_share)


def compute_subtotals(transactions: DataFrame) -> DataFrame:
    """Roll up sales and active merchants at ``all``, ``state``, ``city`` and ``category`` grain.

    Purchases are pre-aggregated by merchant so the rollup expands only those totals per grain.
    """
    keys = ("state_id", "city_id", "category")
    merchant_totals = transactions.groupBy(
        "merchant_id", "state_id", "city_id", _category()
    ).agg(
        F.count("*").alias("tx_count"),
        exact_sum("purchase_amount").alias("sales_amount"),
    )
    grain = (
        F.when(F.grouping("state_id") == 1, ALL)
        .when(F.grouping("city_id") == 1, "state")
        .when(F.grouping("category") == 1, "city")
        .otherwise("category")
    )
    totals = merchant_totals.rollup(*keys).agg(
        grain.alias("grain"),
        F.sum("tx_count").alias("tx_count"),
        exact_sum("sales_amount").alias("sales_amount"),
        F.count_distinct("merchant_id").alias("merchant_count"),
    )
    # A rollup of empty input has no grand total row, but downstream consumers rely on one.
    empty_total = transactions.sparkSession.sql(
        f"VALUES ('{ALL}', NULL, NULL, NULL, 0, NULL, 0)"
    )
    totals = totals.select("grain", *keys, "tx_count", "sales_amount", "merchant_count")
    return totals.union(empty_total.filter(~transactions.exists()))


def _category() -> Column:
    return category_or_unknown().alias("category")
