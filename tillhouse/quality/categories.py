"""Missing-category metrics by state, month and merchant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_label, utc_month
from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import exact_sum
from tillhouse.functions.text import category_is_missing
from tillhouse.operators.ranking import ranking_key
from tillhouse.operators.scans import group_sum, running_sum, scan_in_order


def missing_counts() -> list[Column]:
    """Return the aggregates ``tx_count`` (all purchases) and ``missing_count`` (no category)."""
    missing_count = F.count_if(category_is_missing())
    return [F.count("*").alias("tx_count"), missing_count.alias("missing_count")]


def missing_share() -> Column:
    """Compute the share of uncategorized purchases from the :func:`missing_counts` columns."""
    return (F.col("missing_count") / F.col("tx_count")).alias("missing_share")


def get_missing_categories_by_state_and_month(transactions: DataFrame) -> DataFrame:
    """Return the share and amount of uncategorized purchases, with the previous month's share."""
    amount = zero_if_null(
        exact_sum(F.when(category_is_missing(), F.col("purchase_amount")))
    )
    monthly = (
        transactions.groupBy("state_id", utc_month("purchase_date").alias("month"))
        .agg(*missing_counts(), amount.alias("missing_amount"))
        .select("*", missing_share())
    )
    window = Window.partitionBy("state_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    return monthly.select(
        "state_id",
        month_label("month").alias("year_month"),
        "tx_count",
        "missing_count",
        "missing_share",
        "missing_amount",
        F.when(is_consecutive_month, F.lag("missing_share").over(window)).alias(
            "previous_share"
        ),
    )


def rank_merchants_by_missing_categories(transactions: DataFrame) -> DataFrame:
    """Rank merchants that have uncategorized purchases by ``missing_count``, descending.

    ``cumulative_share`` is the fraction of all uncategorized purchases covered up to each rank.
    """
    counts = transactions.groupBy("merchant_id").agg(*missing_counts())
    ranked = scan_in_order(
        counts.filter(F.col("missing_count") > 0),
        keys=[],
        order=[ranking_key("missing_count", "merchant_id")],
        rank=running_sum(F.lit(1)),
        missing_so_far=running_sum("missing_count"),
        all_missing=group_sum("missing_count"),
    )
    cumulative_share = (F.col("missing_so_far") / F.col("all_missing")).alias(
        "cumulative_share"
    )
    return ranked.select(*counts.columns, missing_share(), "rank", cumulative_share)
