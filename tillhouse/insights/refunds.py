"""Match refunds to their original purchases so net sales are attributed to the month of sale.

Each match reduces the balance available to later refunds, so transactions must be processed in
order per card and merchant. Spark sorts them, and each task streams through its partition holding
only the current card's purchases, spilling to disk if there are many. Card-merchant pairs with no
refunds are filtered out before that step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month
from tillhouse.incremental.detection import get_latest_deliveries
from tillhouse.operators.allocation import ALLOCATION_SCHEMA, allocate_in_order
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null, store

_ACCOUNT_KEY = ["card_id", "merchant_id"]
_PRICE_TYPE = "decimal(12,2)"


def settle_refunds(
    transactions: DataFrame, cards: DataFrame, output_path: str
) -> DataFrame:
    """Write the ``matches`` and monthly ``net_sales`` tables, and return the matches.

    Transactions are deduplicated by id, keeping the latest delivery. Refunds are matched in time
    order to an earlier purchase with the same card and merchant and a sufficient remaining balance,
    preferring an exact balance match and otherwise the latest purchase. A refund with no card,
    merchant, date or match stays in its own month, so net sales reconcile with the total amount.
    """
    input_columns = (
        "transaction_id",
        "received_at",
        "merchant_id",
        "purchase_date",
        "purchase_amount",
    )
    latest = get_latest_deliveries(transactions.select(*input_columns)).drop(
        "received_at", "delivery_count"
    )
    nonzero = latest.filter(F.col("purchase_amount") != 0)
    with_card_id = nonzero.join(
        cards.select("transaction_id", "card_id"), "transaction_id", "left"
    )
    payments = materialize(with_card_id, "payments")
    matches = store(_match_to_purchases(payments), f"{output_path}/matches")

    sales = payments.filter(F.col("purchase_amount") > 0).select(
        year_month("purchase_date").alias("year_month"), "purchase_amount"
    )
    refunds = matches.select("sale_month", -F.col("refund_amount"))
    net_sales = (
        sales.union(refunds)
        .groupBy("year_month")
        .agg(F.sum("purchase_amount").alias("net_sales"))
    )
    store(net_sales, f"{output_path}/net_sales")
    return matches


def _match_to_purchases(payments: DataFrame) -> DataFrame:
    amount = F.col("purchase_amount")
    matchable = filter_not_null(payments, "card_id", "purchase_date").filter(
        F.col("merchant_id") != ""
    )
    refunded_accounts = (
        matchable.filter(amount < 0)
        .groupBy(*_ACCOUNT_KEY)
        .agg(F.max("purchase_date").alias("until"))
    )
    events = lookup_join(
        matchable,
        materialize(refunded_accounts, "refunded-accounts"),
        _ACCOUNT_KEY,
        "inner",
    )
    events = events.filter(F.col("purchase_date") <= F.col("until"))
    sorted_events = events.repartition(*_ACCOUNT_KEY).sortWithinPartitions(
        *_ACCOUNT_KEY, "purchase_date", amount < 0, "transaction_id"
    )
    allocations = sorted_events.select(
        F.concat_ws(" ", *_ACCOUNT_KEY).alias("account"),
        F.col("transaction_id").alias("id"),
        F.round(amount * 100).cast("bigint").alias("quantity"),
        year_month("purchase_date").alias("label"),
    ).mapInArrow(allocate_in_order, ALLOCATION_SCHEMA)

    refunds = payments.filter(amount < 0)
    refund_month = year_month("purchase_date")
    return refunds.join(
        allocations, F.col("transaction_id") == F.col("id"), "left"
    ).select(
        "transaction_id",
        *_ACCOUNT_KEY,
        (-amount).cast(_PRICE_TYPE).alias("refund_amount"),
        F.col("lot_id").alias("purchase_id"),
        (F.col("remainder").cast("decimal(14,0)") / 100)
        .cast(_PRICE_TYPE)
        .alias("remaining_amount"),
        refund_month.alias("refund_month"),
        F.coalesce("lot_label", refund_month).alias("sale_month"),
    )
