"""Separate new and changed records from duplicates so a merge processes each purchase once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_labels
from tillhouse.incremental.upsert import PURCHASE_KEY, get_latest_lines
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.joins import filter_by_ids
from tillhouse.plans.cleaning import normalize
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PURCHASE_COLUMNS, store


def get_latest_deliveries(transactions_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each purchase, unmodified, with its delivery count.

    Ties on ``received_at`` are broken by taking the greatest row, compared in column order.
    """
    return get_latest_per_key(
        transactions_df, PURCHASE_KEY, ["received_at"], delivery_count=F.count("*")
    )


def compare_with_history(feed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each purchase's latest feed line, normalized, with ``status`` and ``changed_columns``.

    The status is ``new``, ``changed`` or ``unchanged``. Values are compared after casting and
    applying defaults, so a different format of the same timestamp or number is not a change.
    """
    feed_keys_df = feed_df.select(*PURCHASE_KEY).distinct()
    existing_df = history_df.select(*PURCHASE_KEY, *PURCHASE_COLUMNS, "received_at")
    existing_df = normalize(
        get_latest_deliveries(
            filter_by_ids(existing_df, feed_keys_df, "transaction_id")
        )
    )
    existing_df = existing_df.select(
        *PURCHASE_KEY, F.struct(*PURCHASE_COLUMNS).alias("_known")
    )

    is_new = F.isnull("_known")
    change_conditions = {
        name: ~F.equal_null(name, f"_known.{name}") for name in PURCHASE_COLUMNS
    }
    compared_df = normalize(get_latest_lines(feed_df)).join(
        existing_df, PURCHASE_KEY, "left"
    )
    compared_df = compared_df.withColumn(
        "changed_columns", F.when(~is_new, concat_matching_labels(change_conditions))
    )
    status = F.when(is_new, "new").when(F.isnull("changed_columns"), "unchanged")
    return compared_df.withColumn("status", status.otherwise("changed")).drop("_known")


def detect_changes(
    feed_df: DataFrame, history_df: DataFrame, pending_path: str
) -> DataFrame:
    """Stage normalized new and changed lines for the next merge; return each purchase's status."""
    compared_df = materialize(
        compare_with_history(feed_df, history_df), "compared-lines"
    )
    store(compared_df.filter(F.col("status") != "unchanged"), pending_path)
    return compared_df.select(
        *PURCHASE_KEY, "file_id", "line_no", "status", "changed_columns"
    )
