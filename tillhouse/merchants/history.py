"""Merchant name history (SCD Type 2) and point-in-time name lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.incremental.upsert import CHANGE_VERSION_COLUMNS
from tillhouse.merchants.directory import build_change_states, build_initial_states
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.scans import lead_value, lag_value, running_sum, scan_in_order
from tillhouse.plans.cleaning import name_or_id


def name_history(merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one numbered SCD Type 2 version per period a merchant was active under one name.

    ``valid_from`` is inclusive and null for versions from the initial snapshot; ``valid_to`` is
    exclusive and null when ``is_current`` is true. Only the last change per merchant and timestamp
    applies, and a change that repeats the current name does not create a version.
    """
    window_args = {"keys": ["merchant_id"], "order": ["changed_at"]}
    deduped_changes = get_latest_per_key(
        build_change_states(changes), ["merchant_id", "changed_at"], ["change_id"]
    )
    states = build_initial_states(merchants).unionByName(deduped_changes)
    states = states.select(
        "merchant_id",
        "changed_at",
        F.struct("is_active", "merchant_name").alias("state"),
    )
    with_previous = scan_in_order(
        states, **window_args, state_before=lag_value("state")
    )
    transitions = with_previous.filter(~F.equal_null("state", "state_before")).drop(
        "state_before"
    )
    intervals = scan_in_order(
        transitions,
        **window_args,
        valid_to=lead_value("changed_at"),
        version_no=running_sum(F.col("state.is_active").cast("int")),
    )
    return intervals.filter("state.is_active").select(
        "merchant_id",
        F.col("version_no").cast("int"),
        "state.merchant_name",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def attach_name_as_of_purchase(
    purchases: DataFrame, merchants: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the merchant name as of each purchase date, and the ``change_id`` that set it.

    A deleted merchant keeps its last name. Purchases with a null date or a date before the first
    change use the name from the initial snapshot.
    """
    name_versions = build_initial_states(merchants).unionByName(
        build_change_states(changes).filter("is_active")
    )
    enriched = as_of_join(
        purchases,
        name_versions,
        ["merchant_id"],
        "purchase_date",
        CHANGE_VERSION_COLUMNS,
    )
    merchant_name = name_or_id("version.merchant_name").alias("merchant_name")
    return enriched.select(
        *map(quoted, purchases.columns), merchant_name, "version.change_id"
    )
