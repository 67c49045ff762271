"""Merchant jobs that read from a data directory and write any output to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.merchants import audits, directory, history, identity
from tillhouse.operators.batches import split_into_batches
from tillhouse.plans.cleaning import normalize
from tillhouse.plans.sales import read_sales
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import PURCHASE_COLUMNS, Tables, store


def enrich_one_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich purchases with one canonical name per merchant ID, avoiding join fan-out."""
    tables = Tables(spark, data_dir)
    purchases = normalize(
        tables.transactions.select("transaction_id", *PURCHASE_COLUMNS)
    )
    return directory.attach_canonical_name(purchases, tables.merchants)


def merchant_upsert(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 2,
    bucket_rows: int = directory.ROWS_PER_BUCKET,
) -> DataFrame:
    """Upsert the change log into the merchant table in batches and return the active merchants."""
    tables = Tables(spark, data_dir)
    merchant_directory = directory.MerchantDirectory(
        spark, create_scratch_dir(spark, "merchants")
    )
    merchant_directory.reset(tables.merchants, bucket_rows)
    for batch in split_into_batches(tables.merchant_changes, "change_id", num_batches):
        merchant_directory.apply(batch)
    return merchant_directory.read()


def merchant_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of merchant names with their validity intervals."""
    tables = Tables(spark, data_dir)
    versions = history.name_history(tables.merchants, tables.merchant_changes)
    return store(versions, create_scratch_dir(spark, "name-history"))


def name_at_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its merchant's name as of the purchase date."""
    tables = Tables(spark, data_dir)
    purchases = tables.transactions.select(
        "transaction_id", "merchant_id", "purchase_date"
    )
    return history.attach_name_as_of_purchase(
        purchases, tables.merchants, tables.merchant_changes
    )


def name_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchant IDs whose name lookup fails, with the affected sales."""
    tables = Tables(spark, data_dir)
    return audits.find_unnamed_ids(tables.transactions, tables.merchants)


def merchant_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched merchant IDs that are misspellings of known IDs, with recoverable sales."""
    tables = Tables(spark, data_dir)
    return audits.find_repairable_ids(tables.transactions, tables.merchants)


def merchant_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate merchant IDs inflate row counts and sales in each layer."""
    tables = Tables(spark, data_dir)
    return audits.repeated_ids(tables.transactions, tables.merchants)


def shared_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names under which the Gold layer aggregates multiple merchant IDs."""
    return audits.find_shared_names(read_sales(spark, data_dir))


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate merchant names."""
    return audits.find_similar_names(Tables(spark, data_dir).merchants)


def merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant IDs transitively linked by shared names and total each group's sales."""
    tables = Tables(spark, data_dir)
    return identity.build_identity_groups(tables.transactions, tables.merchants)


def merchant_successor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each merchant's sales, including pre-acquisition sales, to its final successor."""
    tables = Tables(spark, data_dir)
    return identity.roll_up_to_successors(tables.transactions, tables.merchant_changes)
