"""Run data quality checks on a data directory. Any output is written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import (
    categories,
    deliveries,
    layouts,
    profile,
    quarantine,
    values,
)
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import PURCHASE_COLUMNS, Tables


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's validation status, with reasons for quarantined rows."""
    return quarantine.quarantine(
        Tables(spark, data_dir).feed, create_scratch_dir(spark, "quarantine")
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between each file's declared schema and the ingestion contract."""
    files = Tables(spark, data_dir).feed_files
    return layouts.quarantine_invalid_files(
        files, create_scratch_dir(spark, "held-files")
    )


def schema_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schema changes per sender, flagging incompatible ones."""
    files = Tables(spark, data_dir).feed_files
    return layouts.track_schema_changes(files, create_scratch_dir(spark, "layouts"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received and declared row counts for each delivered file."""
    tables = Tables(spark, data_dir)
    return deliveries.reconcile_deliveries(tables.feed_files, tables.feed)


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate an earlier file under a new id."""
    return deliveries.find_duplicate_files(Tables(spark, data_dir).feed)


def missing_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which a sender delivered no files."""
    return deliveries.find_delivery_gaps(Tables(spark, data_dir).feed_files)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics per purchase month."""
    return deliveries.compute_arrival_delay_stats(Tables(spark, data_dir).transactions)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, negative, distinct and most-common-value counts per purchase column."""
    transactions = Tables(spark, data_dir).transactions
    return profile.profile_columns(transactions, PURCHASE_COLUMNS).drop("data_type")


def missing_category_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of uncategorized purchases per state and month."""
    return categories.get_missing_categories_by_state_and_month(
        Tables(spark, data_dir).transactions
    )


def missing_category_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by number of uncategorized purchases, in descending order."""
    return categories.rank_merchants_by_missing_categories(
        Tables(spark, data_dir).transactions
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that are spelling variants of a more frequent category."""
    return values.find_category_variants(Tables(spark, data_dir).transactions)


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase counts and sales where the state is not the city's most frequent state."""
    return values.find_city_state_conflicts(Tables(spark, data_dir).transactions)


def implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose amount is an extreme outlier for their category."""
    return values.find_amount_outliers(Tables(spark, data_dir).transactions)
