"""Entry points for the incremental jobs. Each call writes to a new scratch directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_midnight
from tillhouse.incremental import detection, feed, files, gold
from tillhouse.incremental.gate import ValidatedIngest
from tillhouse.incremental.renames import MerchantRenames
from tillhouse.incremental.upsert import PURCHASE_KEY
from tillhouse.jobs import layers, summaries
from tillhouse.jobs.layers import SALES_CELLS, Layers
from tillhouse.operators.batches import split_into_batches
from tillhouse.plans.sales import SilverSales
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import PURCHASE_COLUMNS, Tables, move_columns_to_front


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (utc_midnight(2025, 2, 1),),
) -> DataFrame:
    """Merge the feed up to each cutoff, then the rest, and return the layers' control totals."""
    tables = Tables(spark, data_dir)
    paths = Layers.under(create_scratch_dir(spark, "layers"))
    feed_df, merchants = tables.feed, tables.merchants
    layers.build_layers(tables.transactions, merchants, paths)
    for cutoff in (*cutoffs, None):
        feed.merge_feed(feed_df, merchants, paths, cutoff)
    return summaries.summarize_layers(spark, paths)


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (utc_midnight(2025, 1, 15), utc_midnight(2025, 2, 1)),
) -> DataFrame:
    """Load the feed files up to each cutoff, then the rest, and return the Silver table."""
    tables = Tables(spark, data_dir)
    loader = files.IncrementalFileLoader(spark, create_scratch_dir(spark, "silver"))
    feed_df, merchants = tables.feed, tables.merchants
    for cutoff in (*cutoffs, None):
        loader.load(feed_df, merchants, cutoff)
    return loader.read()


def changed_record_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase in the feed as new, changed or unchanged relative to the history."""
    tables = Tables(spark, data_dir)
    return detection.detect_changes(
        tables.feed, tables.transactions, create_scratch_dir(spark, "news")
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each purchase with its delivery count."""
    return detection.get_latest_deliveries(Tables(spark, data_dir).transactions)


def merchant_change_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Apply merchant changes to the stored layers and return the union of the five Gold tables."""
    tables = Tables(spark, data_dir)
    paths = Layers.under(create_scratch_dir(spark, "layers"))
    merchants = tables.merchants
    layers.build_layers(tables.transactions, merchants, paths)
    renames = MerchantRenames(spark, merchants, paths)
    for batch in split_into_batches(tables.merchant_changes, "change_id", num_batches):
        renames.apply(batch)
    return summaries.union_gold_tables(spark, paths.gold)


def gated_feed_ingest(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Ingest the feed into Silver with file-level validation and return each line's outcome."""
    tables = Tables(spark, data_dir)
    ingest = ValidatedIngest(spark, create_scratch_dir(spark, "silver"))
    manifest = tables.feed_files
    merchants = tables.merchants
    for batch in split_into_batches(tables.feed, "file_id", num_runs):
        ingest.run(batch, manifest, merchants)
    return ingest.account()


def _select_change_columns(tables: Tables) -> DataFrame:
    """Select the transaction columns that also appear in the change log."""
    return tables.transactions.select(*PURCHASE_KEY, *PURCHASE_COLUMNS)
