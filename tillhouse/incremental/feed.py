"""Incremental daily refresh: merge newly delivered feed lines into the stored layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.gold import update_gold
from tillhouse.incremental.upsert import (
    FEED_VERSION_COLUMNS,
    PURCHASE_KEY,
    AppliedVersions,
    applied_lines,
    get_latest_lines,
    replace_purchases,
)
from tillhouse.jobs.layers import Layers, bronze_table, silver_table, with_bronze_month
from tillhouse.operators.joins import filter_by_ids
from tillhouse.operators.sizing import limit_join_partition_size
from tillhouse.plans.cleaning import derive_features, to_bronze
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PURCHASE_COLUMNS, require_columns


def merge_feed(
    feed_df: DataFrame,
    merchants_df: DataFrame,
    layers: Layers,
    before: datetime | None = None,
) -> None:
    """Upsert unprocessed feed lines, optionally only those received ``before`` a cutoff.

    The latest line of each purchase replaces all existing rows with its ID, or is inserted.
    Bronze, Silver and Gold change only in the affected months.

    Progress is tracked per file rather than by watermark, because lines can become visible out of
    order. A file is reprocessed if its lines have changed, and a line is applied only if it is
    newer than the version already applied for its purchase. Progress is committed after Bronze
    and Silver are both written, and Gold tracks Silver's changes independently, so a run that
    fails at any point can be completed by rerunning it.
    """
    require_columns(
        feed_df, (*PURCHASE_KEY, *PURCHASE_COLUMNS, *FEED_VERSION_COLUMNS), "feed"
    )
    spark = feed_df.sparkSession
    bronze = bronze_table(spark, layers.bronze)
    file_versions = AppliedVersions(
        bronze, "processed_files", "content", ["landed_until"]
    )
    if before is not None:
        feed_df = feed_df.filter(F.col("received_at") < before)

    pending_files_df = materialize(
        file_versions.news(_get_arrival_windows(feed_df)), "feed-files"
    )
    if not pending_files_df.isEmpty():
        line_versions = applied_lines(bronze)
        updates_df = materialize(
            line_versions.news(
                get_latest_lines(filter_by_ids(feed_df, pending_files_df, "file_id"))
            ),
            "feed-lines",
        )
        _upsert(updates_df, merchants_df, layers)
        line_versions.record(updates_df)
        file_versions.record(pending_files_df, "landed_from")
    update_gold(spark, layers.silver, layers.gold)


def _get_arrival_windows(feed_df: DataFrame) -> DataFrame:
    """Return each file's arrival window and a ``content`` fingerprint that detects added lines."""
    fingerprint = F.struct(
        "file_id", F.count("*").alias("lines"), F.sum("line_no").alias("line_sum")
    )
    return feed_df.groupBy("file_id").agg(
        fingerprint.alias("content"),
        F.min("received_at").alias("landed_from"),
        F.max("received_at").alias("landed_until"),
    )


def _upsert(updates_df: DataFrame, merchants_df: DataFrame, layers: Layers) -> None:
    """Upsert feed lines into Bronze and Silver.

    Silver is merged separately because rebuilding it from Bronze would undo its corrections.
    """
    spark = updates_df.sparkSession
    bronze = bronze_table(spark, layers.bronze)
    silver = silver_table(spark, layers.silver)
    with limit_join_partition_size(updates_df, merchants_df):
        enriched_df = materialize(to_bronze(updates_df, merchants_df), "named-lines")
    run_concurrently(
        spark,
        [
            lambda: replace_purchases(
                bronze, updates_df, with_bronze_month(enriched_df)
            ),
            lambda: replace_purchases(silver, updates_df, derive_features(enriched_df)),
        ],
    )
