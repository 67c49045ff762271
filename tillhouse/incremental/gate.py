"""Ingestion with enforced data quality checks and an audit trail for every delivered line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import exact_sum
from tillhouse.incremental.files import LOAD_RUN_COLUMN
from tillhouse.incremental.upsert import (
    FEED_VERSION_COLUMNS,
    PURCHASE_KEY,
    applied_lines,
    get_latest_lines,
    replace_purchases,
)
from tillhouse.jobs.layers import silver_table
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import limit_join_partition_size
from tillhouse.plans.cleaning import to_silver
from tillhouse.quality.deliveries import reconcile_deliveries
from tillhouse.quality.layouts import validate_file_schemas
from tillhouse.quality.quarantine import get_parse_errors
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PURCHASE_COLUMNS, require_columns

_LINE_KEY = ["file_id", "line_no"]
_FEED_COLUMNS = (*PURCHASE_KEY, *PURCHASE_COLUMNS, *FEED_VERSION_COLUMNS)
_INVALID_DELIVERY_STATUSES = ("unregistered", "short", "over")


class ValidatedIngest:
    """Load only parseable lines from complete, well-formed files into a Silver table.

    Each run's file and line validation results are stored alongside the table, including the raw
    values and failure reasons of every rejected line. A run counts only once it is committed.
    Retrying a failed run reuses its run ID and partitions, so nothing is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, silver_path: str):
        self._silver = silver_table(spark, silver_path)
        self._files, self._lines = (
            PartitionedTable(
                spark,
                self._silver.record_path(name),
                LOAD_RUN_COLUMN,
                "int",
                rebalance=False,
            )
            for name in ("checked_files", "checked_lines")
        )
        self._runs = self._silver.ledger("gated_runs")

    def run(
        self, feed_df: DataFrame, register_df: DataFrame, merchants_df: DataFrame
    ) -> None:
        """Validate the feed's files that have not already passed, and upsert their valid lines.

        A held file is revalidated on every run whose feed includes it.
        """
        require_columns(feed_df, _FEED_COLUMNS, "feed")
        feed_df = feed_df.select(*_FEED_COLUMNS)
        run_id = len(self._runs) + 1
        if not self._silver.exists():
            self._silver.replace([], to_silver(feed_df.limit(0), merchants_df))
        if run_id > 1:
            passed_files_df = (
                self._finished(self._files).filter(F.isnull("held")).select("file_id")
            )
            feed_df = lookup_join(feed_df, passed_files_df, ["file_id"], "left_anti")
        self._files.replace(
            [run_id],
            _validate_files(feed_df, register_df).withColumn(
                LOAD_RUN_COLUMN, F.lit(run_id)
            ),
        )
        line_results_df = materialize(
            _validate_lines(feed_df, self._files.read([run_id])), "checked-lines"
        )
        is_rejected = F.isnotnull("outcome")
        rejected_values = {
            name: F.when(is_rejected, F.col(name)) for name in PURCHASE_COLUMNS
        }
        self._lines.replace([run_id], line_results_df.withColumns(rejected_values))

        line_versions = applied_lines(self._silver)
        valid_df = get_latest_lines(
            line_results_df.filter(~is_rejected).select(*_FEED_COLUMNS)
        )
        updates_df = materialize(line_versions.news(valid_df), "good-lines")
        with limit_join_partition_size(updates_df, merchants_df):
            enriched_df = materialize(
                to_silver(updates_df, merchants_df), "named-lines"
            )
        replace_purchases(self._silver, updates_df, enriched_df)
        line_versions.record(updates_df)
        self._runs.append(run=run_id)

    def kept_out(self) -> DataFrame:
        """Return held and quarantined lines with their raw values, ``outcome`` and ``reasons``."""
        return self._latest_verdicts().filter(F.isnotnull("outcome"))

    def account(self) -> DataFrame:
        """Return each line's ``copies`` in the feed, ``outcome``, and Silver row count and amount.

        The outcome is ``held_delivery``, ``held_schema``, ``quarantined``, ``superseded`` (by a
        later valid line for the same purchase), or ``loaded``.
        """
        silver_totals_df = (
            self._silver.read()
            .groupBy(*_LINE_KEY)
            .agg(
                F.count("*").alias("silver_rows"),
                exact_sum("purchase_amount").alias("silver_amount"),
            )
        )
        merge_outcome = F.when(F.isnull("silver_rows"), "superseded").otherwise(
            "loaded"
        )
        return (
            self._latest_verdicts()
            .join(silver_totals_df, _LINE_KEY, "left")
            .select(
                *_LINE_KEY,
                *PURCHASE_KEY,
                "copies",
                F.coalesce("outcome", merge_outcome).alias("outcome"),
                zero_if_null("silver_rows").alias("silver_rows"),
                "silver_amount",
            )
        )

    def _finished(self, results_table: PartitionedTable) -> DataFrame:
        return results_table.read().filter(F.col(LOAD_RUN_COLUMN) <= len(self._runs))

    def _latest_verdicts(self) -> DataFrame:
        latest_runs_df = (
            self._finished(self._files)
            .groupBy("file_id")
            .agg(F.max(LOAD_RUN_COLUMN).alias(LOAD_RUN_COLUMN))
        )
        return lookup_join(
            self._finished(self._lines),
            latest_runs_df,
            ["file_id", LOAD_RUN_COLUMN],
            "left_semi",
        )


def _validate_files(feed_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Validate each non-empty file, returning any hold reason in ``held`` and errors in ``faults``."""
    deliveries_df = reconcile_deliveries(register_df, feed_df).filter(
        F.col("stored_rows") > 0
    )
    blocking_by_file = (
        validate_file_schemas(register_df).filter("blocking").groupBy("file_id")
    )
    findings = F.sort_array(F.collect_list(F.concat_ws(" ", "finding", "column_name")))
    schema_errors_df = blocking_by_file.agg(
        F.array_join(findings, ",").alias("findings")
    )
    is_invalid_delivery = F.col("status").isin(*_INVALID_DELIVERY_STATUSES)
    return deliveries_df.join(schema_errors_df, "file_id", "left").select(
        "file_id",
        F.when(is_invalid_delivery, "held_delivery")
        .when(F.isnotnull("findings"), "held_schema")
        .alias("held"),
        F.when(is_invalid_delivery, F.col("status"))
        .otherwise(F.col("findings"))
        .alias("faults"),
    )


def _validate_lines(feed_df: DataFrame, file_results_df: DataFrame) -> DataFrame:
    """Deduplicate and validate feed lines, counting occurrences in ``copies``.

    ``outcome`` and ``reasons`` are null for valid lines.
    """
    distinct_lines_df = feed_df.groupBy(*_FEED_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    results_df = lookup_join(
        materialize(distinct_lines_df, "distinct-lines"),
        file_results_df,
        ["file_id"],
        "inner",
    )
    results_df = results_df.withColumn(
        "reasons", F.coalesce("faults", get_parse_errors(feed_df))
    )
    outcome = F.coalesce("held", F.when(F.isnotnull("reasons"), "quarantined"))
    return results_df.withColumn("outcome", outcome).drop("held", "faults")
