"""Completeness, duplicate and latency checks for feed deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    MICROS_PER_SECOND,
    micros_between,
    month_label,
    utc_month,
)
from tillhouse.functions.columns import floor_div, zero_if_null, sum_where
from tillhouse.operators.groups import GroupTotal, with_group_totals
from tillhouse.operators.quantiles import at_percent, values_at
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PURCHASE_COLUMNS, filter_not_null


def reconcile_deliveries(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each file's received line count with the count declared by its sender.

    ``status`` is ``complete``, ``short``, ``over``, ``undeclared`` (no declared count) or
    ``unregistered`` (not in the ``files`` manifest). Duplicate line numbers are counted once.
    """
    received_counts = feed.groupBy("file_id").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    manifest = files.select("file_id", "acquirer", "business_date", "declared_rows")
    joined = manifest.withColumn("registered", F.lit(True)).join(
        received_counts, "file_id", "full"
    )
    actual_count = zero_if_null("distinct_lines")
    declared_count = F.col("declared_rows")
    status = (
        F.when(F.isnull("registered"), "unregistered")
        .when(declared_count.isNull(), "undeclared")
        .when(actual_count < declared_count, "short")
        .when(actual_count > declared_count, "over")
        .otherwise("complete")
    )
    return joined.select(
        *manifest.columns,
        zero_if_null("stored_rows").alias("stored_rows"),
        actual_count.alias("distinct_lines"),
        status.alias("status"),
    )


def find_duplicate_files(feed: DataFrame) -> DataFrame:
    """Find files whose lines exactly match those of an earlier file with a different id.

    Loading both would double-count their purchases. Files are compared by a 128-bit fingerprint
    aggregated from per-line hashes, so a file's contents are never collected in one place.
    """
    line_json = F.to_json(F.struct("line_no", "transaction_id", *PURCHASE_COLUMNS))
    hashes = {f"half_{seed}": F.xxhash64(F.lit(seed), line_json) for seed in range(2)}
    hashed_lines = (
        feed.withColumns(hashes).select("file_id", "received_at", *hashes).distinct()
    )
    fingerprints = hashed_lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.max("received_at").alias("arrived_at"),
        *(F.bit_xor(hash_col).alias(hash_col) for hash_col in hashes),
    )
    earliest = GroupTotal(F.min, F.struct("arrived_at", "file_id"), list(hashes))
    files = with_group_totals(
        materialize(fingerprints, "fingerprints"), "file_id", first=earliest
    )
    return files.filter(F.col("file_id") != F.col("first.file_id")).select(
        "file_id",
        "line_count",
        "arrived_at",
        F.col("first.file_id").alias("original_file_id"),
    )


def find_delivery_gaps(files: DataFrame) -> DataFrame:
    """Find date ranges for which an acquirer delivered no files.

    One file per day is expected from each acquirer, from its first business date to the latest date
    across all acquirers. A gap that extends to that date is flagged ``still_open``.
    """
    latest = files.agg(F.max("business_date")).scalar()
    deliveries = (
        files.select("acquirer", "business_date")
        .distinct()
        .withColumn("latest", latest)
    )
    window = Window.partitionBy("acquirer").orderBy("business_date")
    day_before_next = F.date_sub(F.lead("business_date").over(window), 1)
    intervals = deliveries.withColumn("gap_end", F.coalesce(day_before_next, "latest"))
    return intervals.filter(F.col("gap_end") > F.col("business_date")).select(
        "acquirer",
        F.date_add("business_date", 1).alias("gap_start"),
        "gap_end",
        F.datediff("gap_end", "business_date").alias("missing_days"),
        (F.col("gap_end") == F.col("latest")).alias("still_open"),
    )


def compute_arrival_delay_stats(transactions: DataFrame) -> DataFrame:
    """Compute the exact median, p99 and maximum arrival delay in seconds per purchase month.

    Use these to size the lookback window for incremental runs. Also counts purchases received in a
    later month, and those whose ``received_at`` precedes their ``purchase_date``.
    """
    delay_micros = micros_between("purchase_date", "received_at")
    delays = filter_not_null(transactions, "purchase_date").groupBy(
        utc_month("purchase_date").alias("month"),
        (utc_month("received_at") > utc_month("purchase_date")).alias("after_month"),
        floor_div(delay_micros, MICROS_PER_SECOND).alias("delay"),
    )
    delays = materialize(delays.count(), "delays")
    counts = delays.groupBy("month").agg(
        F.sum("count").alias("tx_count"),
        F.max("delay").alias("max_seconds"),
        sum_where("count", F.col("after_month")).alias("after_month_count"),
        sum_where("count", F.col("delay") < 0).alias("early_count"),
    )
    quantiles = values_at(
        delays,
        ["month"],
        "delay",
        p50_seconds=at_percent(50),
        p99_seconds=at_percent(99),
    )
    return counts.join(quantiles, "month").select(
        month_label("month").alias("year_month"),
        "tx_count",
        "p50_seconds",
        "p99_seconds",
        "max_seconds",
        "after_month_count",
        "early_count",
    )
