"""Apply merchant renames, closures and sign-ups to the stored layers without reading raw purchases.

A merchant with duplicate rows in the export has each of its purchases stored once per row. Its
first change removes those duplicates, which must happen exactly once. Each batch is therefore
persisted and numbered before any layer is modified, each layer records the batch number, and an
interrupted batch is completed before the next one starts.

When Bronze and Silver hold the same purchases, neither needs a staging copy: Bronze is rebuilt from
Silver, then Silver from Bronze. Silver is reserved throughout, so an interrupted batch must be
reapplied before other jobs can update Silver.
"""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.incremental.gold import update_gold
from tillhouse.incremental.upsert import CHANGE_VERSION_COLUMNS, AppliedVersions
from tillhouse.jobs.layers import Layers, bronze_table, silver_table, with_bronze_month
from tillhouse.merchants.directory import build_change_states
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.joins import lookup_join, split_by_match
from tillhouse.plans.cleaning import (
    FEATURE_COLUMNS,
    derive_features,
    clean_merchants,
    name_or_id,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.partitioned import PartitionValue, PartitionedTable
from tillhouse.sources.tables import require_columns, store


class MerchantRenames:
    """Applies merchant changes to the layers. ``merchants`` is the export they were built with."""

    def __init__(self, spark: SparkSession, merchants: DataFrame, layers: Layers):
        self._spark = spark
        self._merchants = merchants
        self._layers = layers
        self._bronze = bronze_table(spark, layers.bronze)
        self._applied = AppliedVersions(
            self._bronze, "applied_renames", "merchant_id", CHANGE_VERSION_COLUMNS
        )
        self._batches = self._bronze.ledger("rename_batches")

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of change records into Bronze, Silver and Gold.

        A closed or unnamed merchant uses its id as its name. An older change never overwrites a
        newer one, so the result is independent of ordering, replays and batching.
        """
        require_columns(
            changes,
            ("merchant_id", *CHANGE_VERSION_COLUMNS, "op", "merchant_name"),
            "changes",
        )
        self._finish_batch()
        pending = self._applied.news(
            get_latest_per_key(
                build_change_states(changes), ["merchant_id"], CHANGE_VERSION_COLUMNS
            )
        )
        copy_counts = (
            self.merchants().groupBy("merchant_id").agg(F.count("*").alias("copies"))
        )
        label = f"renames-{len(self._batches)}"
        batch = store(
            pending.join(copy_counts, "merchant_id", "left"),
            self._bronze.record_path(label),
        )
        if not batch.isEmpty():
            self._batches.append(unfinished=label)
            self._finish_batch()
        update_gold(self._spark, self._layers.silver, self._layers.gold)

    def merchants(self) -> DataFrame:
        """Return the export with changes applied. Later loads must use it for merchant names."""
        cleaned = clean_merchants(self._merchants)
        applied = self._applied.read()
        if applied is None:
            return cleaned
        latest_states = get_latest_per_key(
            applied, ["merchant_id"], CHANGE_VERSION_COLUMNS
        )
        unchanged = cleaned.join(latest_states, "merchant_id", "left_anti")
        return unchanged.union(
            latest_states.filter("is_active").select(*cleaned.columns)
        )

    def _finish_batch(self) -> None:
        if label := self._batches.last().get("unfinished"):
            batch = self._spark.read.parquet(self._bronze.record_path(label))
            silver = silver_table(self._spark, self._layers.silver)
            _rename_layers(self._bronze, silver, batch, label)
            self._applied.record(batch, "is_active", "merchant_name")
            self._batches.append(finished=label)


def _rename_layers(
    bronze: PartitionedTable, silver: PartitionedTable, batch: DataFrame, label: str
) -> None:
    """Rewrite each layer from the other if they are in sync, otherwise from a staging copy."""
    months = silver.reserved_for(label)
    if not (months or bronze.has_change(label) or silver.has_change(label)):
        if months := _get_in_sync_months(bronze, silver, batch):
            silver.reserve(months, label)
    if not months:
        rewrite_tasks = [
            partial(_rename_in_layer, layer, batch, label) for layer in (bronze, silver)
        ]
        run_concurrently(bronze.spark, rewrite_tasks)
        return
    if not bronze.has_change(label):
        rows = _apply_renames(silver.read(months).drop(*FEATURE_COLUMNS), batch)
        bronze.replace(months, with_bronze_month(rows), label)
    silver.replace(
        months, derive_features(bronze.read(months).drop(bronze.column)), label
    )


def _rename_in_layer(layer: PartitionedTable, batch: DataFrame, label: str) -> None:
    """Rewrite the month partitions in which the batch's merchants have purchases."""
    if not layer.has_change(label):
        months = _get_affected_months(layer, batch)
        layer.rewrite(months, _apply_renames(layer.read(months), batch), label)


def _get_in_sync_months(
    bronze: PartitionedTable, silver: PartitionedTable, batch: DataFrame
) -> list[PartitionValue]:
    """Return the affected months if their rows match in both layers, otherwise an empty list."""
    spark, tables = bronze.spark, (bronze, silver)
    purchases = bronze.read().drop(bronze.column)
    is_hashable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in purchases.dtypes
    )
    if (
        not is_hashable
        or purchases.dtypes != silver.read().drop(*FEATURE_COLUMNS).dtypes
    ):
        return []
    bronze_months, silver_months = run_concurrently(
        spark, [partial(_get_affected_months, layer, batch) for layer in tables]
    )
    if bronze_months != silver_months:
        return []
    checksum_tasks = [
        partial(_checksum, layer.read(bronze_months), purchases.columns)
        for layer in tables
    ]
    bronze_checksum, silver_checksum = run_concurrently(spark, checksum_tasks)
    return bronze_months if bronze_checksum == silver_checksum else []


def _checksum(rows: DataFrame, names: list[str]) -> Row:
    """Return the row count and hash sum. Null flags are hashed too, as xxhash64 skips nulls."""
    columns = list(map(quoted, names))
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()


def _get_affected_months(
    layer: PartitionedTable, batch: DataFrame
) -> list[PartitionValue]:
    existing = layer.read().select("merchant_id", layer.column)
    renames = _build_rename_lookup(existing, batch)
    candidates, _ = split_by_match(existing, renames, "merchant_id")
    return layer.partitions_of(
        lookup_join(candidates, renames, ["merchant_id"], "left_semi")
    )


def _apply_renames(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Rename the batch's merchants and remove duplicates caused by their repeated export rows."""
    renames = _build_rename_lookup(existing, batch)
    copy_count = F.col("_copies")
    name = F.when(copy_count.isNull(), F.col("merchant_name")).otherwise(
        name_or_id("_new_name")
    )
    columns = list(map(quoted, existing.columns))

    candidates, unmatched = split_by_match(existing, renames, "merchant_id")
    rows = lookup_join(candidates, renames, ["merchant_id"]).withColumn(
        "merchant_name", name
    )
    non_duplicated = rows.filter(copy_count.isNull() | (copy_count == 1))

    duplicate_merchants = renames.filter(copy_count > 1)
    candidates, _ = split_by_match(existing, duplicate_merchants, "merchant_id")
    rows = lookup_join(
        candidates, duplicate_merchants, ["merchant_id"], "inner"
    ).withColumn("merchant_name", name)
    purchase_counts = rows.groupBy(*columns).agg(
        F.ceil(F.count("*") / F.max(copy_count)).alias("_purchases")
    )
    deduplicated = purchase_counts.withColumn(
        "_purchase", F.explode(F.sequence(F.lit(1), "_purchases"))
    )
    return (
        non_duplicated.select(*columns)
        .union(deduplicated.select(*columns))
        .union(unmatched)
    )


def _build_rename_lookup(existing: DataFrame, batch: DataFrame) -> DataFrame:
    return batch.select(
        F.col("merchant_id").try_cast(existing.schema["merchant_id"].dataType),
        F.col("merchant_name").alias("_new_name"),
        F.coalesce("copies", F.lit(1)).alias("_copies"),
    )
