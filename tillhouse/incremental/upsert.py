"""Upsert purchases by id into a layer partitioned by month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.joins import lookup_join, filter_by_ids, split_by_match
from tillhouse.sources.files import Location
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import PURCHASE_COLUMNS, conform_to_schema

PURCHASE_KEY = ["transaction_id"]

# Ordering columns that determine the latest version of a record.
FEED_VERSION_COLUMNS = ["received_at", "file_id", "line_no"]
CHANGE_VERSION_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return a predicate for delete records. Any other operation sets the full record."""
    return F.col("op") == "delete"


def get_latest_lines(feed: DataFrame) -> DataFrame:
    """Return the most recently received feed line for each purchase."""
    return get_latest_per_key(feed, PURCHASE_KEY, FEED_VERSION_COLUMNS)


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change record for each purchase."""
    return get_latest_per_key(changes, PURCHASE_KEY, CHANGE_VERSION_COLUMNS)


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert, excluding deletes. Expects the latest change per purchase."""
    return changes.filter(~is_delete()).select(*PURCHASE_KEY, *PURCHASE_COLUMNS)


@dataclass(frozen=True)
class AppliedVersions:
    """Tracks the applied versions of each ``key`` in a layer's metadata.

    Versions are recorded after the layer is written, so any that an interrupted job did not
    record are still treated as pending.
    """

    layer: PartitionedTable
    name: str
    key: str
    version: Sequence[str]

    def read(self) -> DataFrame | None:
        """Return all recorded versions, or ``None`` if nothing has been recorded yet."""
        spark = self.layer.spark
        path = self.layer.record_path(self.name)
        return (
            spark.read.parquet(path)
            if Location(spark, f"{path}/*.parquet").exists()
            else None
        )

    def news(self, df: DataFrame) -> DataFrame:
        """Return the rows that are newer than every recorded version of their key."""
        applied = self.read()
        version = F.struct(*self.version)
        if applied is None:
            return df
        applied = applied.select(self.key, version).toDF(
            "applied_key", "applied_version"
        )
        is_stale = (F.col(self.key) == F.col("applied_key")) & (
            version <= F.col("applied_version")
        )
        return df.join(applied, is_stale, "left_anti")

    def record(self, df: DataFrame, *extra_columns: str) -> None:
        """Record the versions in ``df`` as applied to the layer."""
        versions = df.select(self.key, *self.version, *extra_columns)
        versions.write.mode("append").parquet(self.layer.record_path(self.name))


def applied_lines(layer: PartitionedTable) -> AppliedVersions:
    """Return the version tracker for feed lines applied to a layer."""
    return AppliedVersions(layer, "applied_lines", *PURCHASE_KEY, FEED_VERSION_COLUMNS)


def applied_corrections(silver: PartitionedTable) -> AppliedVersions:
    """Return the version tracker for change records applied to Silver."""
    return AppliedVersions(
        silver, "applied_corrections", *PURCHASE_KEY, CHANGE_VERSION_COLUMNS
    )


def replace_purchases(
    layer: PartitionedTable, ids: DataFrame, updates: DataFrame
) -> None:
    """Delete all existing rows for the given distinct ``ids`` and insert ``updates``.

    Only the id column is scanned to find the month partitions holding those purchases. Only those
    partitions and the ones receiving new rows are rewritten, so a purchase that changes month is
    also removed from its old partition.
    """
    layer.recover()
    existing = layer.read()
    ids = ids.select(*PURCHASE_KEY)
    matched = filter_by_ids(
        existing.select(*PURCHASE_KEY, layer.column), ids, "transaction_id"
    )
    months = layer.partitions_of(
        matched.select(layer.column).union(updates.select(layer.column))
    )
    candidates, unmatched = split_by_match(
        existing.filter(layer.within(months)), ids, "transaction_id"
    )
    unchanged = lookup_join(candidates, ids, PURCHASE_KEY, "left_anti").unionByName(
        unmatched
    )
    layer.rewrite(
        months, conform_to_schema(updates, existing.schema).unionByName(unchanged)
    )
