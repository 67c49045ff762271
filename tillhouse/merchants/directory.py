"""Merchant dimension with exactly one name per merchant ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.text import null_if_empty
from tillhouse.incremental.upsert import CHANGE_VERSION_COLUMNS, is_delete
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.cleaning import clean_merchants, name_or_id, one_name_per_id
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import move_columns_to_front

ROWS_PER_BUCKET = 250_000


def attach_canonical_name(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add each merchant's lexicographically smallest name to purchases, avoiding join fan-out.

    ``name_choices`` is the number of distinct candidate names for the merchant.
    """
    canonical_names = (
        clean_merchants(merchants, purchases)
        .distinct()
        .groupBy("merchant_id")
        .agg(
            F.min("merchant_name").alias("merchant_name"),
            F.count("merchant_name").alias("name_choices"),
        )
    )
    enriched = lookup_join(purchases, canonical_names, ["merchant_id"]).withColumns(
        {"merchant_name": name_or_id(), "name_choices": zero_if_null("name_choices")}
    )
    return move_columns_to_front(enriched, purchases.columns)


def build_initial_states(merchants: DataFrame) -> DataFrame:
    """Build each merchant's initial state, with a null version that sorts before any change."""
    return one_name_per_id(merchants).select(
        "merchant_id",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(True).alias("is_active"),
        "merchant_name",
    )


def build_change_states(changes: DataFrame) -> DataFrame:
    """Convert CDC records to merchant states with the schema of :func:`build_initial_states`."""
    return changes.filter(F.col("merchant_id") != "").select(
        "merchant_id",
        *CHANGE_VERSION_COLUMNS,
        (~is_delete()).alias("is_active"),
        F.when(~is_delete(), null_if_empty("merchant_name")).alias("merchant_name"),
    )


class MerchantDirectory:
    """Persisted merchant table, maintained by merging CDC inserts, updates and deletes.

    Each row stores its change version and deleted merchants remain as tombstones, so merges are
    idempotent and independent of ordering and batching. Rows are hash-partitioned into buckets by
    merchant ID, and a batch rewrites only the affected buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, "bucket", "int")
        self._layout = self._table.ledger("layout")

    def reset(self, merchants: DataFrame, bucket_rows: int = ROWS_PER_BUCKET) -> None:
        """Overwrite the table from a snapshot, with about ``bucket_rows`` input rows per bucket."""
        num_buckets = 1 + merchants.count() // bucket_rows
        states = build_initial_states(merchants).withColumn("is_listed", F.lit(True))
        self._table.overwrite(_with_bucket(states, num_buckets))
        self._layout.append(buckets=num_buckets)

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of merchant CDC records."""
        if not self._layout:
            raise FileNotFoundError(
                f"{self._table.path} holds no merchant list; reset it first"
            )
        states = build_change_states(changes).withColumn("is_listed", F.lit(False))
        self._table.merge(
            _with_bucket(states, self._layout.last()["buckets"]), _get_latest_states
        )

    def read(self) -> DataFrame:
        """Return the active merchants. ``origin`` is ``kept``, ``updated`` or ``inserted``."""
        origin = F.when(F.isnull("change_id"), "kept").when(
            F.col("is_listed"), "updated"
        )
        return (
            self._table.read()
            .filter("is_active")
            .select(
                "merchant_id",
                "merchant_name",
                origin.otherwise("inserted").alias("origin"),
                F.col("change_id").alias("last_change_id"),
            )
        )


def _with_bucket(states: DataFrame, num_buckets: int) -> DataFrame:
    return states.withColumn(
        "bucket", F.pmod(F.xxhash64("merchant_id"), num_buckets).cast("int")
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    keys = ["bucket", "merchant_id"]
    return get_latest_per_key(
        states, keys, CHANGE_VERSION_COLUMNS, is_listed=F.bool_or("is_listed")
    )
