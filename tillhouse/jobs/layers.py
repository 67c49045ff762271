"""The Bronze, Silver and Gold layers and their full-refresh jobs.

Bronze holds cleaned purchases with merchant names, Silver adds month, hour and the installment
flag, and Gold has one table per business question. Tables are partitioned by month where possible,
so readers can prune partitions and incremental jobs can overwrite them individually.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import year_month
from tillhouse.functions.columns import quoted
from tillhouse.operators.sizing import limit_join_partition_size, limit_partition_size
from tillhouse.plans import cleaning, gold
from tillhouse.plans.sales import Sales, SilverSales
from tillhouse.session import run_concurrently
from tillhouse.sources.files import validate_paths
from tillhouse.sources.merchant_csv import read_merchant_csv
from tillhouse.sources.partitioned import PartitionedTable, compact_writer
from tillhouse.sources.tables import PURCHASE_COLUMNS, require_columns

# Bronze's partition column. It appears only in directory names, not in the data files.
BRONZE_MONTH_COLUMN = "bronze_month"


@dataclass(frozen=True)
class Layers:
    """Storage paths of the three layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, base_dir: str) -> "Layers":
        """Return layer paths as subdirectories of ``base_dir``."""
        return cls(f"{base_dir}/bronze", f"{base_dir}/silver", f"{base_dir}/gold")


@dataclass(frozen=True)
class RawInputs:
    """Paths and read options for the raw purchases (Parquet) and the merchant export (CSV).

    ``multi_line`` allows line breaks in quoted CSV fields. ``one_name_per_id`` deduplicates
    merchants by ID so that the join does not double-count purchases.
    """

    transactions: str
    merchants: str
    multi_line: bool = False
    one_name_per_id: bool = False

    @property
    def paths(self) -> dict[str, str]:
        """Input paths keyed by dataset name."""
        return {"transactions": self.transactions, "merchants": self.merchants}

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read transactions and merchants, raising if a required column is missing."""
        transactions = spark.read.parquet(self.transactions)
        require_columns(transactions, PURCHASE_COLUMNS, "transactions")
        merchants = read_merchants(
            spark, self.merchants, self.multi_line, self.one_name_per_id
        )
        return transactions, merchants


def read_merchants(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    one_name_per_id: bool = False,
) -> DataFrame:
    """Read the merchant export used for name lookups. See ``RawInputs`` for the options."""
    merchants = read_merchant_csv(spark, path, multi_line=multi_line)
    require_columns(merchants, ("merchant_id", "merchant_name"), "merchants")
    return cleaning.one_name_per_id(merchants) if one_name_per_id else merchants


@dataclass(frozen=True)
class GoldTable:
    """A Gold table's directory name, query and, if partitioned by month, column order."""

    name: str
    question: Callable[[Sales], DataFrame]
    monthly_columns: Sequence[str] = ()

    def by_month(self, spark: SparkSession, gold_path: str) -> PartitionedTable:
        """Return the underlying partitioned table. Applies only to tables partitioned by month."""
        return PartitionedTable(spark, f"{gold_path}/{self.name}")

    def overwrite(self, sales: Sales, gold_path: str) -> None:
        """Overwrite the table with the result of its query on ``sales``."""
        result = self.question(sales)
        with limit_partition_size(result):
            if self.monthly_columns:
                self.by_month(result.sparkSession, gold_path).overwrite(result)
            else:
                with compact_writer(result) as writer:
                    writer.mode("overwrite").parquet(f"{gold_path}/{self.name}")

    def read(self, spark: SparkSession, gold_path: str) -> DataFrame:
        """Read the table from storage."""
        if self.monthly_columns:
            return self.by_month(spark, gold_path).read().select(*self.monthly_columns)
        return spark.read.parquet(f"{gold_path}/{self.name}")


TOP_MERCHANTS = GoldTable("q1", gold.top_merchants, gold.TOP_MERCHANT_COLUMNS)
AVERAGE_SALE = GoldTable("q2", gold.average_sale)
PEAK_HOURS = GoldTable("q3", gold.peak_hours)
MERCHANT_POPULARITY = GoldTable("q4", gold.merchant_popularity)
SALES_CELLS = GoldTable("q5", gold.sales_cells, gold.CELL_COLUMNS)
GOLD_TABLES = (
    TOP_MERCHANTS,
    AVERAGE_SALE,
    PEAK_HOURS,
    MERCHANT_POPULARITY,
    SALES_CELLS,
)


def bronze_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the partitioned Bronze table at ``path``."""
    return PartitionedTable(spark, path, BRONZE_MONTH_COLUMN, rebalance=False)


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the partitioned Silver table at ``path``."""
    return PartitionedTable(spark, path, rebalance=False)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read Bronze without its partition column."""
    return spark.read.parquet(path).drop(BRONZE_MONTH_COLUMN)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver with the Bronze columns first, then month, hour and the installment flag."""
    df = silver_table(spark, path).read()
    return df.select(
        *map(quoted, df.drop(*cleaning.FEATURE_COLUMNS).columns),
        *cleaning.FEATURE_COLUMNS,
    )


def with_bronze_month(bronze: DataFrame) -> DataFrame:
    """Add the Bronze partition column."""
    return bronze.withColumn(BRONZE_MONTH_COLUMN, year_month("purchase_date"))


def write_bronze(
    transactions: DataFrame, merchants: DataFrame, bronze_path: str
) -> None:
    """Overwrite Bronze with cleaned purchases enriched with merchant names."""
    with limit_join_partition_size(transactions, merchants):
        bronze_df = with_bronze_month(cleaning.to_bronze(transactions, merchants))
        bronze_table(transactions.sparkSession, bronze_path).overwrite(bronze_df)


def write_silver(
    transactions: DataFrame, merchants: DataFrame, silver_path: str
) -> None:
    """Overwrite Silver directly from raw purchases, for deployments without a Bronze layer."""
    with limit_join_partition_size(transactions, merchants):
        silver_df = cleaning.to_silver(transactions, merchants)
        silver_table(transactions.sparkSession, silver_path).overwrite(silver_df)


def ingest(spark: SparkSession, inputs: RawInputs, bronze_path: str) -> None:
    """Ingest the raw files, overwriting Bronze. Invalid inputs fail before any write."""
    validate_paths(spark, inputs.paths, {"bronze": bronze_path})
    write_bronze(*inputs.read(spark), bronze_path)


def transform(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Derive features from Bronze and overwrite Silver. No shuffle is required."""
    validate_paths(spark, {"bronze": bronze_path}, {"silver": silver_path})
    silver_df = cleaning.derive_features(read_bronze(spark, bronze_path))
    silver_table(spark, silver_path).overwrite(silver_df)


def publish(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    *,
    one_by_one: bool = False,
    on_stored: Callable[[str], None] = lambda name: None,
) -> None:
    """Run the analytics job, rebuilding the five Gold tables from Silver.

    Four tables scan only the Silver columns they need; peak hours is rolled up from the stored
    sales cells. Writes run concurrently unless ``one_by_one`` is set to reduce load on a shared
    cluster. ``on_stored`` is called with each table's name after it is written.
    """
    validate_paths(spark, {"silver": silver_path}, {"gold": gold_path})
    purchases = read_silver(spark, silver_path)
    silver_sales = SilverSales(purchases)

    def overwrite_table(table: GoldTable, sales: Sales = silver_sales) -> None:
        table.overwrite(sales, gold_path)
        on_stored(table.name)

    def write_cells_and_peak_hours() -> None:
        overwrite_table(SALES_CELLS)
        overwrite_table(
            PEAK_HOURS, gold.cells_to_sales(SALES_CELLS.read(spark, gold_path))
        )

    merchant_tables = (TOP_MERCHANTS, AVERAGE_SALE, MERCHANT_POPULARITY)
    writes = [
        *(partial(overwrite_table, table) for table in merchant_tables),
        write_cells_and_peak_hours,
    ]
    with limit_partition_size(purchases):
        if one_by_one:
            for write in writes:
                write()
        else:
            run_concurrently(spark, writes)


def build_layers(transactions: DataFrame, merchants: DataFrame, layers: Layers) -> None:
    """Rebuild all three layers from the input DataFrames."""
    spark = transactions.sparkSession
    write_bronze(transactions, merchants, layers.bronze)
    transform(spark, layers.bronze, layers.silver)
    publish(spark, layers.silver, layers.gold)
