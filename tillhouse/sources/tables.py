"""Input table readers, schema helpers and unpartitioned Parquet writers."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.session import run_concurrently

# Purchase attributes, in the column order used by every table.
PURCHASE_COLUMNS = (
    "merchant_id",
    "purchase_date",
    "purchase_amount",
    "installments",
    "category",
    "city_id",
    "state_id",
)


@dataclass(frozen=True)
class Tables:
    """Input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.parquet(self.path(name))

    @property
    def transactions(self) -> DataFrame:
        """The purchase history: one row per delivery of a purchase, so ids may be duplicated."""
        return self.read("card_transactions")

    @property
    def merchants(self) -> DataFrame:
        """The merchant export. All columns are strings, and ids may be duplicated."""
        return self.read("merchants")

    @property
    def feed(self) -> DataFrame:
        """Raw rows from the acquirers' daily files, with dates and numbers as unparsed strings."""
        return self.read("transaction_feed")

    @property
    def feed_files(self) -> DataFrame:
        """The manifest of delivered files, with the metadata declared by their senders."""
        return self.read("feed_files")

    @property
    def transaction_changes(self) -> DataFrame:
        """Purchase corrections and cancellations, with duplicate and out-of-order events."""
        return self.read("transaction_changes")

    @property
    def transaction_cards(self) -> DataFrame:
        """The card used for each purchase or refund, if known."""
        return self.read("transaction_cards")

    @property
    def merchant_changes(self) -> DataFrame:
        """Merchant renames, closures, takeovers and sign-ups. May be duplicated or out of order."""
        return self.read("merchant_changes")


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], role: str
) -> None:
    """Raise an error listing all missing columns, so that a job fails before writing anything."""
    input_columns = {name.lower() for name in rows.columns}
    missing = [name for name in required_columns if name not in input_columns]
    if missing:
        raise ValueError(f"the {role} input lacks the column(s) {', '.join(missing)}")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    input_columns = {name.lower() for name in rows.columns}
    return rows.select(
        *(
            (
                F.col(quoted(field.name))
                if field.name.lower() in input_columns
                else F.lit(None)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(reduce(and_, map(F.isnotnull, columns)))


def move_columns_to_front(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reorder columns so that the given ones come first."""
    return rows.select(*map(quoted, dict.fromkeys([*columns, *rows.columns])))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory with ``rows`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_concurrently(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Run :func:`store` on several tables concurrently, writing each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(store, rows, f"{output_dir}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))
