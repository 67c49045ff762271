"""Publish the stored layers as external tables, so that analysts can query them by name."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import quoted
from tillhouse.sources.files import Location
from tillhouse.sources.tables import store

SILVER_TABLE = "silver_transactions"

# Catalog table name for each Gold directory.
GOLD_TABLE_NAMES = {
    "q1": "q1_top5_merchants",
    "q2": "q2_average_sale",
    "q3": "q3_peak_hours",
    "q4": "q4_merchant_popularity",
    "q5": "q5_sales_cells",
}

LEADER_SHARE_SQL = """
WITH cities AS (
    SELECT year_month, city_id,
           sum(rint(purchase_amount * 100)) / 100 AS city_total,
           count(*) AS city_tx_count
    FROM silver_transactions
    GROUP BY year_month, city_id
)
SELECT q.year_month, q.city_id, q.merchant_name, q.rank, q.purchase_total,
       c.city_total, c.city_tx_count,
       try_divide(q.purchase_total, c.city_total) AS sales_share
FROM q1_top5_merchants AS q
LEFT JOIN cities AS c ON q.year_month <=> c.year_month AND q.city_id <=> c.city_id
"""

PEAK_HOUR_INSTALLMENTS_SQL = """
WITH hours AS (
    SELECT category, hour, count(*) AS tx_count, sum(is_installment) AS installment_count
    FROM silver_transactions
    GROUP BY category, hour
)
SELECT p.category, p.hour, p.rank, p.total_sales, h.tx_count,
       h.installment_count / h.tx_count AS installment_share
FROM q3_peak_hours AS p
JOIN hours AS h ON p.category = h.category AND p.hour <=> h.hour
"""


def get_layer_table_paths(silver_path: str, gold_path: str) -> dict[str, str]:
    """Map the catalog names of the Silver and Gold tables to their paths."""
    gold_paths = {
        name: f"{gold_path}/{subdir}" for subdir, name in GOLD_TABLE_NAMES.items()
    }
    return {SILVER_TABLE: silver_path, **gold_paths}


def register_tables(
    spark: SparkSession,
    database: str,
    table_paths: Mapping[str, str],
    location: str | None = None,
) -> None:
    """Register Parquet directories as external tables. Dropping a table preserves its files.

    Rerun after a refresh to pick up new files, partitions and columns. ``location`` is the
    database directory, used only on creation; it defaults to the session's warehouse.
    """
    location_clause = (
        f" LOCATION {_quote_sql_literal(Location(spark, location).absolute())}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
    for name, path in table_paths.items():
        _register_table(
            spark, f"{quoted(database)}.{quoted(name)}", Location(spark, path)
        )


def query(spark: SparkSession, database: str, sql: str) -> DataFrame:
    """Run a read-only SQL query, resolving unqualified table names against ``database``.

    Statements with side effects, such as ``INSERT`` or ``DROP``, are rejected.
    """
    sql = sql.strip().rstrip(";")
    with _use_database(spark, database):
        try:
            spark.sql(f"SELECT 1 FROM (\n{sql}\n)")
        except ParseException as error:
            raise ValueError(f"not a valid read-only query: {sql}") from error
        return spark.sql(sql)


def export_query_result(
    spark: SparkSession, database: str, sql: str, output_path: str
) -> DataFrame:
    """Write a SQL query's result to Parquet and return a DataFrame over the written files."""
    return store(query(spark, database, sql), output_path)


def _register_table(spark: SparkSession, table: str, location: Location) -> None:
    if not location.exists():
        raise FileNotFoundError(
            f"there is nothing to register as {table}: {location.uri}"
        )
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; replacing it would lose its data"
            )
        spark.sql(f"DROP TABLE {table}")
    # An all-null partition column is inferred as void, so declare it as string.
    schema_ddl = ", ".join(
        f"{quoted(name)} {'string' if data_type == 'void' else data_type}"
        for name, data_type in spark.read.parquet(location.uri).dtypes
    )
    partition_dir = (location / "*=*").first_name()
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_dir.partition('=')[0])})"
        if partition_dir
        else ""
    )
    path_literal = _quote_sql_literal(location.absolute())
    spark.sql(
        f"CREATE TABLE {table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {path_literal}"
    )
    if partition_dir:
        spark.catalog.recoverPartitions(table)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[None]:
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quoted(database))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
