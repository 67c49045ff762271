"""Run the layer jobs on a data directory. Each call writes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import catalog, layers, summaries
from tillhouse.jobs.layers import Layers
from tillhouse.plans.sales import SilverSales
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import Tables

SCRATCH_DATABASE = "tillhouse_scratch"


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze, run the transformation job and return the resulting Silver table."""
    tables = Tables(spark, data_dir)
    paths = _create_scratch_layers(spark)
    layers.write_bronze(tables.transactions, tables.merchants, paths.bronze)
    layers.transform(spark, paths.bronze, paths.silver)
    return layers.read_silver(spark, paths.silver)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, run the analytics job and return the union of the five Gold tables."""
    paths = _build_scratch_silver(spark, data_dir)
    layers.publish(spark, paths.silver, paths.gold)
    return summaries.union_gold_tables(spark, paths.gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts across the raw input and the stored layers."""
    tables = Tables(spark, data_dir)
    paths = _create_scratch_layers(spark)
    transactions = tables.transactions
    layers.build_layers(transactions, tables.merchants, paths)
    return summaries.reconcile_layers(transactions, paths)


def catalog_gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the catalog tables for each top merchant's share of its city's sales."""
    paths = _build_scratch_silver(spark, data_dir)
    top_merchants = layers.TOP_MERCHANTS
    top_merchants.overwrite(
        SilverSales(layers.read_silver(spark, paths.silver)), paths.gold
    )
    table_names = (catalog.SILVER_TABLE, catalog.GOLD_TABLE_NAMES[top_merchants.name])
    table_paths = catalog.get_layer_table_paths(paths.silver, paths.gold)
    return _materialize_query(
        spark,
        {name: table_paths[name] for name in table_names},
        catalog.LEADER_SHARE_SQL,
    )


def adhoc_catalog_sql(
    spark: SparkSession, data_dir: str, sql: str = catalog.PEAK_HOUR_INSTALLMENTS_SQL
) -> DataFrame:
    """Materialize a query over the catalog tables. Defaults to installment share at peak hours."""
    paths = _build_scratch_silver(spark, data_dir)
    layers.publish(spark, paths.silver, paths.gold)
    return _materialize_query(
        spark, catalog.get_layer_table_paths(paths.silver, paths.gold), sql
    )


def _create_scratch_layers(spark: SparkSession) -> Layers:
    return Layers.under(create_scratch_dir(spark, "layers"))


def _build_scratch_silver(spark: SparkSession, data_dir: str) -> Layers:
    tables = Tables(spark, data_dir)
    paths = _create_scratch_layers(spark)
    layers.write_silver(tables.transactions, tables.merchants, paths.silver)
    return paths


def _materialize_query(
    spark: SparkSession, table_paths: dict[str, str], sql: str
) -> DataFrame:
    """Materialize the query result, because the next call re-registers the tables at new paths."""
    catalog.register_tables(
        spark, SCRATCH_DATABASE, table_paths, create_scratch_dir(spark, "database")
    )
    return catalog.export_query_result(
        spark, SCRATCH_DATABASE, sql, create_scratch_dir(spark, "answer")
    )
