"""Read-only summaries of job outputs. All metrics are computed from the stored files."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_label, utc_month
from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import exact_sum
from tillhouse.jobs.layers import (
    GOLD_TABLES,
    SALES_CELLS,
    Layers,
    read_bronze,
    read_silver,
)
from tillhouse.plans.cleaning import normalize
from tillhouse.session import run_concurrently

# The column of each Gold table whose sum serves as its control total.
_GOLD_MEASURES = {
    "q1": "purchase_total",
    "q2": "avg_amount",
    "q3": "total_sales",
    "q4": "tx_count",
    "q5": "sales_amount",
}

# Maps table-specific measures to shared column names in the union of the Gold tables.
_UNION_COLUMN_ALIASES = {
    "purchase_total": "amount",
    "avg_amount": "amount",
    "total_sales": "amount",
    "sales_amount": "amount",
    "sales_count": "tx_count",
}
_UNION_COLUMNS = (
    *(
        "gold_table",
        "year_month",
        "city_id",
        "state_id",
        "category",
        "hour",
        "merchant_name",
    ),
    *(
        "amount",
        "tx_count",
        "rank",
        "category_tx_count",
        "city_tx_total",
        "category_share",
    ),
    "avg_installments",
)


def compute_control_totals(
    spark: SparkSession,
    label_col: str,
    datasets: Mapping[str, tuple[Callable[[], DataFrame], str]],
) -> DataFrame:
    """Return one row per dataset with its name in ``label_col``, row count and measure total.

    Each dataset is a (reader, measure column) pair. File listing runs concurrently across datasets.
    """

    def summarize_dataset(name: str) -> DataFrame:
        read, measure = datasets[name]
        return read().agg(
            F.lit(name).alias(label_col),
            F.count("*").alias("row_count"),
            exact_sum(measure).alias("measure_total"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(summarize_dataset, name) for name in datasets]
        ),
    )


def summarize_layers(spark: SparkSession, layers: Layers) -> DataFrame:
    """Return the row count and control total of Bronze, Silver and each Gold table."""
    datasets = {
        "bronze": (partial(read_bronze, spark, layers.bronze), "purchase_amount"),
        "silver": (partial(read_silver, spark, layers.silver), "purchase_amount"),
    }
    for table in GOLD_TABLES:
        datasets[table.name] = (
            partial(table.read, spark, layers.gold),
            _GOLD_MEASURES[table.name],
        )
    return compute_control_totals(spark, "dataset", datasets)


def union_gold_tables(spark: SparkSession, gold_path: str) -> DataFrame:
    """Union the five Gold tables for tools that import a single table. Missing columns are null."""
    tables = [
        table.read(spark, gold_path)
        .withColumnsRenamed(_UNION_COLUMN_ALIASES)
        .withColumn("gold_table", F.lit(table.name))
        for table in GOLD_TABLES
    ]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return union_df.select(*_UNION_COLUMNS)


def reconcile_layers(transactions: DataFrame, layers: Layers) -> DataFrame:
    """Reconcile monthly row counts and amounts across the raw purchases, Bronze, Silver and Gold.

    ``status`` is ``broken`` if a layer has missing or unexpected data, ``inflated`` if duplicate
    merchant rows caused join fan-out, and ``ok`` otherwise.
    """
    spark = transactions.sparkSession
    cells = SALES_CELLS.read(spark, layers.gold)
    monthly_totals = {
        "raw": _aggregate_by_purchase_month(normalize(transactions)),
        "bronze": _aggregate_by_purchase_month(read_bronze(spark, layers.bronze)),
        "silver": _aggregate_by_month(
            read_silver(spark, layers.silver), F.count("*"), "purchase_amount"
        ),
        "gold": _aggregate_by_month(cells, F.sum("sales_count"), "sales_amount"),
    }
    tagged_totals = [
        totals.withColumn("layer", F.lit(layer))
        for layer, totals in monthly_totals.items()
    ]

    def pivot_metric(layer: str, metric: str) -> Column:
        return zero_if_null(
            F.max(F.when(F.col("layer") == layer, F.col(metric)))
        ).alias(f"{layer}_{metric}")

    pivoted_totals = (
        reduce(DataFrame.union, tagged_totals)
        .groupBy("year_month")
        .agg(
            *(pivot_metric(layer, "rows") for layer in monthly_totals),
            *(pivot_metric(layer, "amount") for layer in ("raw", "silver", "gold")),
        )
    )
    row_count_diff = F.col("bronze_rows") - F.col("raw_rows")
    has_mismatch = (
        (row_count_diff < 0)
        | (F.col("silver_rows") != F.col("bronze_rows"))
        | (F.col("gold_rows") != F.col("silver_rows"))
        | _totals_differ(F.col("gold_amount"), F.col("silver_amount"))
    )
    status = (
        F.when(has_mismatch, "broken")
        .when(row_count_diff > 0, "inflated")
        .otherwise("ok")
    )
    return pivoted_totals.withColumn("status", status)


def _aggregate_by_month(df: DataFrame, row_count: Column, amount_col: str) -> DataFrame:
    total = exact_sum(amount_col).alias("amount")
    return df.groupBy("year_month").agg(row_count.alias("rows"), total)


def _aggregate_by_purchase_month(purchases: DataFrame) -> DataFrame:
    purchases_with_month = purchases.withColumn(
        "year_month", utc_month("purchase_date")
    )
    totals = _aggregate_by_month(purchases_with_month, F.count("*"), "purchase_amount")
    return totals.withColumn("year_month", month_label("year_month"))


def _totals_differ(total: Column, other: Column) -> Column:
    """Check if totals differ by at least half a cent, or a relative tolerance if very large."""
    return F.abs(total - other) >= F.greatest(F.lit(0.005), F.abs(total) * 1e-15)
