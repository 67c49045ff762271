"""Incrementally update Gold after merges, corrections or reruns of Silver month partitions.

Silver tracks which partitions were replaced and which of those changes each downstream table has
processed. Callers therefore don't need to specify what changed, and an interrupted update is
completed by the next one. After a full overwrite of Silver, publish Gold in full instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.layers import (
    AVERAGE_SALE,
    MERCHANT_POPULARITY,
    PEAK_HOURS,
    SALES_CELLS,
    TOP_MERCHANTS,
    GoldTable,
    silver_table,
)
from tillhouse.operators.sizing import limit_partition_size
from tillhouse.plans.gold import MERCHANT_GRAIN, cells_to_sales
from tillhouse.plans.sales import Sales, SilverSales, AggregatedSales
from tillhouse.session import run_concurrently
from tillhouse.sources.partitioned import PartitionedTable

# Below this many purchases per group, maintaining pre-aggregates costs more than rescanning Silver.
_MIN_AGGREGATION_RATIO = 4


def update_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Update all five published Gold tables for the Silver month partitions that changed.

    Tables that span all months are rebuilt from monthly aggregates: peak hours from the sales
    cells, and the two merchant tables from pre-aggregates stored alongside Silver. The first update
    that needs those backfills them for every month. If pre-aggregating would barely reduce the row
    count, the merchant tables scan the few Silver columns they need instead.
    """
    silver = silver_table(spark, silver_path)

    def update_top_merchants() -> None:
        update_month_partitions(spark, TOP_MERCHANTS, silver_path, gold_path)

    def update_sales_cells_and_peak_hours() -> None:
        update_month_partitions(spark, SALES_CELLS, silver_path, gold_path)
        PEAK_HOURS.overwrite(
            cells_to_sales(SALES_CELLS.read(spark, gold_path)), gold_path
        )

    def update_merchant_tables() -> None:
        use_preaggregates = _should_preaggregate(silver.read(changed_months))
        sales = (
            _refresh_merchant_totals(silver)
            if use_preaggregates
            else SilverSales(silver.read())
        )
        run_concurrently(
            spark,
            [
                lambda: AVERAGE_SALE.overwrite(sales, gold_path),
                lambda: MERCHANT_POPULARITY.overwrite(sales, gold_path),
            ],
        )

    with silver.changes_unseen_by(gold_path) as changed_months:
        if changed_months:
            with limit_partition_size(silver.read()):
                run_concurrently(
                    spark,
                    [
                        update_merchant_tables,
                        update_sales_cells_and_peak_hours,
                        update_top_merchants,
                    ],
                )


def update_month_partitions(
    spark: SparkSession, table: GoldTable, silver_path: str, gold_path: str
) -> None:
    """Overwrite the changed month partitions of one Gold table, leaving the others untouched."""
    silver = silver_table(spark, silver_path)
    target = table.by_month(spark, gold_path)
    if not target.exists():
        raise FileNotFoundError(f"publish {target.path} in full before updating it")
    with silver.changes_unseen_by(target.path) as changed_months:
        if changed_months:
            purchases_df = silver.read(changed_months)
            with limit_partition_size(purchases_df):
                target.replace(
                    changed_months, table.question(SilverSales(purchases_df))
                )


def _should_preaggregate(purchases_df: DataFrame) -> bool:
    group_count = F.approx_count_distinct(F.xxhash64(*MERCHANT_GRAIN))
    return purchases_df.agg(
        group_count * _MIN_AGGREGATION_RATIO <= F.count("*")
    ).first()[0]


def _refresh_merchant_totals(silver: PartitionedTable) -> Sales:
    """Refresh and return the pre-aggregated merchant totals.

    The totals have their own checkpoint, so they also pick up changes from runs that skipped them.
    """
    totals_table = PartitionedTable(silver.spark, silver.record_path("merchant_totals"))
    full_builds = totals_table.ledger("full_builds")
    with silver.changes_unseen_by(totals_table.path) as changed_months:
        if len(full_builds):
            totals_table.replace(
                changed_months,
                SilverSales(silver.read(changed_months)).by(*MERCHANT_GRAIN),
            )
        else:
            totals_table.overwrite(SilverSales(silver.read()).by(*MERCHANT_GRAIN))
            full_builds.append(grain=MERCHANT_GRAIN)
    return AggregatedSales(totals_table.read())
