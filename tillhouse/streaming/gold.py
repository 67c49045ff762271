"""Gold tables updated incrementally from the purchase stream. Results match the batch versions."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.jobs.layers import TOP_MERCHANTS
from tillhouse.plans import gold
from tillhouse.plans.sales import RawSales, Sales, AggregatedSales
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import PURCHASE_COLUMNS
from tillhouse.streaming.base import PURCHASE_SCHEMA, StreamJob


@dataclass(frozen=True)
class _RunningTotals(StreamJob):
    """Merge each batch exactly once into ``totals``, aggregated by grain, partitioned by month."""

    schema: ClassVar[str] = PURCHASE_SCHEMA
    grain: ClassVar[tuple[str, ...]]

    merchants: DataFrame

    @property
    def _totals(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.output}/totals")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = stream_df.select(*PURCHASE_COLUMNS)
        sales = RawSales(purchases, self.merchants)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add(sales.of(batch_df), batch_id)

        return {"totals": purchases.writeStream.foreachBatch(process_batch)}

    def _add(self, sales: Sales, batch_id: int) -> None:
        self._totals.merge(
            sales.by(*self.grain),
            lambda totals: AggregatedSales(totals).by(*self.grain),
            label=f"batch-{batch_id}",
        )


@dataclass(frozen=True)
class LiveSalesCells(_RunningTotals):
    """Maintain total sales, count and mean installments per city, category, month and hour."""

    grain: ClassVar[tuple[str, ...]] = gold.CELL_GRAIN

    def read(self) -> DataFrame:
        return gold.to_sales_cells(self._totals.read())


@dataclass(frozen=True)
class LiveTopMerchants(_RunningTotals):
    """Maintain the top five merchants per month and city in ``q1``.

    Totals are kept for all merchants, because a refund can drop one out of the top five and any
    other may replace it. After each batch, rankings are recomputed for the affected months.
    """

    grain: ClassVar[tuple[str, ...]] = (*gold.MONTH_AND_CITY, "merchant_name")

    def read(self) -> DataFrame:
        return TOP_MERCHANTS.read(self.spark, self.output)

    def _add(self, sales: Sales, batch_id: int) -> None:
        super()._add(sales, batch_id)
        ranking = TOP_MERCHANTS.by_month(self.spark, self.output)
        with self._totals.changes_unseen_by(ranking.path) as months:
            ranking.replace(
                months, gold.top_merchants(AggregatedSales(self._totals.read(months)))
            )
