"""Event-time window aggregations over the purchase stream."""

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.calendar import duration_to_micros, micros_between, year_month
from tillhouse.functions.money import exact_sum
from tillhouse.functions.text import category_or_unknown
from tillhouse.operators.groups import get_latest_per_key
from tillhouse.quality.categories import missing_counts, missing_share
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import store
from tillhouse.streaming.base import PURCHASE_SCHEMA, StreamJob


@dataclass(frozen=True)
class HourlySales(StreamJob):
    """Write hourly sales by category to ``windows``, and late or undated rows to ``set_aside``.

    A purchase is late if it was received more than ``max_delay`` after its event time. Unlike a
    watermark, this check depends only on the row, so results are independent of file read order.
    """

    schema: ClassVar[str] = PURCHASE_SCHEMA

    max_delay: timedelta = timedelta(hours=72)

    def read(self) -> DataFrame:
        return self._windows.read().drop(self._windows.column)

    def read_set_aside(self) -> DataFrame:
        """Return the raw late or undated purchases excluded from the sales totals."""
        return self.spark.read.schema(self.schema).parquet(f"{self.output}/set_aside")

    @property
    def _windows(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.output}/windows")

    def _is_late(self) -> Column:
        return micros_between("purchase_date", "received_at") > duration_to_micros(
            self.max_delay
        )

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = self._is_late()
        hourly_sales_df = stream_df.groupBy(
            F.window("purchase_date", "1 hour")["start"].alias("window_start"),
            category_or_unknown().alias("category"),
        ).agg(
            F.count_if(~is_late).alias("sales_count"),
            exact_sum(F.when(~is_late, F.col("purchase_amount"))).alias("sales_amount"),
            F.count_if(is_late).alias("late_count"),
        )
        quarantine_writer = stream_df.filter(
            is_late | F.isnull("purchase_date")
        ).writeStream
        return {
            "windows": hourly_sales_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            ),
            "set_aside": quarantine_writer.format("parquet").option(
                "path", f"{self.output}/set_aside"
            ),
        }

    def _upsert(self, hourly_sales_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the version of a window with the highest counts is the latest.
        merge_keys = [self._windows.column, "window_start", "category"]
        self._windows.merge(
            hourly_sales_df.withColumn(
                self._windows.column, year_month("window_start")
            ),
            lambda versions_df: get_latest_per_key(
                versions_df, merge_keys, ["sales_count", "late_count"]
            ),
        )


@dataclass(frozen=True)
class MissingCategoryAlerts(StreamJob):
    """Maintain ``alerts`` for each state and sliding window with too many uncategorized purchases.

    The stream aggregates daily counts, a seventh of the work of counting per seven-day window.
    Window totals are recomputed from those counts after each micro-batch, which also retracts
    alerts that no longer meet the thresholds.
    """

    schema: ClassVar[str] = PURCHASE_SCHEMA

    window_days: int = 7
    min_missing: int = 3
    max_share: float = 0.25

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/alerts")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        day = F.window("purchase_date", "1 day")["start"].alias("day")
        daily_counts_df = stream_df.groupBy("state_id", day).agg(*missing_counts())
        return {
            "alerts": daily_counts_df.writeStream.outputMode("complete").foreachBatch(
                self._replace
            )
        }

    def _replace(self, daily_counts_df: DataFrame, batch_id: int) -> None:
        sliding_window = F.window("day", f"{self.window_days} days", "1 day")
        alerts_df = (
            daily_counts_df.groupBy("state_id", sliding_window)
            .agg(
                F.sum("tx_count").alias("tx_count"),
                F.sum("missing_count").alias("missing_count"),
            )
            .select(
                "state_id",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "tx_count",
                "missing_count",
                missing_share(),
            )
            .filter(F.col("missing_count") >= self.min_missing)
            .filter(F.col("missing_share") > self.max_share)
        )
        store(alerts_df, f"{self.output}/alerts")
