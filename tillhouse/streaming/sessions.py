"""Sessionize purchases by inactivity gap to infer each merchant's actual trading hours."""

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.calendar import duration_to_micros, year_month
from tillhouse.functions.money import exact_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.timelines import merge_spans
from tillhouse.sources.partitioned import PartitionValue, PartitionedTable
from tillhouse.sources.scratch import Workspace
from tillhouse.sources.tables import filter_not_null
from tillhouse.streaming.base import PURCHASE_SCHEMA, StreamJob

_SESSION_BOUND_COLUMNS = ("first_purchase", "last_purchase")
_SESSION_KEY = ["merchant_id", "first_purchase"]


@dataclass(frozen=True)
class TradingSessions(StreamJob):
    """Maintain per-merchant sessions in ``sessions``; a gap over ``max_pause`` ends a session.

    Spark's session windows would need a watermark, and could neither emit open sessions nor merge
    two closed sessions bridged by a late purchase. Instead, each micro-batch is merged with stored
    sessions within ``max_pause`` of it, and only the affected month partitions are rewritten.
    """

    schema: ClassVar[str] = PURCHASE_SCHEMA

    max_pause: timedelta = timedelta(hours=4)

    def read(self) -> DataFrame:
        return self._sessions.read().drop(self._sessions.column)

    @property
    def _sessions(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.output}/sessions", "end_month")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        spans_df = filter_not_null(stream_df, "merchant_id", "purchase_date").select(
            "merchant_id",
            *(F.col("purchase_date").alias(bound) for bound in _SESSION_BOUND_COLUMNS),
            F.lit(1).cast("bigint").alias("tx_count"),
            F.col("purchase_amount").cast("double").alias("sales_amount"),
        )
        return {"sessions": spans_df.writeStream.foreachBatch(self._merge)}

    def _merge(self, spans_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        if self._sessions.recover() != batch_label:
            with Workspace(self.spark) as work:
                self._sessions.rewrite(*self._merged(spans_df, work), batch_label)

    def _merged(
        self, spans_df: DataFrame, work: Workspace
    ) -> tuple[list[PartitionValue], DataFrame]:
        """Return the affected month partitions and their full contents after merging the batch."""
        table = self._sessions
        months = table.partitions_of(
            spans_df.select(_get_session_end_month().alias(table.column))
        )
        overlapping_df = unchanged_df = None
        if months and table.exists():
            ranges_df = work.step(self._reach(spans_df), "session-reach")
            overlapping_df = work.step(self._within(ranges_df), "reached-sessions")
            months = sorted({*months, *table.partitions_of(overlapping_df)})
            unchanged_df = lookup_join(
                table.read(months),
                overlapping_df.select(*_SESSION_KEY),
                _SESSION_KEY,
                "left_anti",
            )
            overlapping_df = overlapping_df.drop(table.column)
        aggregations = {"tx_count": F.sum, "sales_amount": exact_sum}
        sessions_df = merge_spans(
            spans_df,
            ["merchant_id"],
            _SESSION_BOUND_COLUMNS,
            self.max_pause,
            overlapping_df,
            **aggregations,
        )
        sessions_df = sessions_df.withColumn(table.column, _get_session_end_month())
        return months, (
            sessions_df
            if unchanged_df is None
            else sessions_df.unionByName(unchanged_df)
        )

    def _reach(self, spans_df: DataFrame) -> DataFrame:
        """Return ``periods`` per merchant: the batch's monthly ranges, padded by ``max_pause``."""
        gap_micros = duration_to_micros(self.max_pause)
        range_start = F.timestamp_micros(
            F.unix_micros(F.min("first_purchase")) - gap_micros
        ).alias("since")
        range_end = F.timestamp_micros(
            F.unix_micros(F.max("last_purchase")) + gap_micros
        ).alias("until")
        monthly_ranges_df = spans_df.groupBy(
            "merchant_id", _get_session_end_month()
        ).agg(F.struct(range_start, range_end).alias("period"))
        return monthly_ranges_df.groupBy("merchant_id").agg(
            F.collect_list("period").alias("periods")
        )

    def _within(self, ranges_df: DataFrame) -> DataFrame:
        """Return stored sessions overlapping the ranges, using global bounds to skip most files."""
        periods_df = ranges_df.select(F.inline("periods"))
        global_bounds = periods_df.agg(
            F.unix_micros(F.min("since")), F.unix_micros(F.max("until"))
        ).first()
        scan_start, scan_end = (
            F.timestamp_micros(F.lit(bound)) for bound in global_bounds
        )
        session_start, session_end = map(F.col, _SESSION_BOUND_COLUMNS)
        candidates_df = self._sessions.read().filter(
            (session_end >= scan_start) & (session_start <= scan_end)
        )
        has_overlap = F.exists(
            "periods",
            lambda period: (session_end >= period.since)
            & (session_start <= period.until),
        )
        return (
            lookup_join(candidates_df, ranges_df, ["merchant_id"], "inner")
            .filter(has_overlap)
            .drop("periods")
        )


def _get_session_end_month() -> Column:
    return year_month("last_purchase")
