"""Maintain the latest state of each changed purchase from duplicate and out-of-order CDC events."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.incremental.upsert import deciding_changes, is_delete
from tillhouse.plans.cleaning import normalize
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import PURCHASE_COLUMNS
from tillhouse.streaming.base import CHANGE_SCHEMA, StreamJob

_MIN_ID = -(2**63)


@dataclass(frozen=True)
class ChangeMerge(StreamJob):
    """Upsert the most recent change for each purchase into ``latest``.

    Deleted purchases are kept as tombstones, so that an older change cannot reinsert them.

    Corrections affect recent purchases, whose ids are clustered, so the table is range-partitioned
    by id, with the lower bound as the partition value. A range that exceeds ``range_rows`` is
    split, which bounds the number of rows a batch rewrites per affected range.
    """

    schema: ClassVar[str] = CHANGE_SCHEMA

    range_rows: int = 2_000_000

    def read(self) -> DataFrame:
        return self._latest.read().drop(self._latest.column)

    @property
    def _latest(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.output}/latest", "from_id", "bigint"
        )

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        changes_df = normalize(stream_df).select(
            "transaction_id",
            "change_id",
            "changed_at",
            is_delete().alias("is_deleted"),
            *(
                F.when(~is_delete(), F.col(name)).alias(name)
                for name in PURCHASE_COLUMNS
            ),
        )
        return {"latest": changes_df.writeStream.foreachBatch(self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._latest
        table.recover()
        starts = {
            _MIN_ID,
            *(int(start) for start in table.stored_partitions() if start),
        }
        batch_df = batch_df.withColumn(table.column, _find_range_start(starts))
        table.merge(batch_df, deciding_changes)
        self._split(table.read(table.partitions_of(batch_df)))

    def _split(self, affected_df: DataFrame) -> None:
        """Split oversized ranges into partitions of about ``range_rows / 2`` rows."""
        table = self._latest
        row_counts = affected_df.groupBy(table.column).count()
        oversized = dict(row_counts.filter(F.col("count") > self.range_rows).collect())
        if oversized:
            df = table.read(oversized)
            num_ranges = 2 * sum(oversized.values()) // self.range_rows
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            bounds = df.agg(
                F.percentile_approx("transaction_id", quantiles, 100 * num_ranges)
            ).first()[0]
            # Percentiles of very large ids lose precision, so round each up to the next stored id.
            min_ids = df.groupBy(
                _find_range_start({_MIN_ID, *bounds}).alias("cut")
            ).min("transaction_id")
            starts = sorted(
                {
                    *oversized,
                    *(min_id for bound, min_id in min_ids.collect() if bound > _MIN_ID),
                }
            )
            table.rewrite(
                starts, df.withColumn(table.column, _find_range_start(starts))
            )


def _find_range_start(starts: Iterable[int]) -> Column:
    """Find the largest range start <= each row's ``transaction_id``, using binary search."""
    sorted_starts = sorted(starts)
    starts_array = F.split(F.lit(",".join(map(str, sorted_starts))), ",").cast(
        "array<bigint>"
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_starts).bit_length()))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = F.get(starts_array, index + step) <= F.col("transaction_id")
        return F.when(can_advance, index + step).otherwise(index)

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance_index))
