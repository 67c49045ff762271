"""Streaming jobs for the transaction feed: Silver ingestion and deduplication."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.cleaning import to_silver
from tillhouse.sources.tables import PURCHASE_COLUMNS, move_columns_to_front
from tillhouse.streaming.base import FEED_SCHEMA, BatchAppendTable, StreamJob

_RECORD_COLUMNS = ("transaction_id", *PURCHASE_COLUMNS)


@dataclass(frozen=True)
class SilverIngest(StreamJob):
    """Parse incoming feed rows, enrich them with merchant names and append them to ``silver``.

    ``merchants`` is static while the job runs; restart the job to pick up a newer export.
    """

    schema: ClassVar[str] = FEED_SCHEMA

    merchants: DataFrame

    def read(self) -> DataFrame:
        return self._silver.read()

    @property
    def _silver(self) -> BatchAppendTable:
        return BatchAppendTable(self.spark, f"{self.output}/silver")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Join in foreachBatch, because merchant key skew can only be detected and handled there.
        return {"silver": stream_df.writeStream.foreachBatch(self._append)}

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._silver.write(
            move_columns_to_front(
                to_silver(batch_df, self.merchants), batch_df.columns
            ),
            batch_id,
        )


@dataclass(frozen=True)
class FeedDeduplication(StreamJob):
    """Append each distinct record to ``records`` once, no matter how late a duplicate arrives.

    Raw values are compared, so an amended version of a purchase counts as a separate record.
    Deduplication state never expires and is kept on disk in the RocksDB state store.
    """

    schema: ClassVar[str] = FEED_SCHEMA
    settings: ClassVar[dict[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def read(self) -> DataFrame:
        return self._records.read()

    @property
    def _records(self) -> BatchAppendTable:
        return BatchAppendTable(self.spark, f"{self.output}/records")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. Each batch
        # has one checkpointed timestamp, so a record is new if its min and max timestamps match.
        new_records_df = (
            stream_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*_RECORD_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        writer = new_records_df.writeStream.outputMode("update")
        return {"records": writer.foreachBatch(self._records.write)}
