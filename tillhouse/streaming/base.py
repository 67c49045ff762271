"""Shared streaming infrastructure: file source, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import session_settings
from tillhouse.sources.partitioned import PartitionedTable

# Explicit schemas for the three types of input file.
PURCHASE_SCHEMA = """
    transaction_id bigint, merchant_id string, purchase_date timestamp,
    purchase_amount decimal(12,2), installments int, category string, city_id bigint,
    state_id bigint, received_at timestamp, memo string
"""
FEED_SCHEMA = """
    transaction_id bigint, merchant_id string, purchase_date string, purchase_amount string,
    installments string, category string, city_id bigint, state_id bigint, file_id bigint,
    line_no int, received_at timestamp
"""
CHANGE_SCHEMA = """
    change_id bigint, transaction_id bigint, op string, changed_at timestamp, merchant_id string,
    purchase_date timestamp, purchase_amount decimal(12,2), installments int, category string,
    city_id bigint, state_id bigint
"""


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that process each Parquet file arriving in ``inbox`` exactly once.

    Tables and checkpoints are stored under ``output``; restarting with the same directory resumes
    from the checkpoint. ``files_per_batch`` limits the micro-batch size. ``state_partitions`` sets
    the parallelism of stateful operators and can't be changed after the first run; it defaults to
    the session's number of shuffle partitions.
    """

    schema: ClassVar[str]
    settings: ClassVar[dict[str, str]] = {}

    spark: SparkSession
    inbox: str
    output: str
    _: KW_ONLY
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``, such as ``"5 minutes"``.

        Without an interval, the queries process all available data and then stop.
        """
        reader = self.spark.readStream.schema(self.schema)
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.inbox
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = dict(self.settings)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self._writers(stream_df).items()
            ]

    def run(self, interval: str | None = None) -> None:
        """Call :meth:`start` and await termination. If one query fails, the others are stopped."""
        queries = running = self.start(interval)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()


class BatchAppendTable:
    """An append-only Parquet table partitioned by batch id, so that replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, "batch_id", "bigint", rebalance=False
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, overwriting its partition if it already exists."""
        self._table.replace(
            [batch_id], batch_df.withColumn(self._table.column, F.lit(batch_id))
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._table.read().drop(self._table.column)
