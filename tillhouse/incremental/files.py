"""Daily loads that append each delivered file to Silver exactly once."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_by_ids
from tillhouse.operators.sizing import limit_join_partition_size
from tillhouse.plans.cleaning import to_silver
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.tables import (
    PURCHASE_COLUMNS,
    require_columns,
    move_columns_to_front,
)

LOAD_RUN_COLUMN = "load_run"


class IncrementalFileLoader:
    """Load files into an append-only Silver table partitioned by run, with a file checkpoint.

    Each run records its files, writes their rows, and only then commits. If a run fails, the next
    one reuses its run ID and overwrites its partitions, so no rows are duplicated.
    """

    def __init__(self, spark: SparkSession, silver_path: str):
        self._silver = PartitionedTable(
            spark, silver_path, LOAD_RUN_COLUMN, "int", rebalance=False
        )
        self._files = replace(self._silver, path=self._silver.record_path("files"))
        self._finished = self._silver.ledger("finished_loads")

    def load(
        self,
        feed_df: DataFrame,
        merchants_df: DataFrame,
        before: datetime | None = None,
    ) -> int:
        """Append the files that have not been loaded yet and return the file count.

        A file's arrival time is the latest ``received_at`` of its lines. If ``before`` is given,
        files arriving at or after it are deferred to a later run.
        """
        require_columns(feed_df, (*PURCHASE_COLUMNS, "file_id", "received_at"), "feed")
        run_id = len(self._finished) + 1
        files_df = feed_df.groupBy("file_id").agg(
            F.max("received_at").alias("arrived_at")
        )
        if before is not None:
            files_df = files_df.filter(F.col("arrived_at") < before)
        if run_id > 1:
            files_df = files_df.join(self.loaded_files(), "file_id", "left_anti")
        self._files.replace(
            [run_id], files_df.withColumn(LOAD_RUN_COLUMN, F.lit(run_id))
        )

        new_files_df = self._files.read([run_id])
        with limit_join_partition_size(feed_df, merchants_df):
            silver_df = to_silver(
                filter_by_ids(feed_df, new_files_df, "file_id"), merchants_df
            )
            silver_df = move_columns_to_front(silver_df, feed_df.columns).withColumn(
                LOAD_RUN_COLUMN, F.lit(run_id)
            )
            self._silver.replace([run_id], silver_df)
        file_count = new_files_df.count()
        self._finished.append(files=file_count)
        return file_count

    def read(self) -> DataFrame:
        """Return the rows from all committed runs, with the run ID in ``load_run``."""
        return self._silver.read().filter(F.col(LOAD_RUN_COLUMN) <= len(self._finished))

    def loaded_files(self) -> DataFrame:
        """Return the checkpoint: ``file_id``, ``arrived_at`` and ``load_run`` per loaded file."""
        return self._files.read().filter(F.col(LOAD_RUN_COLUMN) <= len(self._finished))
