"""Partitioned Parquet tables that support full and per-partition overwrites.

Tables use standard Hive-style partitioning, so any engine can read them. Jobs store table metadata
in underscore-prefixed subdirectories, which readers ignore and a full overwrite resets along with
the data. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import SharedSettings
from tillhouse.sources.files import Location
from tillhouse.sources.ledger import Ledger

PartitionValue = str | int | None

# The write buffer size per open file, and the smallest split of a large file that a task can read.
ROW_GROUP_BYTES = 32 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet v2 delta-encodes increasing ids and timestamps. The larger dictionary page fits all
# merchants in a row group, whose ids and names would otherwise lose dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(8 << 20),
    "parquet.block.size": str(ROW_GROUP_BYTES),
}

_WRITE_SETTINGS = SharedSettings(
    {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # One open writer per partition lets a task stream rows instead of buffering them for a
        # sort. A task only falls back to sorting its remaining rows beyond this many partitions.
        "spark.sql.maxConcurrentOutputFileWriters": "64",
    }
)


@contextmanager
def compact_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer tuned for compact Parquet encoding. Use it inside the ``with`` block."""
    with _WRITE_SETTINGS.applied(rows.sparkSession):
        yield rows.write.options(**_PARQUET_WRITE_OPTIONS)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one column of month labels or small integers.

    With ``rebalance``, rows are shuffled before writing to produce evenly sized files, splitting
    large partitions. This suits aggregates, which would otherwise produce a small file per task and
    partition, but isn't worth a shuffle of all purchases.
    """

    spark: SparkSession
    path: str
    column: str = "year_month"
    column_type: str = "string"
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return Location(self.spark, f"{self.path}/{self.column}=*").exists()

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        requested_paths = set(map(self._folder, partitions or ()))
        paths = requested_paths and requested_paths & set(
            map(self._folder, self.stored_partitions())
        )
        rows = self.spark.read.option("basePath", self.path).parquet(
            *paths or [self.path]
        )
        rows = rows.withColumn(self.column, F.col(self.column).cast(self.column_type))
        return rows if partitions is None else rows.filter(self.within(partitions))

    def within(self, partitions: Collection[PartitionValue]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        column = F.col(self.column)
        predicate = column.isin(
            [partition for partition in partitions if partition is not None]
        )
        return predicate | column.isNull() if None in partitions else predicate

    def stored_partitions(self) -> list[str | None]:
        """Return the values of existing partitions as strings, with ``None`` for null."""
        dir_names = Location(self.spark, f"{self.path}/{self.column}=*").names()
        values = [dir_name.removeprefix(f"{self.column}=") for dir_name in dir_names]
        return [None if value == _NULL_PARTITION else value for value in values]

    def file_sizes(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per partition."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        by_partition = reader.load(self.path).groupBy(
            F.col(self.column).cast(self.column_type)
        )
        return by_partition.agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``rows``, sorted with null last."""
        values = [row[0] for row in rows.select(self.column).distinct().collect()]
        return sorted(values, key=lambda value: (value is None, value))

    def record_path(self, name: str) -> str:
        """Return a path for table metadata, which a full overwrite deletes."""
        return f"{self.path}/_records/{name}"

    def ledger(self, name: str) -> Ledger:
        """Return the named ledger in the table's metadata directory."""
        return Ledger(self.spark, self.record_path(name))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "static")
        if not self.exists():
            self._write_empty(rows, None)

    def replace(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        label: str | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions untouched.

        ``rows`` must not be derived from those partitions, so that an interrupted call is safe to
        retry. Otherwise, use :meth:`rewrite`.
        """
        if not self.reserved_for(label):
            self.recover()
        self._publish(partitions, rows, label)

    def reserve(self, partitions: Collection[PartitionValue], label: str) -> None:
        """Reject all other updates until :meth:`replace` completes with this label."""
        self.recover()
        self._changes.append(partitions=list(partitions), label=label, reserved=True)

    def reserved_for(self, label: str | None) -> list[PartitionValue]:
        """Return the partitions reserved under this label that are still pending replacement."""
        change = self._changes.last()
        return (
            change["partitions"]
            if change.get("reserved") and change["label"] == label
            else []
        )

    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        label: str | None = None,
    ) -> None:
        """Like :meth:`replace`, but for rows derived from the partitions being overwritten.

        The rows are staged and the change is logged before any partition is modified, so an
        interrupted call either has no effect or can be completed by :meth:`recover`.
        """
        if self._last_unreserved_change().get("staged"):
            raise RuntimeError(
                f"{self.path} has an unfinished rewrite; recover it before reading"
            )
        if not partitions:
            self._publish(partitions, rows, label)
            return
        staging = Location(self.spark, self.record_path("staged")).new_folder("rows")
        with compact_writer(rows) as writer:
            writer.mode("append").parquet(staging.uri)
        self._changes.append(
            partitions=list(partitions), label=label, staged=staging.name
        )
        self._publish(
            partitions, self.spark.read.schema(rows.schema).parquet(staging.uri), label
        )
        staging.remove()

    def recover(self) -> str | None:
        """Complete any interrupted rewrite and return the label of the latest change."""
        self._require_own_layout()
        change = self._last_unreserved_change()
        if change.get("staged"):
            rows = self.spark.read.parquet(
                self.record_path(f"staged/{change['staged']}")
            )
            self._publish(change["partitions"], rows, change["label"])
        return change.get("label")

    def has_change(self, label: str) -> bool:
        """Return whether a change with this label was committed since the last full overwrite."""
        self.recover()
        return any(change["label"] == label for change in self._changes.entries())

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge ``rows`` into their target partitions.

        ``merge_fn`` receives the union of existing and new rows and returns the rows to write. If
        it isn't idempotent, as with sums, give the batch a ``label``: a call that repeats the
        latest label is a no-op.
        """
        if self.recover() == label and label is not None:
            return
        rows.persist()
        try:
            partitions = self.partitions_of(rows)
            combined_df = (
                rows.unionByName(self.read(partitions)) if self.exists() else rows
            )
            self.rewrite(partitions, merge_fn(combined_df), label)
        finally:
            rows.unpersist()

    @contextmanager
    def changes_unseen_by(self, downstream_path: str) -> Iterator[list[PartitionValue]]:
        """Yield the partitions that changed since a downstream table was last refreshed.

        The offset is committed only if the ``with`` block exits without an error.
        """
        self.recover()
        downstream_uri = Location(self.spark, downstream_path).absolute()
        offset_log = self.ledger(
            f"dependents/{sha256(downstream_uri.encode()).hexdigest()}"
        )
        offset = offset_log.last().get("seen", 0)
        pending = self._changes.entries(skip=offset)
        yield list(
            {
                partition: None
                for change in pending
                for partition in change["partitions"]
            }
        )
        if pending:
            offset_log.append(dependent=downstream_uri, seen=offset + len(pending))

    @property
    def _changes(self) -> Ledger:
        return self.ledger("changes")

    def _last_unreserved_change(self) -> dict:
        change = self._changes.last()
        if change.get("reserved"):
            raise RuntimeError(
                f"{self.path} is reserved for {change['label']}; finish that first"
            )
        return change

    def _require_own_layout(self) -> None:
        """Raise on a partition layout mismatch, where new partitions would hide existing data."""
        entry = Location(self.spark, f"{self.path}/{{*=*,*.parquet}}").first_name()
        if entry and not entry.startswith(f"{self.column}="):
            raise ValueError(
                f"{self.path} is not partitioned by {self.column}; replace it whole"
            )

    def _publish(
        self, partitions: Collection[PartitionValue], rows: DataFrame, label: str | None
    ) -> None:
        if partitions:
            old_files = {
                partition: self._first_file(partition) for partition in partitions
            }
            self._write(rows.filter(self.within(partitions)), "dynamic")
            # Dynamic partition overwrite skips partitions with no new rows, leaving stale data.
            for partition, old_file in old_files.items():
                if old_file and old_file == self._first_file(partition):
                    self._write_empty(rows, partition)
            self._changes.append(partitions=list(partitions), label=label)
        if not self.exists():
            self._write_empty(rows, None)

    def _folder(self, partition: PartitionValue) -> str:
        return f"{self.path}/{self.column}={_NULL_PARTITION if partition is None else partition}"

    def _first_file(self, partition: PartitionValue) -> str | None:
        return Location(self.spark, f"{self._folder(partition)}/*.parquet").first_name()

    def _into_files(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.column) if self.rebalance else rows

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        with compact_writer(self._into_files(rows)) as base_writer:
            writer = base_writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(self.column).parquet(self.path)

    def _write_empty(self, df: DataFrame, partition: PartitionValue) -> None:
        """Overwrite a partition with a zero-row file, so even an empty table keeps its schema."""
        df.drop(self.column).limit(0).write.mode("overwrite").parquet(
            self._folder(partition)
        )
