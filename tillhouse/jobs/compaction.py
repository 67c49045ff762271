"""Compact the small files that daily loads leave in Silver's monthly partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.money import exact_sum
from tillhouse.jobs.layers import silver_table
from tillhouse.operators.joins import join_matching_nulls
from tillhouse.sources.partitioned import PartitionValue, PartitionedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PURCHASE_COLUMNS

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class _CompactedTable(PartitionedTable):
    """A table that caps each partition's output file count at its value in ``files``."""

    files: Mapping[PartitionValue, int] = field(default_factory=dict)

    def _into_files(self, df: DataFrame) -> DataFrame:
        file_counts = (
            F.when(self.within([month]), count) for month, count in self.files.items()
        )
        row_index = df.metadataColumn("_metadata")["row_index"]
        bucket = F.pmod(
            F.xxhash64(row_index, *PURCHASE_COLUMNS), F.coalesce(*file_counts)
        )
        return df.repartition(4 * sum(self.files.values()), F.col(self.column), bucket)


def compact_silver(
    spark: SparkSession, silver_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact monthly partitions that have more files than needed at ``target_bytes`` per file.

    Row contents and other partitions are unchanged, and the next run completes an interrupted one.
    Returns each month's stored row count, load days, sales, and file counts before and after.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    silver = silver_table(spark, silver_path)
    silver.recover()
    sizes_before = sizes = materialize(silver.file_sizes(), "file-sizes")
    # Compacted files compress better, so another pass may reduce the file count further.
    while file_counts := _get_target_file_counts(sizes, target_bytes):
        _CompactedTable(spark, silver_path, files=file_counts).rewrite(
            list(file_counts), silver.read(file_counts)
        )
        sizes = silver.file_sizes()

    monthly_totals = (
        silver.read()
        .groupBy("year_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(utc_day("received_at")).alias("load_days"),
            exact_sum("purchase_amount").alias("sales_amount"),
        )
    )
    sizes_before = sizes_before.toDF("year_month", "files_before", "bytes_before")
    sizes_after = sizes.select("year_month", F.col("files").alias("files_after"))
    file_stats = join_matching_nulls(sizes_before, sizes_after, ["year_month"])
    return join_matching_nulls(monthly_totals, file_stats, ["year_month"])


def _get_target_file_counts(
    sizes: DataFrame, target_bytes: int
) -> dict[PartitionValue, int]:
    """Return the target file count for each partition that needs compaction."""
    target_count = F.ceil(F.col("bytes") / target_bytes)
    return dict(
        sizes.filter(F.col("files") > target_count)
        .select("year_month", target_count)
        .collect()
    )
