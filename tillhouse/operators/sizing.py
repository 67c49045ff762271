"""Keep partition sizes bounded as the input grows, for joins and high-cardinality aggregations.

A task holds in memory all its groups, or all the rows that it sorts for a join. The layers compress
so well that Spark's default 128 MB partition holds about seven million purchases, and with a fixed
number of shuffle partitions, each one grows with the input.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import SharedSettings
from tillhouse.sources.partitioned import ROW_GROUP_BYTES

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Smaller input partitions would have too few rows per merchant for effective map-side aggregation.
_SCAN_PARTITION_BYTES = 2 * ROW_GROUP_BYTES
# A higher cost gives small files of late-arriving purchases their own tasks, overloading the rest.
_FILE_OPEN_COST_BYTES = 256 << 10
_SHUFFLE_PARTITION_BYTES = 16 << 20
# Each join task writes one file per month, so smaller partitions would produce many small files.
_JOIN_PARTITION_BYTES = 64 << 20
# Rows are several times larger in a shuffle than in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
# Beyond this many partitions, tracking shuffle blocks costs more than spilling does.
_PARTITION_COUNT_CAP = 1 << 14

_SIZING_SETTINGS = SharedSettings({})


def limit_partition_size(df: DataFrame) -> AbstractContextManager[None]:
    """Cap partition size in a ``with`` block, scaling partition count with ``df``'s input files.

    Session settings for smaller or more partitions are preserved. When contexts overlap, the first
    takes precedence, so open the one for the largest input outermost.
    """
    spark = df.sparkSession
    target_bytes = min(
        _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), _SHUFFLE_PARTITION_BYTES
    )
    limits = {
        _MAX_PARTITION_BYTES_KEY: _SCAN_PARTITION_BYTES,
        _FILE_OPEN_COST_KEY: _FILE_OPEN_COST_BYTES,
        _ADVISORY_PARTITION_SIZE_KEY: target_bytes,
    }
    return _apply_sizing_settings(
        spark, _get_input_file_bytes(df) // target_bytes + 1, limits
    )


def limit_join_partition_size(
    df: DataFrame, lookup_df: DataFrame
) -> AbstractContextManager[None]:
    """Like :func:`limit_partition_size`, for joining ``df`` to ``lookup_df`` and writing the result.

    The partition count is sized for a full shuffle of both inputs. If fewer rows are shuffled,
    adaptive query execution (AQE) coalesces the partitions.
    """
    spark = df.sparkSession
    target_bytes = min(
        _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), _JOIN_PARTITION_BYTES
    )
    total_shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * (
        _get_input_file_bytes(df) + _get_input_file_bytes(lookup_df)
    )
    limits = {
        _MAX_PARTITION_BYTES_KEY: _SCAN_PARTITION_BYTES,
        _ADVISORY_PARTITION_SIZE_KEY: target_bytes,
    }
    return _apply_sizing_settings(
        spark, total_shuffle_bytes // target_bytes + 1, limits
    )


def _apply_sizing_settings(
    spark: SparkSession, partitions: int, limits: Mapping[str, int]
) -> AbstractContextManager[None]:
    # Spark uses initialPartitionNum only when AQE partition coalescing is enabled.
    coalesce_enabled = all(
        spark.conf.get(flag).lower() == "true" for flag in _AQE_COALESCE_KEYS
    )
    count_key = _INITIAL_PARTITIONS_KEY if coalesce_enabled else _SHUFFLE_PARTITIONS_KEY
    configured_count = spark.conf.get(count_key) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY
    )
    sizes = {
        key: min(_get_conf_bytes(spark, key), limit) for key, limit in limits.items()
    }
    sizes[count_key] = max(int(configured_count), min(partitions, _PARTITION_COUNT_CAP))
    return _SIZING_SETTINGS.applied(
        spark, {key: str(size) for key, size in sizes.items()}
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def _get_input_file_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return sum(
        node.stats().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
