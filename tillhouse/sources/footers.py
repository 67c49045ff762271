"""Read per-file schemas from Parquet footers in one distributed pass."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "root string, file string, stored_schema string"


def read_file_schemas(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return one row per data ``file`` under each ``root``, with its ``stored_schema`` as a string.

    Tasks read only the footers, using PyArrow. If PyArrow can't access the storage, this falls back
    to reading whole files through Spark. Non-Parquet files have a null schema.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listings = (
        reader.load(root).select(F.lit(root).alias("root"), "path", "content")
        for root in roots
    )
    files = reduce(DataFrame.union, listings)
    schemas = materialize(
        files.drop("content").mapInArrow(_read_schemas, _SCHEMA), "footers"
    )
    if schemas.filter(F.isnull("stored_schema")).isEmpty():
        return schemas
    return materialize(files.mapInArrow(_read_schemas, _SCHEMA), "footers")


def _read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "content" in batch.column_names:
            sources = (
                pa.BufferReader(content.as_buffer()) for content in batch["content"]
            )
        else:
            paths = batch["path"].to_pylist()
            sources = (
                path.removeprefix("file:").replace("s3a://", "s3://", 1)
                for path in paths
            )
        schemas = pa.array(map(_read_footer_schema, sources), pa.string())
        yield pa.record_batch(
            {"root": batch["root"], "file": batch["path"], "stored_schema": schemas}
        )


def _read_footer_schema(source: str | pa.BufferReader) -> str | None:
    try:
        columns = pq.read_metadata(source).schema
    except (OSError, pa.ArrowException):
        return None
    return "; ".join(
        f"{col.path} {col.physical_type} {col.logical_type}" for col in columns
    )
