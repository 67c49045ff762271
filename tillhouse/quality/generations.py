"""Read purchase files written with different schema versions as a single table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.cleaning import normalize
from tillhouse.sources.footers import read_file_schemas

ColumnTypes = Mapping[str, str]

CURRENT_SCHEMA = {
    "transaction_id": "bigint",
    "merchant_id": "string",
    "purchase_date": "timestamp",
    "purchase_amount": "decimal(12,2)",
    "installments": "int",
    "category": "string",
    "city_id": "bigint",
    "state_id": "bigint",
    "received_at": "timestamp",
    "memo": "string",
}


@dataclass(frozen=True)
class SchemaVersion:
    """A schema version, defined by its differences from the current schema."""

    version: int
    lacks: Sequence[str] = ()
    as_text: Sequence[str] = ()
    old_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def layout(self) -> ColumnTypes:
        """Mapping of stored column names to their data types."""
        return {
            self.old_names.get(name, name): (
                "string" if name in self.as_text else data_type
            )
            for name, data_type in CURRENT_SCHEMA.items()
            if name not in self.lacks
        }

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read files of this version as normalized purchases with the current column names."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.layout.items()
        )
        df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        df = df.withColumnsRenamed({old: name for name, old in self.old_names.items()})
        missing_columns = {
            name: F.lit(None).cast(CURRENT_SCHEMA[name]) for name in self.lacks
        }
        version = F.lit(self.version).alias("schema_version")
        return normalize(df.withColumns(missing_columns)).select(
            *CURRENT_SCHEMA, version
        )


SCHEMA_VERSIONS = (
    SchemaVersion(
        1, lacks=("installments", "memo"), as_text=("purchase_date", "purchase_amount")
    ),
    SchemaVersion(2, lacks=("memo",), old_names={"category": "product_category"}),
    SchemaVersion(3),
)


def read_versioned_purchases(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and normalize all purchases under ``paths``, adding a ``schema_version`` column.

    The version is detected per file, so a directory may mix versions. No files are rewritten. A
    file that matches no known version raises an error naming the mismatched columns. Files are
    passed to the reader individually only when a path contains multiple schemas.
    """
    files = read_file_schemas(spark, paths)
    groups = (
        files.groupBy("stored_schema")
        .agg(F.min("file"), F.collect_set("root"))
        .collect()
    )
    roots = [root for _, _, schema_roots in groups for root in schema_roots]
    dfs = []
    for schema, sample_file, schema_roots in groups:
        version = _detect_schema_version(spark, sample_file)
        sources = [root for root in schema_roots if roots.count(root) == 1]
        if len(sources) < len(schema_roots):
            remaining = files.filter(
                (F.col("stored_schema") == schema) & ~F.col("root").isin(sources)
            )
            sources += remaining.select("file").toArrow()["file"].to_pylist()
        dfs.append(version.read(spark, sources))
    return reduce(DataFrame.union, dfs or [SCHEMA_VERSIONS[-1].read(spark, paths)])


def _detect_schema_version(spark: SparkSession, file: str) -> SchemaVersion:
    schema = dict(spark.read.parquet(file).dtypes)
    for version in SCHEMA_VERSIONS:
        if version.layout == schema:
            return version
    raise ValueError(
        f"{file} fits no generation of the schema: {_describe_schema_mismatch(schema)}"
    )


def _describe_schema_mismatch(actual: ColumnTypes) -> str:
    """Describe how a schema differs from the closest known version."""

    def diff_schema(expected: ColumnTypes) -> list[str]:
        return [
            f"{name} is {actual.get(name, 'absent')} instead of {expected.get(name, 'absent')}"
            for name in {**actual, **expected}
            if actual.get(name) != expected.get(name)
        ]

    return "; ".join(
        min((diff_schema(version.layout) for version in SCHEMA_VERSIONS), key=len)
    )
