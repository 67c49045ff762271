"""CSV reader and type inference for the merchant export. Files have a header row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.functions.parsing import (
    parse_amount,
    parse_day,
    parse_flag,
    parse_instant,
    parse_whole,
)

# Candidate types for a string column, in order of preference.
_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": lambda col: parse_whole(col).try_cast("int"),
    "bigint": parse_whole,
    "double": parse_amount,
    "date": parse_day,
    "timestamp": parse_instant,
    "boolean": parse_flag,
}


def read_merchant_csv(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings.

    Empty fields are null. Within double quotes a backslash escapes a quote or a backslash. Short
    rows are padded with nulls and long rows are truncated. Column names come from the first header
    unless ``columns`` is given, which also allows reading an empty directory. Set ``multi_line``
    only if quoted fields contain line breaks, because each file is then read by a single task.
    """
    return spark.read.csv(
        path,
        schema=", ".join(f"{quoted(name)} string" for name in columns) or None,
        header=True,
        mode="PERMISSIVE",
        multiLine=multi_line,
        recursiveFileLookup=True,
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Convert each string column to the first type that can parse all of its non-null values.

    Spark's CSV schema inference is too lenient for merchant data: it parses ``12,50`` and ``3d``
    as numbers, and its result can depend on row order. This infers all types in one aggregation.
    """
    columns = {name: F.col(quoted(name)) for name in df.columns}
    values = df.unpivot([], list(columns.values()), "name", "value").filter(
        F.isnotnull("value")
    )
    candidate_types = [
        F.when(F.bool_and(parse(F.col("value")).isNotNull()), type_name)
        for type_name, parse in _PARSERS.items()
    ]
    types = dict(values.groupBy("name").agg(F.coalesce(*candidate_types)).collect())
    typed_cols = {
        name: _PARSERS[types[name]](columns[name])
        for name in columns
        if types.get(name)
    }
    return df.withColumns(typed_cols)
