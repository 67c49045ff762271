"""Exact column statistics for profiling input data before a refresh."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tillhouse.functions.columns import zero_if_null, quoted, sum_where


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its type and its null, blank, negative and distinct counts.

    ``top_count`` is the frequency of the most common non-null value, which reveals hot keys. Each
    column is scanned and aggregated separately, so a columnar table is read only once overall.
    """
    value, count = F.col("value"), F.col("count")
    statistics = [
        zero_if_null(F.sum(count)).alias("row_count"),
        sum_where(count, value.isNull()).alias("null_count"),
        sum_where(count, F.col("is_blank")).alias("blank_count"),
        sum_where(count, F.col("is_negative")).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        zero_if_null(F.max(F.when(value.isNotNull(), count))).alias("top_count"),
    ]
    profiles = [
        _count_value_frequencies(df, field).agg(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            *statistics,
        )
        for field in (df.schema[name] for name in columns or df.columns)
    ]
    return reduce(DataFrame.union, profiles)


def describe_types(df: DataFrame) -> DataFrame:
    """Return each column's inferred type and the resulting null and distinct counts."""
    profile = profile_columns(df).withColumnRenamed("data_type", "inferred_type")
    return profile.select(
        "column_name", "inferred_type", "null_count", "distinct_count"
    )


def _count_value_frequencies(df: DataFrame, field: StructField) -> DataFrame:
    is_blank = "trim(value) = ''" if isinstance(field.dataType, StringType) else "false"
    is_negative = "value < 0" if isinstance(field.dataType, NumericType) else "false"
    counts = df.groupBy(F.col(quoted(field.name)).alias("value")).count()
    return counts.selectExpr(
        "*", f"{is_blank} AS is_blank", f"{is_negative} AS is_negative"
    )
