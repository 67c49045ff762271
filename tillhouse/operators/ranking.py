"""Ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def ranking_order(measure: str, tie_break: str) -> list[Column]:
    """Return the sort order for rankings: measure descending, tie-break ascending, nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(tie_break)]


def ranking_key(measure: str, tie_break: str) -> Column:
    """Return :func:`ranking_order` as a single sort key, where smaller values rank first."""
    return F.struct(
        F.isnull(measure).alias("no_measure"),
        (-F.col(measure)).alias("negated_measure"),
        F.isnull(tie_break).alias("no_tie_break"),
        F.col(tie_break).alias("tie_break"),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, tie_break: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps the top ``k`` in
    every task before the shuffle, so group size doesn't matter.
    """
    window = Window.partitionBy(*keys).orderBy(*ranking_order(measure, tie_break))
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def top_k_overall(df: DataFrame, measure: str, tie_break: str, k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based ``rank`` column."""
    order = ranking_order(measure, tie_break)
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def rank_selected_rows(
    selected_df: DataFrame, df: DataFrame, keys: Sequence[str], **sort_keys: Column
) -> DataFrame:
    """Compute the exact ranks, however low, of a few selected rows within each group of ``df``.

    A row's rank is the number of rows with an equal or smaller sort key, counted in parallel.
    Each keyword names a rank column and gives a :func:`ranking_key` that applies to both inputs.
    Rows with a null sort key are excluded from that ranking.
    """
    sort_key_cols = {f"_own_{name}": value for name, value in sort_keys.items()}
    candidates = materialize(selected_df.withColumns(sort_key_cols), "chosen")
    comparison_df = df.select(
        *keys, *(value.alias(f"_rival_{n}") for n, value in sort_keys.items())
    )
    conditions = {
        name: F.col(f"_rival_{name}") <= F.col(f"_own_{name}") for name in sort_keys
    }
    ranks = [
        F.sum(F.when(cond, 1)).cast("int").alias(name)
        for name, cond in conditions.items()
    ]
    return (
        lookup_join(comparison_df, candidates, keys, "inner", match_nulls=True)
        .filter(reduce(or_, conditions.values()))
        .groupBy(*selected_df.columns)
        .agg(*ranks)
    )
