"""Time series operators. Their windows hold one row per period, not one per purchase."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import duration_to_micros, micros_between
from tillhouse.functions.columns import floor_div


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    until: Column | None = None,
) -> DataFrame:
    """Add a row with ``value_col`` set to 0 for each period missing from a group.

    ``period_col`` is a sequential integer index that is unique within a group. Filling starts at
    the group's first period and ends at ``until``, which defaults to the group's last period.
    """
    period = F.col(period_col)
    gap_end = F.lead(period).over(Window.partitionBy(*keys).orderBy(period)) - 1
    spans = df.withColumn(
        "_end", F.coalesce(gap_end, period if until is None else until)
    )
    filled = spans.withColumn("_period", F.explode(F.sequence(period, "_end")))
    return filled.select(
        *keys,
        F.col("_period").alias(period_col),
        F.when(F.col("_period") == period, F.col(value_col))
        .otherwise(0)
        .alias(value_col),
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    max_gap: timedelta,
    existing_spans: DataFrame | None = None,
    **totals: Callable[[str], Column],
) -> DataFrame:
    """Merge the time spans of each group that overlap or are at most ``max_gap`` apart.

    ``bounds`` names the start and end timestamp columns, which are equal for a single event.
    ``totals`` maps additional columns to their aggregate functions. Pass a previous result as
    ``existing_spans`` to merge into it incrementally.

    Spans that start in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. However large a group is, its window sees one row per bucket.
    """
    start_col, end_col = bounds
    max_gap_micros = duration_to_micros(max_gap)
    agg_exprs = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    agg_exprs += [agg_func(name).alias(name) for name, agg_func in totals.items()]
    bucket = floor_div(F.unix_micros(start_col), max_gap_micros)
    bucketed = (
        spans.groupBy(*keys, bucket.alias("_stretch")).agg(*agg_exprs).drop("_stretch")
    )
    if existing_spans is not None:
        bucketed = bucketed.unionByName(existing_spans)

    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "_after_pause", micros_between(max_prior_end, start_col) > max_gap_micros
    )
    numbered = flagged.withColumn("_span", F.count_if("_after_pause").over(window))
    return numbered.groupBy(*keys, "_span").agg(*agg_exprs).drop("_span")
