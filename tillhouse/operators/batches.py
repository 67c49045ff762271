"""Split a large log into batches for incremental processing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size, ordered by ``arrival_col``.

    ``arrival_col`` is an id or timestamp column. Every row is in exactly one batch.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    if num_batches == 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = df.agg(F.percentile_approx(arrival_col, quantiles)).first()[0]
    if bounds is None:
        return [df, *[df.limit(0)] * (num_batches - 1)]
    value = F.col(arrival_col)
    inner_ranges = [(value >= low) & (value < high) for low, high in pairwise(bounds)]
    conditions = [
        (value < bounds[0]) | value.isNull(),
        *inner_ranges,
        value >= bounds[-1],
    ]
    return [df.filter(condition) for condition in conditions]
