"""An as-of join whose cost stays linear even when both sides are heavily skewed on one key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import floor_div, zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scans import running_sum, scan_in_order
from tillhouse.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    chunk_size: int = 32,
) -> DataFrame:
    """Add a ``version`` struct with the latest version of each row's key as of ``time_col``.

    The first column of ``order`` is the version's inclusive start time, and the others break ties.
    A null start time means no lower bound. Rows with a null time can match only such versions.

    Each key's versions are packed into arrays of ``chunk_size``, and a row is joined to the one
    array that contains its match. Most keys have a single chunk. For keys with more, small index
    tables of chunk start times first narrow the search, each by a factor of ``chunk_size``.
    """
    counted = scan_in_order(versions, keys, order, _count=running_sum(F.lit(1)))
    numbered = counted.select(
        *keys,
        (F.col("_count") - 1).alias("number"),
        F.col(order[0]).alias("begins"),
        F.struct(*versions.drop(*keys).columns).alias("version"),
    )
    numbered = materialize(numbered, "versions")
    max_versions = numbered.agg(F.max("number") + 1).first()[0] or 0

    join_keys = [*keys, "_chunk"]
    started = F.filter(
        "_beginnings", lambda start: start.isNull() | (start <= F.col(time_col))
    )
    started_count = zero_if_null(F.array_size(started))
    indexed = df.withColumn("_chunk", F.lit(0).cast("bigint"))
    for span in _get_chunk_spans(max_versions, chunk_size):
        version_index = F.col("number")
        parent_span = span * chunk_size
        is_boundary = (version_index % span == 0) & (version_index % parent_span > 0)
        bounds = _group_into_chunks(numbered.filter(is_boundary), keys, parent_span)
        indexed = lookup_join(
            indexed, materialize(bounds.drop("_versions"), "borders"), join_keys
        )
        child_chunk = F.col("_chunk") * chunk_size + started_count
        indexed = indexed.withColumn("_chunk", child_chunk).drop("_beginnings")

    joined = lookup_join(
        indexed, _group_into_chunks(numbered, keys, chunk_size), join_keys
    )
    version = F.get("_versions", started_count - 1)
    return joined.withColumn("version", version).drop(
        "_chunk", "_beginnings", "_versions"
    )


def _group_into_chunks(
    numbered: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("number", "begins", "version")))
    return numbered.groupBy(*keys, floor_div("number", span).alias("_chunk")).agg(
        entries["begins"].alias("_beginnings"), entries["version"].alias("_versions")
    )


def _get_chunk_spans(count: int, chunk_size: int) -> list[int]:
    """Return the powers of ``chunk_size`` above 1 and below ``count``, in descending order."""
    if chunk_size < 2:
        raise ValueError("a chunk must hold at least two versions")
    powers = (chunk_size**exponent for exponent in range(count.bit_length(), 0, -1))
    return [span for span in powers if span < count]
