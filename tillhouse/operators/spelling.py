"""Find all pairs of strings at edit distance 1 without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SEGMENT_LENGTH = 64


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair ``text_a``, ``text_b`` at edit distance 1 exactly once.

    The ``text`` values must be distinct and non-empty. An edit inserts, deletes or replaces one
    code point. Two such strings are equal once the edit position is masked, so candidates come from
    an equi-join on hashes of their masked variants. Every candidate is a true match except for hash
    collisions, which the final filter removes. The join's cost is therefore proportional to the
    result size, and it shuffles hashes instead of strings.
    """
    texts = texts.select(F.xxhash64("text").alias("id"), "text")
    deletion_hashes = _build_wildcard_hashes(texts, width=1)
    all_hashes = deletion_hashes.unionByName(_build_wildcard_hashes(texts, width=0))
    is_insertion = F.col("b.width") == 0
    # Force a sort-merge join: the optimizer underestimates exploded rows and might broadcast them.
    pairs = (
        deletion_hashes.alias("a")
        .join(all_hashes.alias("b").hint("merge"), "form")
        .filter(is_insertion | (F.col("a.id") < F.col("b.id")))
        .groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "b.width")
        .agg(F.min("a.place").alias("place"))
    )
    position = F.col("place")
    return (
        pairs.join(texts.toDF("id_a", "text_a"), "id_a")
        .join(texts.toDF("id_b", "text_b"), "id_b")
        .filter(
            _prefix_and_suffix("text_a", position, 1)
            == _prefix_and_suffix("text_b", position, F.col("width"))
        )
        .select("text_a", "text_b")
    )


def _build_wildcard_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Hash each string once per position, with ``width`` characters masked at that position.

    Long strings are split into segments, and the text outside a segment is hashed once for all of
    its positions. This reduces the cost for ``n`` characters from ``n**2`` to ``n**1.5``.
    """
    last_position = F.length("text") - width
    length = F.greatest(F.sqrt(last_position).cast("int"), F.lit(_MIN_SEGMENT_LENGTH))
    start = F.col("start")
    segment_length = F.col("stretch")
    offset = F.col("at")
    segments = (
        texts.withColumn("stretch", length)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_position, segment_length))
        )
        .withColumn(
            "far", F.xxhash64(_prefix_and_suffix("text", start, segment_length + width))
        )
        .withColumn("near", F.substring("text", start + 1, segment_length + width))
    )
    offsets = F.sequence(
        F.lit(0), F.least(F.length("near") - width, segment_length - 1)
    )
    return segments.withColumn("at", F.explode(offsets)).select(
        "id",
        F.lit(width).alias("width"),
        (start + offset).alias("place"),
        F.xxhash64("far", _prefix_and_suffix("near", offset, width)).alias("form"),
    )


def _prefix_and_suffix(text_col: str, offset: Column, width: Column | int) -> Column:
    prefix = F.left(text_col, offset)
    suffix = F.substr(text_col, offset + width + 1)
    return F.struct(prefix.alias("head"), suffix.alias("tail"))
