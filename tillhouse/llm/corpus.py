"""Shared helpers for operators on document tables.

Operators select only the columns they need, so extra input columns never collide with internal
ones. Rows with a null ``doc_id`` cannot be referenced and are excluded from all results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast

# IDs should be unique. If they are not, the text hash distinguishes texts that share an ID.
DOCUMENT_KEY = ["doc_id", "text_tag"]


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, preserving all columns."""
    return documents.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any ``extra_cols``."""
    text = text_or_empty().alias("text")
    return drop_null_ids(documents).select(
        F.col("doc_id").cast("bigint"), text, *extra_cols
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text`` (empty if null)."""
    return texts(documents).select("doc_id", text_tag().alias("text_tag"), "text")


def text_tag() -> Column:
    """Return the text hash used as the second component of ``DOCUMENT_KEY``."""
    return F.hash(text_or_empty())


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents that match ``keys_df`` by ID or document key, preserving all columns."""
    return _filter_by_join(documents, keys_df, "left_anti")


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents that match ``keys_df`` by ID or document key, preserving all columns."""
    return _filter_by_join(documents, keys_df, "left_semi")


def draw(*columns: str, seed: int = 0) -> Column:
    """Hash the seed and columns to a pseudorandom value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _filter_by_join(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_exprs = {"doc_id": F.col("doc_id"), "text_tag": text_tag()}
    join_keys = [name for name in key_exprs if name in keys_df.columns]
    aliased_keys = keys_df.select(
        *(F.col(name).alias(f"listed_{name}") for name in join_keys)
    )
    condition = [
        key_exprs[name] == aliased_keys[f"listed_{name}"] for name in join_keys
    ]
    right_df = (
        F.broadcast(aliased_keys) if fits_broadcast(aliased_keys) else aliased_keys
    )
    return drop_null_ids(documents).join(right_df, condition, how)
