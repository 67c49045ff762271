"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "text_tag",
    "kept",
    "count",
    "name",
    "row",
    "digest",
    "score",
    "spans",
    "host",
    "probability",
    "listed_doc_id",
    "odd.name",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with up to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to check that operators handle column name collisions."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sample_rows(
    data_root: Path, table_name: str, scale_factor: str = "sf0.001"
) -> list[dict]:
    """Read a sample table into a list of dicts without using Spark."""
    return pq.read_table(data_root / scale_factor / f"{table_name}.parquet").to_pylist()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat by chance."""
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``count`` random positions."""
    result = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), count), generate_words(rng, count)
    ):
        result[position] = word
    return result
