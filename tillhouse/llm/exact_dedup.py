"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
id (the ``name`` column). Adjacent ids are then paired and assigned new ids in the same way until
each document has a single id (Karp, Miller and Rosenberg, 1972). Hashes are only used to partition
the sort, so collisions cannot merge different texts. The text is shuffled once, and each shuffled
row holds at most one block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    semi_join_documents,
    draw,
    select_keyed_texts,
    text_tag,
    anti_join_documents,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace, materialize

BLOCK_BYTES = 2048

_MAX_HOT_UNITS = 4096
_SAMPLE_SHARE, _SAMPLE_DOCUMENTS = 0.01, 50_000
_POSITION_COLUMNS = [*DOCUMENT_KEY, "digest", "position", "last_position"]


def normalise_whitespace(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace into a single space, without trimming."""
    # Skip single spaces, which are by far the most common case and need no replacement.
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are equal after whitespace normalisation.

    Returns one row per document with ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept``, the SHA-256 ``digest`` of the normalised text for use outside this
    corpus, ``text_tag`` and ``n_rows``.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id and
    text count as one document, with ``n_rows`` greater than 1. Rows with a null id are dropped,
    extra columns are ignored, and empty input produces an empty result.
    """
    text_ids = assign_text_ids(documents, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(
        groups.filter(F.col("group_size") > 1), "copy-groups"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(text_ids, duplicate_groups, ["level", "name"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "digest",
        "text_tag",
        "n_rows",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per :func:`exact_duplicates` group, preserving all columns."""
    flagged = exact_duplicates(documents, block_bytes)
    duplicates = flagged.filter(~F.col("kept") | (F.col("n_rows") > 1))
    duplicates = materialize(duplicates.select(*DOCUMENT_KEY, "kept"), "copies")
    unique_docs = anti_join_documents(documents, duplicates)
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    row = F.struct("*")
    by_key = semi_join_documents(documents, repeated_keys).groupBy("doc_id", text_tag())
    return unique_docs.union(
        by_key.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )


def assign_text_ids(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each document a (``level``, ``name``) that uniquely identifies its normalised text."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    sample_fraction = min(_SAMPLE_SHARE, _SAMPLE_DOCUMENTS / max(documents.count(), 1))
    with Workspace(documents.sparkSession) as work:
        units, level_results = _blocks(select_keyed_texts(documents), block_bytes), []
        while True:
            unit_ids = work.step(
                _assign_unit_ids(units, _build_hot_unit_ids(units, sample_fraction)),
                "names",
            )
            is_done = F.col("last_position") == 0
            level_results.append(
                unit_ids.filter(is_done).withColumn("level", F.lit(len(level_results)))
            )
            if unit_ids.filter(~is_done).isEmpty():
                break
            units = _pair_adjacent_ids(unit_ids.filter(~is_done))
        by_document = reduce(DataFrame.union, level_results).groupBy(
            *DOCUMENT_KEY, "digest", "level", "name"
        )
        return work.result(
            by_document.agg(F.sum("n_rows").alias("n_rows")), "identities"
        )


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Split normalised text into one row per byte block. Empty text yields one empty block."""
    data = F.col("data")
    last_position = F.floor(
        F.greatest(F.length(data) - 1, F.lit(0)) / block_bytes
    ).cast("int")
    encoded = documents.withColumn(
        "data", normalise_whitespace(F.col("text")).cast("binary")
    )
    with_metadata = encoded.withColumns(
        {"digest": F.unhex(F.sha2(data, 256)), "last_position": last_position}
    )
    blocks = F.transform(
        F.sequence(F.lit(0), "last_position"),
        lambda position: F.substring(data, position * block_bytes + 1, block_bytes),
    )
    exploded = with_metadata.select("*", F.posexplode(blocks).alias("position", "unit"))
    return exploded.select(
        *_POSITION_COLUMNS, F.lit(1).cast("bigint").alias("n_rows"), "unit"
    )


def _pair_adjacent_ids(unit_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's units, padding an unpaired last id with null."""
    is_even_position = F.col("position") % 2 == 0
    reindexed = unit_ids.withColumns(
        {
            "is_left": is_even_position,
            "position": F.shiftright("position", 1),
            "last_position": F.shiftright("last_position", 1),
        }
    )
    is_left, unit_id = F.col("is_left"), F.col("name")
    pair = F.array(F.max(F.when(is_left, unit_id)), F.max(F.when(~is_left, unit_id)))
    return reindexed.groupBy(*_POSITION_COLUMNS).agg(
        F.sum(F.when(is_left, F.col("n_rows"))).alias("n_rows"), pair.alias("unit")
    )


def _assign_unit_ids(units: DataFrame, hot_unit_ids: DataFrame) -> DataFrame:
    """Replace each ``unit`` with an id (``name``) built from its hash bucket and rank within it.

    Hot units would skew their buckets, so they get negative ids from a small broadcast lookup
    table before the shuffle. Their content is dropped and they are partitioned by document and
    position instead.
    """
    hot_id = F.col("common_name")
    joined = units.join(F.broadcast(hot_unit_ids), "unit", "left")
    bucketed = joined.withColumns(
        {
            "bucket": F.when(hot_id.isNull(), F.hash("unit")).otherwise(
                F.hash(*_POSITION_COLUMNS)
            ),
            "unit": F.when(hot_id.isNull(), F.col("unit")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("unit")).cast("bigint")
    )
    unit_id = F.coalesce(hot_id, F.shiftleft(rank, 32) + F.col("bucket"))
    return bucketed.select(*_POSITION_COLUMNS, "n_rows", unit_id.alias("name"))


def _build_hot_unit_ids(units: DataFrame, sample_fraction: float) -> DataFrame:
    """Assign negative ids to at most ``_MAX_HOT_UNITS`` of the most frequent units in a sample.

    Sampling only affects how a unit gets its id, never whether it gets one.
    """
    counts = units.filter(draw("doc_id") < sample_fraction).groupBy("unit").count()
    hot_units = counts.filter(F.col("count") > 1).orderBy(F.desc("count"), "unit")
    hot_id = -F.row_number().over(Window.orderBy("unit")).cast("bigint")
    return hot_units.limit(_MAX_HOT_UNITS).select("unit", hot_id.alias("common_name"))
