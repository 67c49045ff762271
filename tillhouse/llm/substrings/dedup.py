"""Remove every substring of at least one window's length that occurs more than once in a corpus.

A first pass computes chunk metadata for each text (see ``anchors``). Only chunks with a repeated
anchor are read again, after deduplication, and partitioned into shards by anchor. Each shard's
suffix array identifies the duplicate windows, and the results are joined back to every copy of the
chunk. A shard is one shuffle partition.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    draw,
    get_shuffle_partitions,
    select_keyed_texts,
)
from tillhouse.llm.substrings.anchors import (
    CHUNK_SCHEMA,
    WindowSizes,
    split_into_chunks,
    distinct_grams,
)
from tillhouse.llm.substrings.shard import RANGE_SCHEMA, repeated_ranges
from tillhouse.llm.substrings.spill import MemoryLimits
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

WINDOW_BYTES = 400

_MAX_COMMON_NGRAMS = 1 << 20
_SAMPLE_PER_SHARD = 8
_MIN_COMMON_NGRAM_COUNT = 4


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    memory: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that also occurs at another position.

    Windows don't cross document boundaries, may repeat within a document and may overlap. All
    occurrences are removed. For each row, returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` (byte offsets, end exclusive), the remaining ``kept_bytes``, and their decoded form
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as
    duplicate text. Rows without an id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    data = F.col("text").cast("binary").alias("data")
    encoded = select_keyed_texts(documents).select(*DOCUMENT_KEY, data)
    duplicate_spans = _find_duplicate_spans(encoded, WindowSizes(window_bytes), memory)
    spans = F.coalesce("spans", F.array())
    with_spans = encoded.join(duplicate_spans, DOCUMENT_KEY, "left").withColumn(
        "spans", spans
    )
    deduplicated = with_spans.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _bytes_outside_spans(),
    )
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    encoded: DataFrame, windows: WindowSizes, memory: MemoryLimits
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has at least one."""
    with Workspace(encoded.sparkSession) as work:
        chunks = _find_chunks_with_repeated_anchor(encoded, windows, work)
        distinct_chunks = work.step(_deduplicate_chunks(chunks), "distinct-pieces")
        search_shard = partial(repeated_ranges, windows=windows, memory=memory)
        shard_ranges = _build_shards(distinct_chunks, encoded).mapInArrow(
            search_shard, RANGE_SCHEMA
        )
        # A shard sees one copy of a chunk, once per phase, so add exact duplicates separately.
        exact_ranges = distinct_chunks.filter("copied").select(
            "digest", F.lit(0), F.col("length") - windows.length
        )
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        chunk_ranges = work.step(
            shard_ranges.union(exact_ranges).groupBy("digest").agg(*bounds), "repeats"
        )
        span = F.struct(
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last") + windows.length).alias("end"),
        )
        by_document = lookup_join(chunks, chunk_ranges, ["digest"], "inner").groupBy(
            *DOCUMENT_KEY
        )
        ranges = by_document.agg(F.sort_array(F.collect_set(span)).alias("ranges"))
        return work.result(
            ranges.select(*DOCUMENT_KEY, _merged(F.col("ranges"))), "spans"
        )


def _find_chunks_with_repeated_anchor(
    encoded: DataFrame, windows: WindowSizes, work: Workspace
) -> DataFrame:
    spark = encoded.sparkSession
    common_ngrams = spark.sparkContext.broadcast(_find_common_ngrams(encoded, windows))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return split_into_chunks(batches, windows, common_ngrams.value)

    with Workspace(spark) as temp_work:
        chunks = temp_work.step(
            encoded.mapInArrow(chunk_batches, CHUNK_SCHEMA), "pieces"
        )
        counts = chunks.groupBy("anchor").agg(F.sum("n_anchors").alias("count"))
        repeated = temp_work.step(
            counts.filter(F.col("count") > 1).select("anchor"), "anchors"
        )
        candidates = lookup_join(
            chunks.drop("n_anchors"), repeated, ["anchor"], "left_semi"
        )
        return work.step(candidates, "candidates")


def _find_common_ngrams(encoded: DataFrame, windows: WindowSizes) -> np.ndarray:
    """Estimate which n-grams occur in more than one shard's share of the documents.

    Returns at most ``_MAX_COMMON_NGRAMS``. Sampling only affects which shard searches a window,
    never whether it is searched.
    """
    fraction = (
        _SAMPLE_PER_SHARD * get_shuffle_partitions(encoded) / max(encoded.count(), 1)
    )
    sample = encoded.filter(draw("doc_id") < fraction).select("data")
    ngrams = sample.mapInArrow(partial(distinct_grams, windows=windows), "gram bigint")
    common = (
        ngrams.groupBy("gram").count().filter(F.col("count") >= _MIN_COMMON_NGRAM_COUNT)
    )
    most_common = common.orderBy(F.desc("count"), "gram").limit(_MAX_COMMON_NGRAMS)
    return most_common.toArrow()["gram"].to_numpy()


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep the first occurrence of each chunk, flagging it as ``copied`` if it has duplicates."""
    location = F.struct(*DOCUMENT_KEY, "start", "length", "anchor", "phases")
    distinct_chunks = chunks.groupBy("digest").agg(
        F.min(location).alias("place"), (F.count("*") > 1).alias("copied")
    )
    return distinct_chunks.select("digest", "copied", "place.*")


def _build_shards(distinct_chunks: DataFrame, encoded: DataFrame) -> DataFrame:
    """Partition chunk bytes by anchor, skipping anchors whose chunks are all exact duplicates."""
    candidates = distinct_chunks.join(
        distinct_chunks.filter(~F.col("copied")), "anchor", "left_semi"
    )
    chunk = F.struct("start", "length", "anchor", "phases", "digest")
    by_document = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(chunk).alias("pieces")
    )
    exploded = encoded.join(by_document, DOCUMENT_KEY).select(
        "data", F.inline("pieces")
    )
    data = F.substring("data", F.col("start") + 1, F.col("length"))
    return exploded.select(
        "anchor", "phases", "digest", data.alias("data")
    ).repartition("anchor")


def _merged(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges, which must be sorted by both start and end."""
    starts = F.filter(
        ranges, lambda span, i: (i == 0) | (span.start > F.get(ranges, i - 1).end)
    )
    ends = F.filter(
        ranges,
        lambda span, i: (i == F.size(ranges) - 1)
        | (span.end < F.get(ranges, i + 1).start),
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    ).alias("spans")


def _bytes_outside_spans() -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length("data"))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring("data", start + 1, end - start)
    )
    # The casts preserve the bytes. They are needed because array_join only accepts strings.
    return (
        F.array_join(parts.cast("array<string>"), "").cast("binary").alias("kept_bytes")
    )
