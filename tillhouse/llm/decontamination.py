"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* hashes only the words of an n-gram that a mask selects. Document seeds are joined
with benchmark seeds, and each hit is verified against the hashed context words stored with the
seed, so no text is shuffled. A bounded-size Bloom filter, which has no false negatives, drops
nearly all non-matching seeds before the join. A benchmark item shorter than the masks is hashed in
full as a single seed, and documents are also hashed as n-grams of each such item length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    hash_words,
    concat_utf8_bytes,
    split_batches,
)
from tillhouse.llm.corpus import texts, anti_join_documents
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

_SEED_SCHEMA = "id bigint, seed bigint, position int, n_words int, context array<int>"
_MAX_FILTER_SLOTS = 1 << 22


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed generator for overlaps of ``window`` words with at most ``substitutions`` mismatches.

    The masks are validated to detect every such overlap, wherever the substitutions occur. Items
    too short to reach that threshold only match where they appear in full, with no minimum length.
    Words are sequences of letters and digits, compared case-insensitively.
    """

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if len({len(mask) for mask in self.masks}) != 1:
            raise ValueError("the masks must have one length")
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.margin + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend past either end of a seed."""
        return self.window - len(self.masks[0])

    def item_seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield seeds for each (``id``, ``text``), hashing texts shorter than the masks in full."""
        mask_length = len(self.masks[0])
        for batch in split_batches(batches, "text"):
            counts = _tokenize_and_hash(batch["text"]).counts
            yield from self.seeds([batch.filter(counts >= mask_length)])
            for count in np.unique(
                counts[(counts > 0) & (counts < mask_length)]
            ).tolist():
                yield from self.seeds(
                    [batch.filter(counts == count)], short_runs=[count]
                )

    def seeds(
        self,
        batches: Iterable[pa.RecordBatch],
        bloom_filter: np.ndarray | None = None,
        short_runs: Sequence[int] = (),
    ) -> Iterator[pa.RecordBatch]:
        """Yield seeds for each (``id``, ``text``), optionally pruned by a Bloom filter.

        Also yields a seed for every word n-gram whose length is in ``short_runs``.
        """
        masks = [
            *enumerate(self.masks),
            *((len(self.masks) + n, "1" * n) for n in short_runs),
        ]
        for batch in split_batches(batches, "text"):
            word_hashes, counts = _tokenize_and_hash(batch["text"])
            row_ends = np.cumsum(counts)
            for mask_id, mask in masks:
                n_seeds = max(len(word_hashes) - len(mask) + 1, 0)
                hashes = np.full(n_seeds, mask_id, np.uint64)
                for offset in _get_mask_offsets(mask):
                    hashes = (
                        hashes * GOLDEN_GAMMA + word_hashes[offset : offset + n_seeds]
                    )
                positions = (
                    np.arange(n_seeds)
                    if bloom_filter is None
                    else _probe_bloom_filter(hashes, bloom_filter)
                )
                rows = np.searchsorted(row_ends, positions, side="right")
                in_bounds = positions + len(mask) <= row_ends[rows]
                positions = positions[in_bounds]
                rows = rows[in_bounds]
                row_starts = (row_ends - counts)[rows]
                context_idx = positions[:, None] + np.arange(-self.margin, self.window)
                # Force word hashes to be odd so that 0 can pad positions outside the text.
                context = (
                    word_hashes.take(context_idx, mode="clip").astype(np.int32) | 1
                )
                context *= (context_idx >= row_starts[:, None]) & (
                    context_idx < row_ends[rows, None]
                )
                contexts = pa.FixedSizeListArray.from_arrays(
                    context.reshape(-1), context_idx.shape[1]
                )
                if len(positions):
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(rows),
                            "seed": hashes[positions].view(np.int64),
                            "position": (positions - row_starts).astype(np.int32),
                            "n_words": counts[rows].astype(np.int32),
                            "context": contexts.cast(pa.list_(pa.int32())),
                        }
                    )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find documents (``doc_id``, ``text``) that overlap benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the number of verified ``hits``, and their word range from
    ``first_word`` (inclusive) to ``end_word`` (exclusive). Text shared by several items is
    attributed to the smallest ``item_id``.

    Null and empty texts never match, and long texts are not truncated. Rows with the same id are
    aggregated together, and items with a null id can still match. Documents with a null id are
    dropped, extra columns are ignored, and the result is empty if either input is empty.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("id"), F.col("text").cast("string")
    )
    with Workspace(spark) as work:
        item_seeds = items.dropna(subset="text").mapInArrow(
            seeds.item_seeds, _SEED_SCHEMA
        )
        seed_index = item_seeds.groupBy(
            "seed", F.col("context").alias("item_context")
        ).agg(F.min("id").alias("item_id"), F.min("n_words").alias("item_words"))
        seed_index = work.step(seed_index, "benchmark-seeds")
        broadcast_filter = spark.sparkContext.broadcast(_build_bloom_filter(seed_index))
        item_words = F.col("item_words")
        mask_length = len(seeds.masks[0])
        short_lengths = (
            seed_index.filter(item_words < mask_length).select(item_words).distinct()
        )
        short_runs = [row.item_words for row in short_lengths.collect()]
        hits = texts(documents).toDF("id", "text")
        hits = hits.mapInArrow(
            lambda batches: seeds.seeds(batches, broadcast_filter.value, short_runs),
            _SEED_SCHEMA,
        )
        verified_hits = lookup_join(
            work.step(hits, "hits"), seed_index, ["seed"], "inner"
        ).filter(_has_overlap(seeds))
        overlaps = verified_hits.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
            F.count("*").alias("hits"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.least(item_words, F.lit(mask_length))).alias(
                "end_word"
            ),
        )
        return work.result(overlaps, "overlaps")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top ``item_id`` for each row.

    The top item has the most hits, with ties broken by the smallest id. See
    :func:`find_benchmark_overlaps` for edge cases.
    """
    by_document = find_benchmark_overlaps(documents, benchmark, seeds).groupBy("doc_id")
    overlap_stats = by_document.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("hits"), "item_id"))["item_id"].alias("item_id"),
    )
    joined = texts(documents).select("doc_id").join(overlap_stats, "doc_id", "left")
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_overlaps`, preserving all columns."""
    return anti_join_documents(
        documents, find_benchmark_overlaps(documents, benchmark, seeds)
    )


def _has_overlap(seeds: SpacedSeeds) -> Column:
    """Check whether any window around a hit has enough matching words."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    word_matches = [
        ((doc_context[i] == item_context[i]) & (doc_context[i] != 0)).cast("int")
        for i in range(seeds.margin + seeds.window)
    ]
    match_counts = [
        reduce(add, word_matches[shift : shift + seeds.window])
        for shift in range(seeds.margin + 1)
    ]
    min_matches = F.least("item_words", F.lit(seeds.window - seeds.substitutions))
    return F.array_max(F.array(*match_counts)) >= min_matches


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB, where each seed sets two bits in one 64-bit slot."""
    n_slots = min(4 << seed_index.count().bit_length(), _MAX_FILTER_SLOTS)
    bits = F.expr(
        "shiftleft(1L, int(seed >>> 58)) | shiftleft(1L, int((seed >>> 52) & 63))"
    )
    slot = F.col("seed").bitwiseAND(n_slots - 1).alias("slot")
    occupied_slots = (
        seed_index.groupBy(slot).agg(F.bit_or(bits).alias("bits")).toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    return slots.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    bits = slots[hashes.view(np.int64) & (len(slots) - 1)]
    return np.flatnonzero(
        (bits >> (hashes >> 58)) & (bits >> ((hashes >> 52) & 63)) & 1
    )


def _tokenize_and_hash(values: pa.Array) -> Words:
    data, end_offsets = concat_utf8_bytes(pc.utf8_lower(values))
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # Treat the non-ASCII ranges U+0080-U+00BF and U+2000-U+2FFF as punctuation and symbols.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    return hash_words(data, end_offsets, is_word_byte)
