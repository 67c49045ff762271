"""Content-defined chunking that routes identical windows to the same shard.

A window's *anchor* is its minimizer (the n-gram with the smallest hash), so it depends only on the
window's bytes. Consecutive windows with the same anchor form one *chunk*. A window can only repeat
if its anchor does, so most of a corpus can be pruned before sharding without missing duplicates.

N-grams shared by many documents are chosen as anchors only when a window has no others. The windows
of a very common passage then form a few identical chunks that are sorted only once, while windows
that extend past it are distributed across shards by the surrounding text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix64, split_batches

CHUNK_SCHEMA = (
    "doc_id bigint, text_tag int, start int, length int, anchor bigint, n_anchors int, "
    "phases int, digest binary"
)

# Long texts are hashed in overlapping segments so that positions fit in the low bits of a hash.
_SEGMENT_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _SEGMENT_SIZE - 1)


@dataclass(frozen=True)
class WindowSizes:
    """The window length and the sizes derived from it, all in bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 16 <= self.length <= _SEGMENT_SIZE:
            raise ValueError(f"a window must have 16 to {_SEGMENT_SIZE} bytes")

    @property
    def gram(self) -> int:
        """The length of an anchor n-gram."""
        return max(8, 1 << int(math.log2(self.length / 3)))

    @property
    def symbol(self) -> int:
        """The number of bytes per symbol in a shard."""
        return math.gcd(self.length, 8)

    def segments(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, segment)`` pairs such that each window lies in exactly one segment."""
        for offset in range(0, len(text) - self.length + 1, _SEGMENT_SIZE):
            yield offset, text[offset : offset + _SEGMENT_SIZE + self.length - 1]

    def gram_hashes(self, segment: bytes) -> np.ndarray:
        """Return the hash of the n-gram at each position."""
        hashes = mix64(sliding_uint64(segment)[:-7].copy())
        width = 8
        factor = int(GOLDEN_GAMMA)
        while width < self.gram:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width = 2 * width
            factor = factor * factor % (1 << 64)
        return hashes


def distinct_grams(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct ``gram`` hash in each segment of each ``data`` value."""
    for batch in split_batches(batches, "data"):
        for text in batch["data"].to_pylist():
            for _, segment in windows.segments(text):
                hashes = np.unique(windows.gram_hashes(segment))
                yield pa.record_batch({"gram": hashes.view(np.int64)})


def split_into_chunks(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes, common_grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split each ``data`` value into ``CHUNK_SCHEMA`` rows, which omit the chunk bytes.

    A chunk of periodic text contains its anchor several times. ``phases`` is a bitmask of the
    offsets within a symbol at which the anchor occurs.
    """
    is_common = np.zeros(16 << len(common_grams).bit_length(), bool)
    is_common[common_grams & (len(is_common) - 1)] = True
    for batch in split_batches(batches, "data", size=1 << 20):
        row_indices, chunk_arrays, digests = [], [], []
        for row_index, text in enumerate(batch["data"].to_pylist()):
            for offset, segment in windows.segments(text):
                chunks = _chunk_segment(segment, windows, is_common)
                digests += [
                    blake2b(segment[start : start + length], digest_size=16).digest()
                    for start, length in zip(*chunks[:2].tolist())
                ]
                chunks[0] += offset
                chunk_arrays.append(chunks)
                row_indices += [row_index] * chunks.shape[1]
        if row_indices:
            start, length, anchor, n_anchors, phases = np.concatenate(
                chunk_arrays, axis=1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "text_tag": batch["text_tag"].take(row_indices),
                    "start": start.astype(np.int32),
                    "length": length.astype(np.int32),
                    "anchor": anchor,
                    "n_anchors": n_anchors.astype(np.int32),
                    "phases": phases.astype(np.int32),
                    "digest": digests,
                }
            )


def _chunk_segment(
    segment: bytes, windows: WindowSizes, is_common: np.ndarray
) -> np.ndarray:
    """Return the starts, lengths, anchors, anchor counts and phases of a segment's chunks."""
    hashes = windows.gram_hashes(segment)
    ranks = (hashes >> 1) & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    ranks[is_common[hashes.view(np.int64) & (len(is_common) - 1)]] |= np.uint64(1 << 63)
    min_ranks = _sliding_minima(ranks, windows.length - windows.gram + 1)

    starts = np.flatnonzero(_run_start_mask(min_ranks))
    positions = (min_ranks[starts] & _POSITION_MASK).view(np.int64)
    anchors = hashes.view(np.int64)[positions]
    # Merge consecutive runs with the same anchor, up to ``windows.length`` windows per chunk.
    is_new_anchor = _run_start_mask(anchors)
    run_offsets = starts - np.maximum.accumulate(starts * is_new_anchor)
    is_chunk_start = is_new_anchor | _run_start_mask(run_offsets // windows.gram)
    first_runs = np.flatnonzero(is_chunk_start)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    starts = starts[first_runs]
    lengths = (
        np.concatenate([starts[1:], [len(min_ranks)]]) - starts + windows.length - 1
    )
    phases = np.bitwise_or.reduceat(
        1 << (positions - starts[chunk_ids]) % windows.symbol, first_runs
    )
    return np.array(
        [starts, lengths, anchors[first_runs], np.bincount(chunk_ids), phases]
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
