"""Find duplicate windows among the chunks of one shard, in bounded memory.

Chunks are concatenated with their anchors on symbol boundaries. Identical windows then have the
same alignment, so only suffixes that start at a symbol (up to eight bytes) need to be sorted.
A window consists of a *core* of whole symbols and one symbol's worth of *edge* bytes around it. The
suffix array groups identical cores, and two windows match if their edge bytes also match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import from_binary, split_batches, to_binary
from tillhouse.llm.substrings.anchors import WindowSizes
from tillhouse.llm.substrings.induced_sort import suffix_array
from tillhouse.llm.substrings.spill import MemoryLimits, PriorityQueue, SpillFile

RANGE_SCHEMA = "digest binary, first int, last int"

# Chunk metadata fields: byte offset in the shard, window count and the two halves of the digest.
_OFFSET, _WINDOWS, _DIGEST = 0, 1, slice(2, 4)


def repeated_ranges(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes, memory: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    """Yield the ``first`` and ``last`` duplicate window offsets for each chunk that has any.

    Chunks are short enough that these two windows overlap and so cover every byte between them.
    """
    file = SpillFile()
    chunks = memory.gather(_write_chunks(batches, windows, file), 4)
    text = file.as_array(f"<i{windows.symbol}")
    core_length = windows.length // windows.symbol - 1
    cores = memory.gather(
        _find_repeated_cores(
            suffix_array(text, core_length, memory), core_length, memory
        ),
        2,
    )

    offsets = memory.gather(memory.blocks(chunks[:, _OFFSET]))
    chunk_indices = memory.gather(
        np.searchsorted(offsets, block[:, 0] * windows.symbol, side="right") - 1
        for block in memory.blocks(cores)
    )
    first = memory.full(len(chunks), windows.length)
    last = memory.full(len(chunks), -1)
    for leading_bytes in range(windows.symbol):
        queue = PriorityQueue(memory, 4)
        for part in memory.slices(len(cores)):
            queue.push(
                _windows(
                    text,
                    chunks,
                    cores[part],
                    chunk_indices[part],
                    leading_bytes,
                    windows,
                )
            )
        for chunk_index, offset in _find_adjacent_duplicates(queue.drain()):
            np.minimum.at(first, chunk_index, offset)
            np.maximum.at(last, chunk_index, offset)

    for part in memory.slices(len(chunks)):
        has_duplicate = last[part] >= 0
        yield pa.record_batch(
            {
                "digest": to_binary(chunks[part, _DIGEST][has_duplicate]),
                "first": first[part][has_duplicate].astype(np.int32),
                "last": last[part][has_duplicate].astype(np.int32),
            }
        )


def _write_chunks(
    batches: Iterator[pa.RecordBatch], windows: WindowSizes, file: SpillFile
) -> Iterator[np.ndarray]:
    """Write each chunk once per phase, after a unique separator, and yield the chunk metadata."""
    for batch in split_batches(batches, "data", size=1 << 20, rows=4096):
        columns = (batch[name].to_pylist() for name in ("data", "phases"))
        digests = from_binary(batch["digest"], np.int64).tolist()
        rows = []
        for data, phases, digest in zip(*columns, digests):
            for phase in range(windows.symbol):
                if phases >> phase & 1:
                    file.append(
                        file.size.to_bytes(8, "little") + bytes(-phase % windows.symbol)
                    )
                    rows.append([file.size, len(data) - windows.length + 1, *digest])
                    file.append(data + bytes(-(file.size + len(data)) % 8))
        yield np.array(rows, np.int64)


def _find_repeated_cores(
    suffixes: np.ndarray, core_length: int, memory: MemoryLimits
) -> Iterator[np.ndarray]:
    """Yield (position, core id) rows for cores that occur more than once, ordered by core id."""
    last_core_id = 0
    for part in memory.slices(len(suffixes)):
        position, lcp = suffixes[part].T
        next_lcp = np.append(suffixes[part.start + 1 : part.stop + 1, 1], 0)[: len(lcp)]
        core_id = last_core_id + np.cumsum(lcp < core_length)
        last_core_id = core_id[-1]
        is_repeated = np.maximum(lcp, next_lcp) >= core_length
        yield np.column_stack([position[is_repeated], core_id[is_repeated]])


def _windows(
    text: np.ndarray,
    chunks: np.ndarray,
    cores: np.ndarray,
    chunk_indices: np.ndarray,
    leading_bytes: int,
    windows: WindowSizes,
) -> np.ndarray:
    """Return the windows that start ``leading_bytes`` before a core and fit within their chunk.

    Each row is (edge bytes, core id, chunk index, offset).
    """
    offset = (
        cores[:, 0] * windows.symbol - leading_bytes - chunks[chunk_indices, _OFFSET]
    )
    in_bounds = (offset >= 0) & (offset < chunks[chunk_indices, _WINDOWS])
    position, core_id = cores[in_bounds].T
    prev_symbol = text[position - 1].astype(np.int64)
    next_symbol = text[position + windows.length // windows.symbol - 1].astype(np.int64)
    trailing_mask = np.uint64((1 << 8 * (windows.symbol - leading_bytes)) - 1).view(
        np.int64
    )
    edge_bytes = (
        prev_symbol & ~trailing_mask | next_symbol & trailing_mask
        if leading_bytes
        else next_symbol
    )
    return np.column_stack(
        [edge_bytes, core_id, chunk_indices[in_bounds], offset[in_bounds]]
    )


def _find_adjacent_duplicates(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield chunk indices and offsets of windows matching an adjacent row's edge bytes and core."""
    last_row = np.empty((0, 4), np.int64)
    for block in blocks:
        rows = np.concatenate([last_row, block])
        matches_next = (rows[1:, 0] == rows[:-1, 0]) & (rows[1:, 1] == rows[:-1, 1])
        yield rows[
            np.append(matches_next, False) | np.append(False, matches_next), 2:
        ].T
        last_row = rows[-1:]
