"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within its group, for contiguous groups."""
    group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(group_sizes) - group_sizes)[group_idx],
    )


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=1)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 18, rows: int = 256
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``rows`` rows and about ``size`` bytes of ``column``.

    This keeps per-byte and per-word arrays small regardless of Spark's batch size.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(end_offsets):
            stop = np.searchsorted(
                end_offsets, end_offsets[start] - lengths[start] + size, side="right"
            )
            num_rows = min(max(stop - start, 1), rows)
            yield batch.slice(start, num_rows)
            start += num_rows


class Words(NamedTuple):
    """Flattened 64-bit word hashes for a batch of texts, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by a space. Return the bytes and end offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    end_offsets = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    return np.frombuffer(b" ".join([*encoded, b""]), np.uint8), end_offsets


def hash_words(data: np.ndarray, text_ends: np.ndarray, word_mask: np.ndarray) -> Words:
    """Hash each maximal run of bytes from :func:`concat_utf8_bytes` where ``word_mask`` is true."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_idx, chunk_idx = expand_group_indices((lengths + 7) >> 3)
    chunks = sliding_uint64(data)[starts[word_idx] + 8 * chunk_idx]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
    salt = (lengths[word_idx] << 32 | chunk_idx).view(np.uint64)
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + salt * GOLDEN_GAMMA), np.flatnonzero(chunk_idx == 0)
    )
    return Words(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as an Arrow binary value."""
    byte_width = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(byte_width), len(matrix), buffers).cast(
        pa.binary()
    )


def from_binary(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`to_binary` into a matrix. ``values`` must not be empty."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
