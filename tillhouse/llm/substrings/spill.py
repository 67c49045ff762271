"""Arrays and priority queues that spill to disk when they exceed a task's memory limits.

Like Spark's own spill files, these are stored in the executor's scratch space and scoped to one
task attempt. They are anonymous, are deleted when the attempt ends, and never pass data between
tasks.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class MemoryLimits:
    """Limits on the rows processed per block and the in-memory size of each array or queue."""

    block_rows: int = 1 << 15
    array_bytes: int = 4 << 20

    def slices(self, length: int) -> list[slice]:
        """Return the slices that split an array of the given length into blocks."""
        starts = range(0, length, self.block_rows)
        return [slice(start, min(start + self.block_rows, length)) for start in starts]

    def blocks(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over an array in blocks."""
        return (array[part] for part in self.slices(len(array)))

    def gather(self, blocks: Iterable[np.ndarray], *row_shape: int) -> np.ndarray:
        """Concatenate int64 blocks, spilling to a memory-mapped file above ``array_bytes``."""
        blocks = iter(blocks)
        buffered = [np.empty((0, *row_shape), np.int64)]
        total_bytes = 0
        for block in blocks:
            buffered.append(block)
            total_bytes += block.nbytes
            if total_bytes > self.array_bytes:
                return _spill_to_disk(chain(buffered, blocks), row_shape)
        return np.concatenate(buffered)

    def full(self, length: int, value: int) -> np.ndarray:
        """Return a writable array filled with ``value``."""
        sizes = (part.stop - part.start for part in self.slices(length))
        return self.gather(np.full(size, value, np.int64) for size in sizes)


class SpillFile:
    """A temporary file that is first appended to and then read as an array."""

    def __init__(self) -> None:
        local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self._file = tempfile.TemporaryFile(
            dir=local_dir if os.path.isdir(local_dir) else None
        )
        self.size = 0

    def append(self, data: bytes) -> None:
        """Append bytes to the file."""
        self.size += self._file.write(data)

    def as_array(self, dtype: type | str, *row_shape: int) -> np.ndarray:
        """Memory-map the file. Disk space is freed when the last view of the array is released."""
        with self._file as file:
            file.flush()
            mapped = np.memmap(file, dtype, "r+") if self.size else np.empty(0, dtype)
        return np.asarray(mapped).reshape(-1, *row_shape)


class PriorityQueue:
    """External-memory min-priority queue of integer rows, keyed by first column and FIFO on ties.

    New rows accumulate in a sorted buffer, which is spilled as a run when full. Runs of the same
    generation are merged eight at a time, so the run count is logarithmic in the row count.
    ``initial_rows`` must already be sorted, and on ties are popped after all pushed rows.
    """

    def __init__(
        self, memory: MemoryLimits, width: int, initial_rows: np.ndarray | None = None
    ):
        self._memory = memory
        self._empty = np.empty((0, width), np.int64)
        # Layout: spilled runs (oldest first), then the buffer, then the initial rows.
        self._runs = [
            self._empty,
            self._empty if initial_rows is None else initial_rows,
        ]
        self._spills = 0

    def __bool__(self) -> bool:
        return any(map(len, self._runs))

    def push(self, rows: np.ndarray) -> None:
        """Add a block of rows."""
        buffer = _sort_by_first_column(np.concatenate([self._runs[-2], rows]))
        self._runs[-2] = buffer
        if buffer.nbytes <= self._memory.array_bytes:
            return
        self._runs[-2:-1] = [_spill_to_disk([buffer], buffer.shape[1:]), self._empty]
        self._spills += 1
        generation = self._spills
        while generation % _MERGE_FAN_IN == 0:
            to_merge = slice(-2 - _MERGE_FAN_IN, -2)
            self._runs[to_merge] = [
                _spill_to_disk(self._merge(self._runs[to_merge]), buffer.shape[1:])
            ]
            generation //= _MERGE_FAN_IN

    def pop(self, weight_col: int) -> np.ndarray:
        """Pop a block of the smallest rows, counting each as ``1 + row[weight_col]`` rows."""
        return _pop_smallest(self._runs, self._memory.block_rows, weight_col)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop all rows in sorted order, one block at a time."""
        return self._merge(self._runs)

    def _merge(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        while any(map(len, runs)):
            yield _pop_smallest(runs, self._memory.block_rows)


def _pop_smallest(
    runs: list[np.ndarray], limit: int, weight_col: int | None = None
) -> np.ndarray:
    """Remove and return the smallest rows (at least one) from the heads of sorted runs."""
    heads = [run[:limit] for run in runs]
    smallest = np.argsort(
        np.concatenate([head[:, 0] for head in heads]), kind="stable"
    )[:limit]
    if weight_col is not None:
        weights = 1 + np.concatenate([head[:, weight_col] for head in heads])[smallest]
        smallest = smallest[
            : max(1, np.searchsorted(np.cumsum(weights), limit, side="right"))
        ]
    run_indices = np.repeat(np.arange(len(runs)), [len(head) for head in heads])
    counts = np.bincount(run_indices[smallest], minlength=len(runs))
    runs[:] = [run[count:] for run, count in zip(runs, counts)]
    return _sort_by_first_column(
        np.concatenate([head[:count] for head, count in zip(heads, counts)])
    )


def _sort_by_first_column(rows: np.ndarray) -> np.ndarray:
    return rows.take(np.argsort(rows[:, 0], kind="stable"), axis=0)


def _spill_to_disk(
    blocks: Iterable[np.ndarray], row_shape: tuple[int, ...]
) -> np.ndarray:
    file = SpillFile()
    for block in blocks:
        file.append(block.astype(np.int64, copy=False).tobytes())
    return file.as_array(np.int64, *row_shape)
