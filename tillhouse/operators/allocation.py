"""Allocate withdrawals to earlier lots in a single pass over a sorted partition."""

import mmap
import os
import sys
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOCATION_SCHEMA = "id bigint, lot_id bigint, lot_label string, remainder bigint"

_ALLOCATION_ARROW_TYPE = pa.struct(
    {
        "id": pa.int64(),
        "lot_id": pa.int64(),
        "lot_label": pa.string(),
        "remainder": pa.int64(),
    }
)
_MAX_IN_MEMORY_ARRAY_BYTES = 1 << 18
_INITIAL_CAPACITY = 8


def allocate_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate withdrawals in ``(account, id, quantity, label)`` rows, contiguous by account.

    A positive quantity opens a lot. A negative quantity is deducted from the latest lot whose
    remainder matches exactly, or else the latest with a larger remainder. Withdrawals that no
    single lot can cover produce no output row.
    """
    current_account, lots = None, _LotSegmentTree()
    for batch in batches:
        allocations = []
        for account, row_id, quantity, label in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if account != current_account:
                current_account, lots = account, _LotSegmentTree()
            if quantity > 0:
                lots.open(row_id, label, quantity)
            elif quantity and (allocation := lots.take(-quantity)):
                allocations.append((row_id, *allocation))
        yield pa.RecordBatch.from_struct_array(
            pa.array(allocations, _ALLOCATION_ARROW_TYPE)
        )


class _LotSegmentTree:
    """Max segment tree over an account's lot remainders, for O(log n) lookups and updates.

    Lots are indexed from 1. All state except the distinct labels is in arrays that spill to disk.
    """

    def __init__(self) -> None:
        self._count = 0
        self._ids = _allocate_zeros(_INITIAL_CAPACITY)
        self._label_codes = _allocate_zeros(_INITIAL_CAPACITY)
        self._maxima = _allocate_zeros(2 * _INITIAL_CAPACITY)
        self._by_remainder = _SkewHeapIndex()
        self._labels: list[str] = []
        self._codes: dict[str, int] = {}

    def open(self, lot_id: int, label: str, quantity: int) -> None:
        self._count += 1
        if self._count == len(self._ids):
            self._grow()
        if label not in self._codes:
            self._codes[label] = len(self._labels)
            self._labels.append(label)
        self._ids[self._count], self._label_codes[self._count] = (
            lot_id,
            self._codes[label],
        )
        self._set(self._count, quantity)

    def take(self, quantity: int) -> tuple[int, str, int] | None:
        if self._maxima[1] < quantity:
            return None
        lot_index = self._by_remainder.latest(quantity) or self._latest_covering(
            quantity
        )
        remainder = self._maxima[len(self._ids) + lot_index]
        # In both cases this is the latest lot with this remainder, so it is the heap's root.
        self._by_remainder.pop(remainder)
        self._set(lot_index, remainder - quantity)
        return (
            self._ids[lot_index],
            self._labels[self._label_codes[lot_index]],
            remainder - quantity,
        )

    def _latest_covering(self, quantity: int) -> int:
        node = 1
        while node < len(self._ids):
            node = 2 * node + (self._maxima[2 * node + 1] >= quantity)
        return node - len(self._ids)

    def _set(self, lot_index: int, remainder: int) -> None:
        self._by_remainder.push(remainder, lot_index)
        maxima = self._maxima
        node = len(self._ids) + lot_index
        value = remainder
        while node and maxima[node] != value:
            maxima[node] = value
            node, value = node // 2, max(value, maxima[node ^ 1])

    def _grow(self) -> None:
        maxima = _allocate_zeros(2 * len(self._maxima))
        width = len(self._ids)
        maxima[1] = self._maxima[1]
        while width:
            maxima[2 * width : 3 * width] = self._maxima[width : 2 * width]
            width //= 2
        self._maxima = maxima
        self._ids, self._label_codes = _double_capacity(self._ids), _double_capacity(
            self._label_codes
        )


class _SkewHeapIndex:
    """Hash table mapping each remainder to a skew heap of lot indices. Index 0 means no lot."""

    def __init__(self) -> None:
        self._used_slots = 0
        self._keys = _allocate_zeros(2 * _INITIAL_CAPACITY)
        self._tops = _allocate_zeros(2 * _INITIAL_CAPACITY)
        self._left = _allocate_zeros(_INITIAL_CAPACITY)
        self._right = _allocate_zeros(_INITIAL_CAPACITY)

    def latest(self, remainder: int) -> int:
        return self._tops[self._slot(remainder)]

    def pop(self, remainder: int) -> None:
        slot = self._slot(remainder)
        root = self._tops[slot]
        self._tops[slot] = self._merge(self._left[root], self._right[root])
        self._left[root] = self._right[root] = 0

    def push(self, remainder: int, lot_index: int) -> None:
        if not remainder:
            return
        if lot_index == len(self._left):
            self._left, self._right = _double_capacity(self._left), _double_capacity(
                self._right
            )
        if 2 * self._used_slots >= len(self._keys):
            self._grow()
        slot = self._slot(remainder)
        self._used_slots += not self._keys[slot]
        self._keys[slot], self._tops[slot] = remainder, self._merge(
            self._tops[slot], lot_index
        )

    def _slot(self, remainder: int) -> int:
        # Hash a tuple to reduce collisions between round amounts, since an int hashes to itself.
        slot = hash((remainder,)) % len(self._keys)
        while self._keys[slot] not in (0, remainder):
            slot = (5 * slot + 1) % len(self._keys)
        return slot

    def _merge(self, root_a: int, root_b: int) -> int:
        root = parent = max(root_a, root_b)
        unmerged = min(root_a, root_b)
        while unmerged:
            child = max(self._right[parent], unmerged)
            unmerged = min(self._right[parent], unmerged)
            self._right[parent], self._left[parent] = self._left[parent], child
            parent = child
        return root

    def _grow(self) -> None:
        old_keys, old_roots = self._keys, self._tops
        self._keys, self._tops, self._used_slots = (
            _allocate_zeros(2 * len(old_keys)),
            _allocate_zeros(2 * len(old_keys)),
            0,
        )
        for remainder, root in zip(old_keys, old_roots):
            if root:
                slot = self._slot(remainder)
                self._keys[slot], self._tops[slot] = remainder, root
                self._used_slots += 1


def _allocate_zeros(length: int) -> memoryview:
    """Allocate a zeroed int64 array, memory-mapping large ones to an executor-local temp file."""
    num_bytes = 8 * length
    if num_bytes <= _MAX_IN_MEMORY_ARRAY_BYTES:
        return memoryview(bytearray(num_bytes)).cast("q")
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(
        dir=spill_dir if os.path.isdir(spill_dir) else None
    ) as spill_file:
        spill_file.truncate(num_bytes)
        return memoryview(mmap.mmap(spill_file.fileno(), num_bytes)).cast("q")


def _double_capacity(array: memoryview) -> memoryview:
    resized = _allocate_zeros(2 * len(array))
    resized[: len(array)] = array
    return resized
