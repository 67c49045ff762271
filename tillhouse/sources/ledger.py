"""An append-only log of job progress, used by later runs to resume."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources.files import Location

LedgerEntry = dict[str, Any]


class Ledger:
    """A directory of small, sequentially numbered JSON entries, each written once, atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def __len__(self) -> int:
        """Count entries by binary search, since streams write too many to list on every batch."""
        bound = 1
        while not self._lacks(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=self._lacks)

    def append(self, **entry: Any) -> None:
        """Append an entry to the ledger."""
        self._folder.add_text(_format_entry_file_name(len(self)), json.dumps(entry))

    def entries(self, skip: int = 0) -> list[LedgerEntry]:
        """Return the entries in order, starting at offset ``skip``."""
        return [self._read(index) for index in range(skip, len(self))]

    def last(self) -> LedgerEntry:
        """Return the latest entry, or an empty dict if the ledger is empty."""
        length = len(self)
        return self._read(length - 1) if length else {}

    def _lacks(self, index: int) -> bool:
        return not self._folder.holds(_format_entry_file_name(index))

    def _read(self, index: int) -> LedgerEntry:
        return json.loads((self._folder / _format_entry_file_name(index)).read_text())


def _format_entry_file_name(index: int) -> str:
    return f"{index:08d}.json"
