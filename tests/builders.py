"""Helpers for building small test inputs with default values and inspecting job output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampType

from tillhouse.jobs.layers import RawInputs
from tillhouse.streaming.base import CHANGE_SCHEMA, FEED_SCHEMA, PURCHASE_SCHEMA

_DEFAULTS = {
    "merchant_id": "M1",
    "purchase_date": "2024-01-15 12:00:00",
    "purchase_amount": "10.00",
    "category": "food",
    "city_id": 1,
    "state_id": 7,
    "received_at": "2025-01-01",
    "changed_at": "2025-01-01",
    "op": "upsert",
    "file_id": 1,
}
_AUTO_INCREMENT_COLUMNS = ("transaction_id", "change_id", "line_no")
_MERCHANT_CHANGE_SCHEMA = """
    change_id bigint, merchant_id string, op string, changed_at timestamp, merchant_name string,
    successor_id string
"""


def utc(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def micros(iso_string: str) -> int:
    """Convert a UTC ISO string to epoch microseconds, like :func:`tests.comparing.collect_rows`."""
    return round(utc(iso_string).timestamp() * 1_000_000)


def _make_df_builder(ddl: str) -> Callable[..., DataFrame]:
    def build_df(spark: SparkSession, *rows: dict) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [
            {**_DEFAULTS, **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number), **row}
            for row_number, row in enumerate(rows, start=1)
        ]
        values = [
            [_coerce_value(row.get(f.name), f.dataType) for f in schema]
            for row in records
        ]
        return table(spark, ddl, values)

    return build_df


def _coerce_value(value: object, data_type: object) -> object:
    if value is not None and isinstance(data_type, TimestampType):
        return utc(value)
    return (
        Decimal(value)
        if value is not None and isinstance(data_type, DecimalType)
        else value
    )


def table(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


purchases = _make_df_builder(PURCHASE_SCHEMA)
feed_lines = _make_df_builder(FEED_SCHEMA)
changes = _make_df_builder(CHANGE_SCHEMA)
merchant_changes = _make_df_builder(_MERCHANT_CHANGE_SCHEMA)


def merchants(spark: SparkSession, *rows: tuple[str | None, str | None]) -> DataFrame:
    """Create a merchant export DataFrame from ``(merchant_id, merchant_name)`` tuples."""
    return table(spark, "merchant_id string, merchant_name string", list(rows))


def write_raw_inputs(transactions_df: DataFrame, output_dir: Path) -> RawInputs:
    """Write the transactions as Parquet, plus a merchant CSV that lists M1 once and M2 twice."""
    transactions_df.write.parquet(str(output_dir / "purchases"))
    merchants_path = output_dir / "merchants.csv"
    merchants_path.write_text(
        "merchant_id,merchant_name\nM1,Alpha\nM2,Beta\nM2,Beta Two\n"
    )
    return RawInputs(str(output_dir / "purchases"), str(merchants_path))


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its mtime, to detect files a job modified."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
    assert mtimes, f"{directory} holds no data"
    return mtimes


@contextmanager
def crash(owner: type, method: str, on_call: int = 1) -> Iterator[None]:
    """Inject a failure into the nth call of a method and assert the ``with`` block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise OSError("made-up crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="made-up crash"):
            yield
