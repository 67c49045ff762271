"""Test that compaction rewrites files without changing rows, even when interrupted."""

import math

import pytest

from tests.builders import crash, get_parquet_mtimes, merchants, purchases
from tests.comparing import assert_same_rows, collect_rows
from tillhouse.jobs.compaction import compact_silver
from tillhouse.jobs.layers import read_silver, silver_table
from tillhouse.plans.cleaning import to_silver
from tillhouse.sources.ledger import Ledger


@pytest.fixture
def silver_path(spark, tmp_path):
    rows = [{"transaction_id": 1}] * 30 + [{"purchase_date": None}] * 12
    raw_df = (
        purchases(spark, *rows, {"purchase_date": "2023-06-01"})
        .coalesce(1)
        .repartition(6)
    )
    silver_table(spark, str(tmp_path)).overwrite(
        to_silver(raw_df, merchants(spark, ("M1", "Alpha")))
    )
    return str(tmp_path)


def test_rewrites_only_fragmented_partitions_and_is_idempotent(spark, silver_path):
    rows = collect_rows(read_silver(spark, silver_path))
    single_file_mtimes = get_parquet_mtimes(f"{silver_path}/year_month=2023-06")
    partition_stats = compact_silver(spark, silver_path, target_bytes=10_000).collect()
    assert {row.year_month: row.row_count for row in partition_stats} == {
        "2024-01": 30,
        None: 12,
        "2023-06": 1,
    }
    assert all(
        row.files_after <= math.ceil(row.bytes_before / 10_000) < 6
        for row in partition_stats
    )
    assert_same_rows(read_silver(spark, silver_path), rows)
    assert get_parquet_mtimes(f"{silver_path}/year_month=2023-06") == single_file_mtimes

    compacted_mtimes = get_parquet_mtimes(silver_path)
    compact_silver(spark, silver_path, target_bytes=10_000)
    assert get_parquet_mtimes(silver_path) == compacted_mtimes


@pytest.mark.parametrize("step", [1, 2])
def test_rerun_completes_interrupted_compaction(spark, silver_path, step):
    rows = collect_rows(read_silver(spark, silver_path))
    with crash(Ledger, "append", on_call=step):
        compact_silver(spark, silver_path)
    assert {
        row.files_after for row in compact_silver(spark, silver_path).collect()
    } == {1}
    assert_same_rows(read_silver(spark, silver_path), rows)
