"""Check that incremental jobs match a full refresh regardless of batching or interruptions."""

import pytest

from tests.builders import (
    crash,
    get_parquet_mtimes,
    feed_lines,
    merchant_changes,
    merchants,
    purchases,
    utc,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tillhouse.definitions import load_sql_definition
from tillhouse.incremental import detection
from tillhouse.incremental.feed import merge_feed
from tillhouse.incremental.files import IncrementalFileLoader
from tillhouse.incremental.gate import ValidatedIngest
from tillhouse.incremental.gold import update_gold
from tillhouse.incremental.renames import MerchantRenames
from tillhouse.jobs import layers
from tillhouse.jobs.layers import GOLD_TABLES, Layers
from tillhouse.plans.cleaning import to_bronze, to_silver
from tillhouse.plans.sales import RawSales
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.tables import Tables

UNCHANGED_ROW = {"transaction_id": 1, "purchase_date": "2023-06-01"}
HISTORY = [
    UNCHANGED_ROW,
    {"transaction_id": 2, "purchase_date": "2024-01-10"},
    {"transaction_id": 2, "purchase_date": "2024-01-11"},
    {"transaction_id": 3, "purchase_date": None, "merchant_id": "M2"},
]
MOVED_ROW = {"transaction_id": 2, "purchase_date": "2024-02-20", "merchant_id": "M2"}


@pytest.fixture
def listed(spark):
    return merchants(spark, ("M1", "Alpha"), ("M2", "Beta"), ("M2", "Beta Two"))


@pytest.fixture
def paths(tmp_path):
    return Layers.under(str(tmp_path))


@pytest.fixture
def silver_path(spark, listed, paths):
    layers.write_silver(purchases(spark, *HISTORY), listed, paths.silver)
    return paths.silver


def assert_silver_matches(spark, silver_path, listed, *rows):
    expected = to_silver(purchases(spark, *rows), listed)
    actual = layers.read_silver(spark, silver_path)
    assert_same_rows(actual.drop("received_at"), expected.drop("received_at"))


def assert_gold_matches(spark, gold_path, listed, *rows):
    sales = RawSales(purchases(spark, *rows), listed)
    for table in GOLD_TABLES:
        assert_same_rows(table.read(spark, gold_path), table.question(sales))


def get_unchanged_month_mtimes(root_dir):
    mtimes = get_parquet_mtimes(root_dir).items()
    month_mtimes = {path: mtime for path, mtime in mtimes if path.match("*=2023-06/*")}
    return {
        path: mtime
        for path, mtime in month_mtimes.items()
        if "_records" not in path.parts
    }


@pytest.mark.parametrize("step", [1, 3, 5, 8])
def test_failed_feed_merge_completes_on_retry(spark, listed, paths, tmp_path, step):
    layers.build_layers(purchases(spark, *HISTORY), listed, paths)
    mtimes_before = get_unchanged_month_mtimes(tmp_path)
    feed_df = feed_lines(
        spark, {**MOVED_ROW, "purchase_amount": "1"}, MOVED_ROW, {"transaction_id": 9}
    )
    with crash(Ledger, "append", on_call=step):
        merge_feed(feed_df, listed, paths)
    merge_feed(feed_df, listed, paths)

    expected_rows = [UNCHANGED_ROW, HISTORY[3], MOVED_ROW, {"transaction_id": 9}]
    assert_silver_matches(spark, paths.silver, listed, *expected_rows)
    assert_gold_matches(spark, paths.gold, listed, *expected_rows)
    assert (
        len(mtimes_before) >= 4
        and get_unchanged_month_mtimes(tmp_path) == mtimes_before
    )

    all_mtimes = get_parquet_mtimes(tmp_path)
    merge_feed(feed_df, listed, paths)
    assert get_parquet_mtimes(tmp_path) == all_mtimes


@pytest.mark.parametrize("step", [1, 2, 3])
def test_each_file_is_loaded_once(spark, listed, tmp_path, step):
    feed_df = feed_lines(
        spark,
        {"file_id": 5},
        {"file_id": 2},
        {"file_id": 2, "received_at": "2025-01-20", "purchase_date": "2020-01-01"},
    )
    loader = IncrementalFileLoader(spark, str(tmp_path))
    assert loader.load(feed_df, listed, before=utc("2025-01-15")) == 1
    first_load_mtimes = get_parquet_mtimes(tmp_path / "load_run=1")
    with crash(Ledger, "append", on_call=step):
        loader.load(feed_df, listed)
    assert loader.read().count() == 1

    assert [loader.load(feed_df, listed) for _ in range(2)] == [1, 0]
    assert_same_rows(
        loader.read().select("file_id", "load_run"), [(5, 1), (2, 2), (2, 2)]
    )
    assert get_parquet_mtimes(tmp_path / "load_run=1") == first_load_mtimes


def test_late_arriving_records_are_merged(spark, listed, paths):
    layers.build_layers(purchases(spark, *HISTORY), listed, paths)
    first_row = {**MOVED_ROW, "received_at": "2025-01-05"}
    merge_feed(feed_lines(spark, first_row), listed, paths)
    same_time_row = {"transaction_id": 7, "received_at": "2025-01-05", "file_id": 2}
    same_file_row = {"transaction_id": 8, "received_at": "2025-01-02"}
    stale_row = {"transaction_id": 2, "received_at": "2025-01-04", "file_id": 3}
    merge_feed(
        feed_lines(spark, first_row, same_time_row, same_file_row, stale_row),
        listed,
        paths,
    )

    expected_rows = [UNCHANGED_ROW, HISTORY[3], first_row, same_time_row, same_file_row]
    bronze_df = layers.read_bronze(spark, paths.bronze)
    assert_same_rows(bronze_df, to_bronze(purchases(spark, *expected_rows), listed))
    assert_silver_matches(spark, paths.silver, listed, *expected_rows)
    assert_gold_matches(spark, paths.gold, listed, *expected_rows)


@pytest.mark.parametrize("step", [3, 6])
def test_interrupted_rename_removes_join_duplicates_exactly_once(
    spark, listed, paths, tmp_path, step
):
    history = [*HISTORY, HISTORY[3], {"transaction_id": 4, "merchant_id": "M3"}]
    layers.build_layers(purchases(spark, *history), listed, paths)
    mtimes_before = get_unchanged_month_mtimes(tmp_path)
    renames = MerchantRenames(spark, listed, paths)
    name_change = {
        "merchant_id": "M2",
        "merchant_name": "Bravo",
        "changed_at": "2025-01-02",
    }
    with crash(Ledger, "append", on_call=step):
        renames.apply(merchant_changes(spark, name_change))
    stale_delete = {"merchant_id": "M2", "op": "delete"}
    renames.apply(
        merchant_changes(
            spark, stale_delete, {"merchant_id": "M3", "merchant_name": "New"}
        )
    )

    updated_merchants_df = merchants(
        spark, ("M1", "Alpha"), ("M2", "Bravo"), ("M3", "New")
    )
    assert_same_rows(renames.merchants(), updated_merchants_df)
    bronze_df = layers.read_bronze(spark, paths.bronze)
    assert_same_rows(
        bronze_df, to_bronze(purchases(spark, *history), updated_merchants_df)
    )
    assert_silver_matches(spark, paths.silver, updated_merchants_df, *history)
    assert_gold_matches(spark, paths.gold, updated_merchants_df, *history)
    assert get_unchanged_month_mtimes(tmp_path) == mtimes_before


def test_ingest_revalidates_held_files_and_retries_failed_run(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    ingest = ValidatedIngest(spark, str(tmp_path))
    inputs = tables.feed_files, tables.merchants
    ingest.run(tables.feed, tables.feed_files.filter("file_id > 20"), tables.merchants)
    with crash(Ledger, "append", on_call=4):
        ingest.run(tables.feed, *inputs)
    ingest.run(tables.feed, *inputs)
    assert_matches_sql(
        ingest.account(), load_sql_definition("gated_feed_ingest"), awkward_dir
    )
    rejected_df = ingest.kept_out()
    assert rejected_df.filter("reasons IS NULL").isEmpty()
    assert rejected_df.select(tables.feed.columns).subtract(tables.feed).isEmpty()


def test_only_new_and_changed_rows_are_staged_for_merge(spark, tmp_path):
    reformatted_row = {
        "purchase_date": "2024-01-15T09:00:00-03:00",
        "purchase_amount": "1E1",
    }
    changed_row = {"city_id": None, "category": ""}
    feed_df = feed_lines(
        spark, {**reformatted_row, "installments": "0"}, changed_row, {}
    )
    status_df = detection.detect_changes(
        feed_df, purchases(spark, {}, {}), str(tmp_path)
    )
    assert_same_rows(
        status_df.select("transaction_id", "status", "changed_columns"),
        [(1, "unchanged", None), (2, "changed", "category,city_id"), (3, "new", None)],
    )
    pending_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        pending_df.select("transaction_id", "purchase_amount"), [(2, 10.0), (3, 10.0)]
    )
