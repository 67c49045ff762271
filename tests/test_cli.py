"""End-to-end tests for the command-line interface."""

import pytest

from tests.builders import (
    changes,
    feed_lines,
    merchant_changes,
    purchases,
    write_raw_inputs,
)
from tests.comparing import collect_rows
from tillhouse.cli import main
from tillhouse.merchants.directory import MerchantDirectory
from tillhouse.registry import discover_queries
from tillhouse.sources.tables import Tables, store


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_refresh_incremental_updates_and_sql_end_to_end(spark, run, tmp_path):
    raw = write_raw_inputs(purchases(spark, {}, {}), tmp_path / "raw")
    bronze, silver, gold = layers = [
        tmp_path / name for name in ("bronze", "silver", "gold")
    ]

    def query_total() -> float:
        sql = "SELECT sum(purchase_total) AS total FROM q1_top5_merchants"
        run("sql", silver, gold, sql, "--output", tmp_path / "answer")
        return spark.read.parquet(str(tmp_path / "answer")).first().total

    assert run("refresh", raw.transactions, raw.merchants, bronze, silver, gold) == 0
    assert run("restart", gold) == 0
    assert run("reconcile", raw.transactions, *layers) == 0

    row_at_cutoff = {"transaction_id": 9, "received_at": "2025-02-01"}
    feed_df = feed_lines(spark, {"transaction_id": 8}, row_at_cutoff)
    store(feed_df, str(tmp_path / "feed"))
    run(
        "merge-feed",
        tmp_path / "feed",
        raw.merchants,
        *layers,
        "--before",
        "2025-02-01"
    )
    assert query_total() == 30

    store(changes(spark, {"purchase_amount": "15"}), str(tmp_path / "changes"))
    run("correct", tmp_path / "changes", raw.merchants, silver)
    assert run("reconcile", raw.transactions, *layers) == 1
    run("update-gold", silver, gold)
    assert query_total() == 35


def test_builds_each_layer_separately(spark, run, tmp_path):
    raw = write_raw_inputs(purchases(spark, {"merchant_id": "M2"}), tmp_path / "raw")
    run(
        "ingest",
        raw.transactions,
        raw.merchants,
        tmp_path / "bronze",
        "--one-name-per-id",
    )
    run("transform", tmp_path / "bronze", tmp_path / "silver")
    run("publish", tmp_path / "silver", tmp_path / "gold")
    assert collect_rows(spark.read.parquet(str(tmp_path / "gold" / "q2"))) == [
        ("Beta", 7, 10.0)
    ]


@pytest.mark.parametrize(
    "command, inputs, stored",
    [
        ("quarantine", ["transaction_feed"], "rejected"),
        ("check-layouts", ["feed_files"], "alerts"),
        ("detect-changes", ["transaction_feed", "card_transactions"], ""),
        ("unify", ["card_transactions"], ""),
    ],
)
def test_check_commands_write_results(
    spark, run, awkward_dir, tmp_path, command, inputs, stored
):
    assert run(command, *map(Tables(spark, awkward_dir).path, inputs), tmp_path) == 0
    assert not spark.read.parquet(str(tmp_path / stored)).isEmpty()


def test_merge_merchants_applies_change_log(spark, run, tmp_path):
    raw = write_raw_inputs(purchases(spark), tmp_path / "raw")
    store(merchant_changes(spark, {"op": "delete"}), str(tmp_path / "log"))
    run(
        "merge-merchants",
        tmp_path / "log",
        tmp_path / "list",
        "--merchants",
        raw.merchants,
    )
    remaining_df = MerchantDirectory(spark, str(tmp_path / "list")).read()
    assert collect_rows(remaining_df) == [("M2", "Beta", "kept", None)]


def test_runs_stream_by_name(spark, run, tmp_path):
    raw = write_raw_inputs(purchases(spark, {}), tmp_path / "raw")
    with pytest.raises(ValueError, match="merchants"):
        run("stream", "top-merchants", raw.transactions, tmp_path / "live")
    merchant_args = ("--merchants", raw.merchants)
    run("stream", "top-merchants", raw.transactions, tmp_path / "live", *merchant_args)
    assert (
        spark.read.parquet(str(tmp_path / "live" / "q1")).first().merchant_name
        == "Alpha"
    )


def test_lists_and_runs_queries_by_name(run, awkward_dir, capsys):
    run("queries")
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(discover_queries())
    run("query", "top_cities", awkward_dir)
    assert "total_sales" in capsys.readouterr().out
    with pytest.raises(ValueError, match="overlaps"):
        run("query", "top_cities", awkward_dir, "--output", awkward_dir)
