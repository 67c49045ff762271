"""End-to-end tests for the layer jobs, restartable refresh, report and catalog."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    crash,
    get_parquet_mtimes,
    feed_lines,
    merchants,
    purchases,
    write_raw_inputs,
)
from tests.comparing import assert_same_rows, collect_rows
from tillhouse.incremental.files import IncrementalFileLoader
from tillhouse.jobs import catalog, layers, refresh, report, summaries
from tillhouse.jobs.layers import GOLD_TABLES, SALES_CELLS, GoldTable, Layers
from tillhouse.plans import report as sections
from tillhouse.plans.sales import RawSales
from tillhouse.sources.partitioned import PartitionedTable

ROWS = [
    {},
    {"merchant_id": "M2", "purchase_date": "2024-02-01", "purchase_amount": "0.10"},
    {
        "merchant_id": None,
        "purchase_date": None,
        "purchase_amount": None,
        "city_id": None,
    },
]


@pytest.fixture
def inputs(spark, tmp_path):
    return write_raw_inputs(purchases(spark, *ROWS), tmp_path / "raw")


@pytest.fixture
def paths(tmp_path):
    return Layers.under(str(tmp_path / "layers"))


def assert_gold_matches_inputs(spark, inputs, gold_path):
    sales = RawSales(*inputs.read(spark))
    for table in GOLD_TABLES:
        actual = table.read(spark, gold_path)
        expected = table.question(sales)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


def test_refresh_overwrites_previous_runs(spark, inputs, paths, tmp_path):
    old_inputs = write_raw_inputs(
        purchases(spark, {"purchase_date": "2020-05-05"}), tmp_path / "older"
    )
    refresh.refresh(spark, old_inputs, paths)
    run = refresh.refresh(spark, inputs, paths)
    assert (run.number, run.is_complete) == (2, True)
    assert_gold_matches_inputs(spark, inputs, paths.gold)
    totals = collect_rows(summaries.summarize_layers(spark, paths))
    assert {
        ("bronze", 4, 10.2),
        ("silver", 4, 10.2),
        ("q4", 4, 4.0),
        ("q5", 3, 10.2),
    } < set(totals)


def test_one_name_per_id_preserves_row_count(spark, inputs, paths):
    layers.ingest(spark, replace(inputs, one_name_per_id=True), paths.bronze)
    names_df = layers.read_bronze(spark, paths.bronze).select("merchant_name")
    assert_same_rows(names_df, [("Alpha",), ("Beta",), (None,)])


def test_invalid_config_fails_before_any_write(spark, inputs, paths, tmp_path):
    with pytest.raises(FileNotFoundError, match="merchants"):
        refresh.refresh(
            spark, replace(inputs, merchants=str(tmp_path / "absent")), paths
        )
    with pytest.raises(ValueError, match="silver path is blank"):
        refresh.refresh(spark, inputs, replace(paths, silver=""))
    with pytest.raises(ValueError, match="overlaps"):
        refresh.refresh(spark, inputs, replace(paths, bronze=str(tmp_path / "raw")))
    invalid_inputs = write_raw_inputs(
        purchases(spark, {}).drop("category"), tmp_path / "incomplete"
    )
    with pytest.raises(ValueError, match="category"):
        layers.ingest(spark, invalid_inputs, paths.bronze)
    assert not Path(paths.bronze).parent.exists()


def test_layer_failure_skips_downstream_layers(spark, inputs, paths):
    with crash(PartitionedTable, "overwrite", on_call=2):
        refresh.refresh(spark, inputs, paths)
    assert refresh.load_last_run(spark, paths.gold).finished == {"bronze": 1}
    assert not list(Path(paths.gold).glob("q*"))


def test_restart_reruns_only_incomplete_layer(spark, inputs, paths):
    with crash(GoldTable, "overwrite", on_call=3):
        refresh.refresh(spark, inputs, paths, one_by_one=True)
    assert not refresh.load_last_run(spark, paths.gold).is_complete
    upstream_mtimes = get_parquet_mtimes(paths.bronze) | get_parquet_mtimes(
        paths.silver
    )

    run = refresh.restart(spark, paths.gold)
    assert run.finished == {"bronze": 1, "silver": 1, "gold": 2}
    assert (
        get_parquet_mtimes(paths.bronze) | get_parquet_mtimes(paths.silver)
        == upstream_mtimes
    )
    assert_gold_matches_inputs(spark, inputs, paths.gold)

    gold_mtimes = get_parquet_mtimes(paths.gold)
    assert refresh.restart(spark, paths.gold) == run
    assert get_parquet_mtimes(paths.gold) == gold_mtimes


def test_reconciliation_detects_one_cent_mismatch(spark, inputs, paths):
    refresh.refresh(spark, inputs, paths)
    cells_table = SALES_CELLS.by_month(spark, paths.gold)
    cells_table.rewrite(
        ["2024-01"], cells_table.read().withColumn("sales_amount", F.lit(9.99))
    )
    reconciliation_df = summaries.reconcile_layers(
        spark.read.parquet(inputs.transactions), paths
    )
    assert_same_rows(
        reconciliation_df.select("year_month", "status"),
        [("2024-01", "broken"), ("2024-02", "inflated"), (None, "ok")],
    )


def test_report_writes_all_sections_in_full(spark, inputs, tmp_path):
    report_dir = str(tmp_path / "report")
    report.write_report(spark, inputs, report_dir)
    sales = RawSales(*inputs.read(spark))
    cells_df = sections.sales_cells(sales)
    expected = {
        "report_top_merchants": sections.top_merchants(sales),
        "report_average_sale": sections.average_sale(sales),
        "report_peak_hours": sections.peak_hours(sales),
        "report_merchant_popularity": sections.merchant_popularity(sales),
        "report_sales_cells": cells_df,
        "top_cities": sections.top_cities(cells_df),
        "monthly_trend": sections.monthly_trend(cells_df),
        "hourly_activity": sections.hourly_activity(cells_df),
    }
    assert set(expected) == set(report.SECTIONS)
    for name, section_df in expected.items():
        assert_same_rows(report.read_section(spark, report_dir, name), section_df)
    months = report.read_section(spark, report_dir, "monthly_trend").collect()
    assert [row.year_month for row in months] == [None, "2024-01", "2024-02"]


@pytest.fixture
def database(spark, paths):
    layers.write_silver(purchases(spark, *ROWS), merchants(spark), paths.silver)
    name = f"test_{uuid4().hex}"
    catalog.register_tables(spark, name, {catalog.SILVER_TABLE: paths.silver})
    return name


MONTHS_SQL = (
    "WITH s AS (FROM silver_transactions) SELECT year_month FROM s ORDER BY 1; "
)


def test_reregistering_table_exposes_refreshed_data(spark, paths, database):
    months = collect_rows(catalog.query(spark, database, MONTHS_SQL))
    assert months == [(None,), ("2024-01",), ("2024-02",)]
    new_purchases_df = purchases(spark, {"purchase_date": "2025-06-01"})
    layers.write_silver(new_purchases_df, merchants(spark), paths.silver)
    catalog.register_tables(spark, database, {catalog.SILVER_TABLE: paths.silver})
    assert collect_rows(catalog.query(spark, database, MONTHS_SQL)) == [("2025-06",)]
    assert spark.catalog.currentDatabase() == "default"


def test_registers_tables_with_any_partition_layout(spark, database, tmp_path):
    locations = {name: str(tmp_path / name) for name in ("by_load", "undated")}
    IncrementalFileLoader(spark, locations["by_load"]).load(
        feed_lines(spark, {}), merchants(spark)
    )
    layers.write_silver(
        purchases(spark, ROWS[2]), merchants(spark), locations["undated"]
    )
    catalog.register_tables(spark, database, locations)
    sql = "SELECT year_month FROM by_load UNION ALL SELECT year_month FROM undated"
    assert_same_rows(catalog.query(spark, database, sql), [("2024-01",), (None,)])


def test_dropping_registered_table_preserves_data_files(spark, paths, database):
    mtimes_before = get_parquet_mtimes(paths.silver)
    spark.sql(f"DROP TABLE {database}.{catalog.SILVER_TABLE}")
    assert get_parquet_mtimes(paths.silver) == mtimes_before


def test_managed_table_is_never_replaced(spark, paths, database):
    spark.range(1).write.saveAsTable(f"{database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_tables(spark, database, {"precious": paths.silver})
    assert spark.table(f"{database}.precious").count() == 1


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE silver_transactions",
        "WITH s AS (FROM silver_transactions) INSERT INTO silver_transactions SELECT * FROM s",
    ],
)
def test_catalog_query_rejects_write_statements(spark, database, statement):
    with pytest.raises(ValueError, match="read-only"):
        catalog.query(spark, database, statement)
    assert spark.table(f"{database}.{catalog.SILVER_TABLE}").count() == len(ROWS)
