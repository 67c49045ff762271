"""Test cleaning and the five gold queries against hand-computed results, and check query plans."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import merchants, micros, purchases, write_raw_inputs, table
from tests.comparing import assert_same_rows, collect_rows
from tillhouse.jobs.report import read_section, write_report
from tillhouse.operators.joins import bloom_might_contain
from tillhouse.plans import cleaning, gold, queries, report
from tillhouse.plans.sales import RawSales, SilverSales, AggregatedSales
from tillhouse.sources.tables import Tables

MERCHANT_ROWS = [
    ("M1", "Alpha"),
    ("M2", None),
    ("M3", "Alpha"),
    ("M4", "Delta"),
    ("M4", "Delta Two"),
]
RAW_SCHEMA = """
    merchant_id string, purchase_date string, purchase_amount string, installments string,
    category string, city_id int, state_id int
"""
RAW_ROWS = [
    ("M1", "2017-01-05 12:10:00", "10.00", "1", "A", 1, 7),
    ("M3", "2017-01-06 12:50:00", "20.00", "3", "A", 1, 7),
    ("M2", "2017-01-31 23:59:59", "30.00", None, None, 1, 7),
    ("M9", "2017-02-01 00:00:00", "5.00", "2", "B", 2, 8),
    (None, "2017-02-02 09:00:00", "7.00", "-1", "B", 2, 8),
    ("M4", "2017-02-03 10:00:00", "4.00", "0", "B", None, 8),
    ("M1", "bad", "x", "2.7", "A", 1, 7),
]
EXPECTED_RESULTS = {
    gold.top_merchants: [
        ("2017-01", 1, "Alpha", 30.0, 2, 1),
        ("2017-01", 1, "M2", 30.0, 1, 2),
        ("2017-02", 2, None, 7.0, 1, 1),
        ("2017-02", 2, "M9", 5.0, 1, 2),
        ("2017-02", None, "Delta", 4.0, 1, 1),
        ("2017-02", None, "Delta Two", 4.0, 1, 2),
        (None, 1, "Alpha", None, 1, 1),
    ],
    gold.average_sale: [
        ("M2", 7, 30.0),
        ("Alpha", 7, 15.0),
        (None, 8, 7.0),
        ("M9", 8, 5.0),
        ("Delta", 8, 4.0),
        ("Delta Two", 8, 4.0),
    ],
    gold.peak_hours: [
        ("A", "1200", 30.0, 1),
        ("A", None, None, 2),
        ("B", "1000", 8.0, 1),
        ("B", "0900", 7.0, 2),
        ("B", "0000", 5.0, 3),
        ("Unknown category", "2300", 30.0, 1),
    ],
    gold.merchant_popularity: [
        (1, "A", "Alpha", 3, 3, 4, 0.75),
        (1, "Unknown category", "M2", 1, 1, 4, 0.25),
        (2, "B", "M9", 1, 2, 2, 1.0),
        (2, "B", None, 1, 2, 2, 1.0),
        (None, "B", "Delta", 1, None, None, None),
        (None, "B", "Delta Two", 1, None, None, None),
    ],
    gold.sales_cells: [
        (1, "A", "2017-01", "1200", 30.0, 2, 2.0),
        (1, "Unknown category", "2017-01", "2300", 30.0, 1, 0.0),
        (2, "B", "2017-02", "0000", 5.0, 1, 2.0),
        (2, "B", "2017-02", "0900", 7.0, 1, -1.0),
        (None, "B", "2017-02", "1000", 8.0, 2, 0.0),
        (1, "A", None, None, None, 1, 2.0),
    ],
}


@pytest.mark.parametrize("question", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_gold_queries_match_expected_results(spark, question):
    sales = RawSales(
        table(spark, RAW_SCHEMA, RAW_ROWS), merchants(spark, *MERCHANT_ROWS)
    )
    assert_same_rows(question(sales), EXPECTED_RESULTS[question])


@pytest.mark.parametrize(
    "keys", [("is_installment", "merchant_name"), ("year_month", "hour")]
)
def test_sales_sources_produce_same_totals(spark, awkward_dir, any_size, keys):
    tables = Tables(spark, awkward_dir)
    raw_sales = RawSales(tables.transactions, tables.merchants)
    expected = collect_rows(
        SilverSales(cleaning.to_silver(raw_sales.transactions, raw_sales.merchants)).by(
            *keys
        )
    )
    assert_same_rows(raw_sales.by(*keys), expected)
    assert_same_rows(
        AggregatedSales(raw_sales.by("category", *keys)).by(*keys), expected
    )


def test_unknown_columns_pass_through(spark, any_size):
    extra_columns = {"a.b c": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit("v"))}
    raw_df = purchases(spark, {}).withColumns(extra_columns)
    silver_df = cleaning.to_silver(
        raw_df, merchants(spark, *MERCHANT_ROWS).withColumn("about", F.lit("x"))
    )
    assert silver_df.columns[-6:] == [
        *extra_columns,
        "merchant_name",
        "year_month",
        "hour",
        "is_installment",
    ]
    assert silver_df.first()["tags"] == {"k": "v"}


@pytest.mark.parametrize(
    "data_type, value, instant",
    [
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30), "2024-03-10T02:30"),
        ("date", date(2024, 3, 1), "2024-03-01"),
    ],
)
def test_timezone_naive_dates_are_treated_as_utc(spark, data_type, value, instant):
    other_fields = "purchase_amount float, installments double, category string"
    schema = f"purchase_date {data_type}, {other_fields}"
    normalized_df = cleaning.normalize(table(spark, schema, [(value, 2.5, -1.7, "")]))
    assert collect_rows(normalized_df) == [(micros(instant), 2.5, -1, "")]


def test_numeric_merchant_ids_join_to_string_ids(spark, any_size):
    raw_df = purchases(spark, {}, {}).withColumn("merchant_id", F.col("transaction_id"))
    enriched_df = cleaning.attach_names(
        raw_df, merchants(spark, ("001", "One"), ("n/a", "None"))
    )
    assert_same_rows(
        enriched_df.select("merchant_id", "merchant_name"), [(1, "One"), (2, "2")]
    )


def desc_nulls_last_key(value):
    return (value is None, -(value or 0))


def asc_nulls_first_key(value):
    return (value is not None, value)


SORT_KEYS = {
    queries.average_sale: lambda row: desc_nulls_last_key(row.avg_amount),
    queries.report_average_sale: lambda row: desc_nulls_last_key(
        row.avg_purchase_amount
    ),
    queries.report_merchant_popularity: lambda row: (
        desc_nulls_last_key(row.tx_count),
        asc_nulls_first_key(row.city_id),
        desc_nulls_last_key(row.category_share),
    ),
    queries.top_cities: lambda row: desc_nulls_last_key(row.total_sales),
    queries.monthly_trend: lambda row: asc_nulls_first_key(row.year_month),
    queries.hourly_activity: lambda row: asc_nulls_first_key(row.hour_int),
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_query_results_are_sorted(spark, awkward_dir, query):
    keys = [SORT_KEYS[query](row) for row in query(spark, awkward_dir).collect()]
    assert keys == sorted(keys)


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir, capsys):
    plan = get_executed_plan(queries.top_merchants(spark, awkward_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_popularity_prunes_purchase_scan_to_three_columns(
    spark, awkward_dir, any_size, capsys
):
    plan = get_executed_plan(queries.merchant_popularity(spark, awkward_dir), capsys)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))
    share_columns = "city_id,category,category_tx_count,city_tx_total,category_share"
    assert sorted(scans) == [
        share_columns,
        "merchant_id,category,city_id",
        "merchant_id,merchant_name",
    ]


def test_popularity_shuffles_once_when_shares_are_broadcast(spark, awkward_dir, capsys):
    plan = get_executed_plan(queries.merchant_popularity(spark, awkward_dir), capsys)
    assert plan.count("Exchange hashpartitioning(city_id") == 1


def test_merchant_enrichment_allows_predicate_pushdown(
    spark, awkward_dir, as_if_large, capsys
):
    names_df = (
        queries.enrich_merchants(spark, awkward_dir)
        .filter("city_id = 7")
        .select("merchant_name")
    )
    plan = get_executed_plan(names_df, capsys)
    assert "EqualTo(city_id,7)" in plan and "transaction_id" not in plan


def test_only_candidate_duplicate_ids_are_shuffled_by_merchant(
    spark, awkward_dir, as_if_large, capsys
):
    plan = get_executed_plan(queries.sales_cells(spark, awkward_dir), capsys)
    assert re.search(
        r"CASE WHEN .*[Ss]ubquery.* THEN merchant_id#\d+ END AS merchant_id", plan
    )
    ids_df = spark.range(20_000)
    candidates_df = ids_df.filter(
        bloom_might_contain(ids_df.filter("id % 40 = 0"), "id")
    )
    assert (
        candidates_df.filter("id % 40 = 0").count() == 500
        and candidates_df.count() < 600
    )


def test_large_totals_keep_precision_under_every_plan(spark, any_size, tmp_path):
    purchase_df = purchases(spark, {"purchase_amount": "9999999999.99"})
    raw_inputs = write_raw_inputs(
        purchase_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20_001)))),
        tmp_path,
    )
    sales = RawSales(*raw_inputs.read(spark))
    total = Decimal("200009999999799.99")
    assert gold.top_merchants(sales).first().purchase_total == float(total)
    assert report.peak_hours(sales).first().total_sales == total
    assert report.sales_cells(sales).first().sales_amount == total
    write_report(spark, raw_inputs, str(tmp_path / "report"))
    monetary_sections = (
        "report_peak_hours",
        "report_sales_cells",
        "top_cities",
        "monthly_trend",
    )
    for section in (*monetary_sections, "hourly_activity"):
        assert total in tuple(
            read_section(spark, str(tmp_path / "report"), section).first()
        )


def test_large_merchant_table_is_not_broadcast(spark, awkward_dir, as_if_large, capsys):
    for query in (queries.top_merchants, queries.sales_cells, queries.derive_features):
        assert "Broadcast" not in get_executed_plan(query(spark, awkward_dir), capsys)


def test_small_merchant_table_avoids_shuffling_purchases(spark, awkward_dir, capsys):
    assert "Exchange hash" not in get_executed_plan(
        queries.derive_features(spark, awkward_dir), capsys
    )
