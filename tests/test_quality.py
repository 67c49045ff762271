"""Test data quality job outputs and reading files with different schema versions."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import feed_lines, micros, purchases
from tests.comparing import assert_same_rows
from tillhouse.quality import deliveries, layouts, profile, values
from tillhouse.quality.generations import read_versioned_purchases
from tillhouse.quality.quarantine import quarantine
from tillhouse.sources.tables import Tables


def test_quarantine_splits_rows_and_overwrites_both_outputs(spark, tmp_path):
    quarantine(feed_lines(spark, {}, {}, {"purchase_date": ""}), str(tmp_path))
    feed_df = feed_lines(
        spark, {"category": None}, {"purchase_amount": "12,50", "installments": "3x"}
    )
    quarantine(feed_df, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "rejected")
    )
    assert_same_rows(
        accepted_df.select("purchase_amount", "installments", "category"),
        [(10.0, 0, "Unknown category")],
    )
    assert_same_rows(
        rejected_df.select("purchase_amount", "reasons"),
        [("12,50", "bad_amount,bad_installments")],
    )


def test_quarantine_fails_before_writing_if_column_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="installments"):
        quarantine(feed_lines(spark, {}).drop("installments"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_files_with_blocking_findings_are_quarantined(spark, awkward_dir, tmp_path):
    files_df = Tables(spark, awkward_dir).feed_files
    findings = layouts.quarantine_invalid_files(files_df, str(tmp_path)).collect()
    blocked_ids = {(row.file_id,) for row in findings if row.finding != "extra"}
    assert 0 < len(blocked_ids) < len({row.file_id for row in findings})
    assert_same_rows(spark.read.parquet(f"{tmp_path}/held"), blocked_ids)


def test_schema_versions_and_alerts_are_written(spark, awkward_dir, tmp_path):
    schema_changes = layouts.track_schema_changes(
        Tables(spark, awkward_dir).feed_files, str(tmp_path)
    ).collect()
    later_versions = {(row.acquirer, row.version_no) for row in schema_changes}
    definitions_df = spark.read.parquet(f"{tmp_path}/definitions").filter(
        F.size("layout") > 0
    )
    assert_same_rows(
        definitions_df.select("acquirer", "version_no"),
        later_versions | {(acquirer, 1) for acquirer, _ in later_versions},
    )
    alerts = [
        row for row in schema_changes if row.change_kind in ("removed", "retyped")
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/alerts"), alerts)


def test_file_is_duplicate_only_if_all_lines_match(spark):
    def make_file(file_id, day, *amounts):
        common_fields = {
            "file_id": file_id,
            "received_at": f"2025-01-0{day}",
            "transaction_id": 1,
        }
        return [
            {**common_fields, "line_no": i, "purchase_amount": amount}
            for i, amount in enumerate(amounts)
        ]

    original = make_file(9, 1, "5", None)
    duplicate = make_file(2, 3, "5", None)
    near_duplicates = (
        make_file(3, 3, "5") + make_file(4, 3, None, "5") + make_file(5, 3, "5.0", None)
    )
    duplicates_df = deliveries.find_duplicate_files(
        feed_lines(spark, *original, *duplicate, duplicate[0], *near_duplicates)
    )
    assert_same_rows(duplicates_df.drop("arrived_at"), [(2, 2, 9)])


def test_category_variants_include_other_unicode_normalization_forms(spark):
    spellings = ["caf\u00e9", "caf\u00e9", " Cafe\u0301", "cafe"]
    variants_df = values.find_category_variants(
        purchases(spark, *({"category": s} for s in spellings))
    )
    assert_same_rows(variants_df, [(spellings[2], 1, 10.0, spellings[0])])


def test_profile_columns_handles_empty_table(spark):
    profile_df = profile.profile_columns(purchases(spark), ["category"])
    assert_same_rows(profile_df, [("category", "string", 0, 0, 0, 0, 0, 0)])


@pytest.fixture
def generations(spark):
    current_df = purchases(spark, {"installments": 3, "memo": "note"}).coalesce(1)
    string_columns = {
        "purchase_date": F.lit("2024-01-15 12:00:00"),
        "purchase_amount": F.lit("10.00"),
    }
    return [
        current_df.drop("installments", "memo").withColumns(string_columns),
        current_df.drop("memo").withColumnRenamed("category", "product_category"),
        current_df,
    ]


def test_reads_mixed_schema_versions_from_one_directory(spark, generations, tmp_path):
    for df in generations:
        df.write.mode("append").parquet(str(tmp_path / "all files"))
    columns = ("purchase_date", "purchase_amount", "category", "installments", "memo")
    common_values = (micros("2024-01-15T12:00"), 10.0, "food")
    assert_same_rows(
        read_versioned_purchases(spark, str(tmp_path)).select(
            *columns, "schema_version"
        ),
        [
            (*common_values, 0, None, 1),
            (*common_values, 3, None, 2),
            (*common_values, 3, "note", 3),
        ],
    )


def test_unsupported_column_type_is_reported(spark, generations, tmp_path):
    for df in (generations[2], generations[2].withColumn("city_id", F.lit("one"))):
        df.write.mode("append").parquet(str(tmp_path))
    with pytest.raises(ValueError, match="city_id is string instead of bigint$"):
        read_versioned_purchases(spark, str(tmp_path))


@pytest.mark.parametrize("stored_as", ["decimal(10,2)", "absent"])
def test_schema_mismatch_is_reported_even_if_schemas_merge(
    spark, generations, tmp_path, stored_as
):
    invalid_df = generations[2].drop("purchase_amount")
    if stored_as != "absent":
        invalid_df = invalid_df.withColumn("purchase_amount", F.lit(1).cast(stored_as))
    for df in (generations[2], invalid_df):
        df.write.mode("append").parquet(str(tmp_path))
    with pytest.raises(
        ValueError, match="purchase_amount is (absent|decimal.10,2.) instead"
    ):
        read_versioned_purchases(spark, str(tmp_path))


def test_job_count_is_independent_of_interleaved_file_count(
    spark, generations, tmp_path
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_counts = []
    arrow_tables = [df.toArrow() for df in generations[1:]]
    for num_files in (16, 64):
        (input_dir := tmp_path / str(num_files)).mkdir()
        for i in range(num_files):
            pq.write_table(arrow_tables[i % 2], input_dir / f"{i}.parquet")
        jobs_before = scheduler.numTotalJobs()
        df = read_versioned_purchases(spark, str(input_dir))
        job_counts.append(scheduler.numTotalJobs() - jobs_before)
        assert_same_rows(
            df.groupBy("schema_version").count(),
            [(2, num_files // 2), (3, num_files // 2)],
        )
    assert job_counts[0] == job_counts[1]
