"""Test partitioned tables, ledgers, the checkpoint directory and the merchant CSV reader."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import crash, get_parquet_mtimes, table
from tests.comparing import assert_same_rows
from tillhouse.sources.files import validate_paths
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.merchant_csv import infer_types, read_merchant_csv
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import get_checkpoint_dir

INITIAL_ROWS = [(1, "2024-01"), (2, "2024-02"), (3, None)]


def make_monthly_df(spark, *rows):
    return table(spark, "n bigint, year_month string", list(rows))


def added_up(rows):
    return rows.groupBy("year_month").agg(F.sum("n").alias("n"))


@pytest.fixture
def stored(spark, tmp_path):
    monthly_table = PartitionedTable(spark, str(tmp_path / "table"))
    monthly_table.overwrite(make_monthly_df(spark, *INITIAL_ROWS))
    return monthly_table


def test_replace_overwrites_or_clears_only_listed_partitions(spark, stored):
    january_mtimes = get_parquet_mtimes(f"{stored.path}/year_month=2024-01")
    stored.replace(
        ["2024-02", None, "2024-03"],
        make_monthly_df(spark, (9, "2024-03"), (9, "2024-01")),
    )
    assert_same_rows(stored.read(), [(1, "2024-01"), (9, "2024-03")])
    assert get_parquet_mtimes(f"{stored.path}/year_month=2024-01") == january_mtimes


def test_empty_table_preserves_schema(spark, stored):
    stored.overwrite(make_monthly_df(spark))
    assert stored.read().dtypes == [("n", "bigint"), ("year_month", "string")]
    assert stored.read().isEmpty()


@pytest.mark.parametrize("step", [1, 2])
def test_interrupted_merge_is_applied_exactly_once_on_retry(spark, stored, step):
    updates_df = make_monthly_df(spark, (10, "2024-02"), (10, None))
    with crash(Ledger, "append", on_call=step):
        stored.merge(updates_df, added_up, label="batch")
    for _ in range(2):
        stored.merge(updates_df, added_up, label="batch")
    assert_same_rows(stored.read(), [(1, "2024-01"), (12, "2024-02"), (13, None)])


def test_recovery_restores_partition_deleted_by_interrupted_rewrite(spark, stored):
    with crash(PartitionedTable, "_publish"):
        stored.merge(make_monthly_df(spark, (10, "2024-02")), added_up)
    for path in get_parquet_mtimes(f"{stored.path}/year_month=2024-02"):
        path.unlink()
    with pytest.raises(RuntimeError, match="unfinished rewrite"):
        stored.rewrite(["2024-02"], stored.read())
    stored.recover()
    assert_same_rows(stored.read(), [(1, "2024-01"), (12, "2024-02"), (3, None)])


@pytest.mark.parametrize("layout", [[], ["n"]])
def test_replace_rejects_table_with_different_partitioning(spark, tmp_path, layout):
    df = make_monthly_df(spark, *INITIAL_ROWS)
    path = str(tmp_path / "foreign")
    df.write.parquet(path, partitionBy=layout or None)
    with pytest.raises(ValueError, match="not partitioned by year_month"):
        PartitionedTable(spark, path).replace(["2024-01"], df)
    assert spark.read.parquet(path).count() == len(INITIAL_ROWS)


def test_changes_remain_pending_until_consumer_processes_them(spark, stored):
    stored.replace(["2024-02"], make_monthly_df(spark))
    with pytest.raises(ZeroDivisionError), stored.changes_unseen_by("/one"):
        raise ZeroDivisionError
    stored.replace([None], make_monthly_df(spark))
    observed_changes = []
    for consumer in ("/one", "/one", "/two"):
        with stored.changes_unseen_by(consumer) as months:
            observed_changes.append(months)
    assert observed_changes == [["2024-02", None], [], ["2024-02", None]]


def test_ledger_preserves_entry_order(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.last() == {}
    for number in range(12):
        ledger.append(number=number, text="é")
    assert Ledger(spark, str(tmp_path / "ledger")).last() == {"number": 11, "text": "é"}
    assert [entry["number"] for entry in ledger.entries(skip=9)] == [9, 10, 11]


def test_validate_paths_rejects_blank_overlapping_and_missing_paths(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    inputs = {"raw": str(tmp_path / "raw")}
    validate_paths(spark, inputs, {"out": str(tmp_path / "raw-copy")})
    with pytest.raises(ValueError, match="out path is blank"):
        validate_paths(spark, inputs, {"out": " "})
    with pytest.raises(ValueError, match="overlaps the raw path"):
        validate_paths(spark, inputs, {"out": f"file:{tmp_path}"})
    with pytest.raises(FileNotFoundError, match="raw input"):
        validate_paths(spark, {"raw": str(tmp_path / "absent")}, {})


def make_mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_csv_values_are_read_as_strings(spark, tmp_path: Path):
    header = "merchant_id,merchant_name\n"
    (tmp_path / "a.csv").write_text(
        header + '007,"A, \\"B\\" \\\\"\n\n \t\n8," "\n9,""\n'
    )
    (tmp_path / "b.csv").write_text(
        header + "short\n long ,É,surplus\n", encoding="utf-8"
    )
    assert_same_rows(
        read_merchant_csv(spark, str(tmp_path)),
        [
            ("007", 'A, "B" \\'),
            ("8", " "),
            ("9", None),
            ("short", None),
            (" long ", "É"),
        ],
    )


def test_infer_types_selects_first_type_compatible_with_all_values(spark):
    columns = [
        ("int", "007", "-7"),
        ("bigint", "1", "4294967296"),
        ("double", "1", "2.5"),
        ("date", "2024-02-29", None),
        ("timestamp", "2024-02-29", "2024-02-29T10:00:00Z"),
        ("boolean", "True", "FALSE"),
        ("string", "1", "12,50"),
        ("string", "2024-02-29", "2024"),
        ("string", None, None),
    ]
    expected_types, *rows = zip(*columns)
    raw_df = table(
        spark, ", ".join(f"`c.{i}` string" for i in range(len(columns))), rows
    )
    assert [data_type for _, data_type in infer_types(raw_df).dtypes] == list(
        expected_types
    )
