"""Test that streaming jobs match batch results despite out-of-order files and mid-batch failures."""

from itertools import count
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import changes, get_parquet_mtimes, merchants, micros, purchases
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tillhouse.definitions import load_sql_definition
from tillhouse.sources.tables import Tables
from tillhouse.streaming.changes import ChangeMerge
from tillhouse.streaming.feed import FeedDeduplication, SilverIngest
from tillhouse.streaming.gold import LiveSalesCells, LiveTopMerchants
from tillhouse.streaming.sessions import TradingSessions
from tillhouse.streaming.windows import HourlySales, MissingCategoryAlerts

# Maps each job to its source table and the SQL definition of its expected result.
JOBS = {
    SilverIngest: ("transaction_feed", "feed_as_silver"),
    FeedDeduplication: ("transaction_feed", "distinct_feed_records"),
    LiveSalesCells: ("card_transactions", "sales_cells"),
    LiveTopMerchants: ("card_transactions", "top_merchants"),
    HourlySales: ("card_transactions", "hourly_sales"),
    MissingCategoryAlerts: ("card_transactions", "missing_category_alerts"),
    TradingSessions: ("card_transactions", "trading_sessions"),
    ChangeMerge: ("transaction_changes", "latest_purchase_states"),
}


def make_job(job_type, spark, base_dir, merchants_df=None):
    needs_merchants = job_type in (SilverIngest, LiveSalesCells, LiveTopMerchants)
    options = {"merchants": merchants_df or merchants(spark)} if needs_merchants else {}
    return job_type(
        spark, f"{base_dir}/inbox", f"{base_dir}/output", state_partitions=2, **options
    )


def deliver_and_run(job, df):
    df.coalesce(1).write.mode("append").parquet(job.inbox)
    job.run()


def fail_before_checkpoint_commit():
    """Patch foreachBatch to fail after a batch is written but before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return original_foreach_batch(writer, process_and_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", foreach_batch)


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_stream_handles_out_of_order_files_and_batch_replay(
    spark, awkward_dir, tmp_path, job_type
):
    tables, (source, definition) = Tables(spark, awkward_dir), JOBS[job_type]
    first_df, second_df, third_df = tables.read(source).randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    job = make_job(job_type, spark, tmp_path, tables.merchants)
    deliver_and_run(job, first_df)
    with fail_before_checkpoint_commit(), pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        deliver_and_run(job, second_df)
    deliver_and_run(job, third_df)
    assert_matches_sql(job.read(), load_sql_definition(definition), awkward_dir)

    mtimes_before = get_parquet_mtimes(job.output)
    job.run()
    assert get_parquet_mtimes(job.output) == mtimes_before


def test_refund_promotes_previously_unranked_merchant(spark, tmp_path):
    job = make_job(LiveTopMerchants, spark, tmp_path)
    sales = [
        {"merchant_id": merchant_id, "purchase_amount": amount}
        for merchant_id, amount in zip("fedcba", count(1))
    ]
    deliver_and_run(job, purchases(spark, *sales))
    deliver_and_run(job, purchases(spark, {"merchant_id": "a", "purchase_amount": -6}))
    assert [row.merchant_name for row in job.read().orderBy("rank").collect()] == list(
        "bcdef"
    )


def test_later_batch_retracts_alerts(spark, tmp_path):
    job = make_job(MissingCategoryAlerts, spark, tmp_path)
    deliver_and_run(job, purchases(spark, *[{"category": None}] * 3))
    assert job.read().count() == 7
    deliver_and_run(job, purchases(spark, *[{}] * 9))
    assert job.read().isEmpty()


def test_late_purchase_merges_sessions_across_month_boundary(spark, tmp_path):
    job = make_job(TradingSessions, spark, tmp_path)
    evening = "2024-01-31T21:00"
    morning = "2024-02-01T05:00"
    deliver_and_run(
        job, purchases(spark, {"purchase_date": evening}, {"purchase_date": morning})
    )
    assert job.read().count() == 2
    deliver_and_run(job, purchases(spark, {"purchase_date": "2024-02-01T01:00"}))
    assert collect_rows(job.read()) == [
        ("M1", micros(evening), micros(morning), 3, 30.0)
    ]


def test_late_and_undated_purchases_are_quarantined(spark, tmp_path):
    job = make_job(HourlySales, spark, tmp_path)
    on_time = "2024-01-18T12:00"
    late = "2024-01-18T12:00:00.000001"
    rows = [{"received_at": on_time}, {"received_at": late}, {"purchase_date": None}]
    deliver_and_run(job, purchases(spark, *rows))
    assert collect_rows(job.read()) == [
        (micros("2024-01-15T12:00"), "food", 1, 10.0, 1)
    ]
    assert_same_rows(job.read_set_aside().select("transaction_id"), [(2,), (3,)])


def test_running_stream_processes_new_files(spark, tmp_path):
    job = make_job(LiveSalesCells, spark, tmp_path)
    purchases(spark).write.parquet(job.inbox)
    (query,) = job.start("100 milliseconds")
    try:
        purchases(spark, {}).coalesce(1).write.mode("append").parquet(job.inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.read()) == [(1, "food", "2024-01", "1200", 10.0, 1, 0.0)]


def get_partition_mtimes(table_dir, pattern):
    file_mtimes = get_parquet_mtimes(table_dir).items()
    return {path: mtime for path, mtime in file_mtimes if path.match(f"{pattern}/*")}


def test_late_purchase_does_not_rewrite_later_session_partitions(spark, tmp_path):
    job = make_job(TradingSessions, spark, tmp_path)
    monthly_rows = [{"purchase_date": f"2024-0{month}-15T12:00"} for month in (1, 2, 3)]
    deliver_and_run(job, purchases(spark, *monthly_rows, {"merchant_id": "M2"}))
    mtimes_before = get_partition_mtimes(job.output, "end_month=2024-0[23]")
    deliver_and_run(job, purchases(spark, {"purchase_date": "2024-01-15T13:00"}))
    assert (
        len(mtimes_before) == 2
        and get_partition_mtimes(job.output, "end_month=2024-0[23]") == mtimes_before
    )
    assert sorted(row.tx_count for row in job.read().collect()) == [1, 1, 1, 2]


def test_single_change_rewrites_one_bounded_range_partition(spark, tmp_path):
    job = ChangeMerge(spark, f"{tmp_path}/inbox", f"{tmp_path}/output", range_rows=40)
    ids = [*range(150), *range(2**40, 2**40 + 50)]
    deliver_and_run(job, changes(spark, *({"transaction_id": tx_id} for tx_id in ids)))
    mtimes_before = get_partition_mtimes(job.output, "from_id=*")
    deliver_and_run(
        job, changes(spark, {"transaction_id": 77, "op": "delete", "change_id": 999})
    )
    rewritten_files = (
        get_partition_mtimes(job.output, "from_id=*").keys() - mtimes_before.keys()
    )
    assert 0 < spark.read.parquet(*map(str, rewritten_files)).count() <= 40
    assert_same_rows(
        job.read().select("transaction_id", "is_deleted"),
        [(tx_id, tx_id == 77) for tx_id in ids],
    )
