"""Test that jobs tolerate losing shuffle files and cached blocks between steps."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, collect_rows
from tillhouse.registry import discover_queries


def simulate_executor_loss(spark) -> None:
    """Discard the executor's shuffle outputs and cached blocks, as Spark does on executor loss."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
        jvm_context.env().executorId()
    )
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        jvm_context.env().blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name",
    ["merchant_name_history", "merchant_successor_rollup", "city_merchant_importance"],
)
def test_query_recovers_from_executor_loss_before_each_step(
    spark, awkward_dir, as_if_large, name
):
    query = discover_queries()[name]
    original_write = DataFrameWriter.parquet
    expected = collect_rows(query(spark, awkward_dir))

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_after_executor_loss):
        result_df = query(spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
