"""Check the write, shuffle and memory footprint of the layer jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import get_parquet_mtimes, merchant_changes, merchants, purchases
from tests.comparing import assert_same_rows
from tests.measuring import measured
from tillhouse.incremental.files import IncrementalFileLoader
from tillhouse.incremental.gold import update_gold
from tillhouse.incremental.renames import MerchantRenames
from tillhouse.incremental.upsert import replace_purchases
from tillhouse.jobs import layers
from tillhouse.jobs.layers import TOP_MERCHANTS, Layers
from tillhouse.operators.sizing import limit_partition_size
from tillhouse.plans.cleaning import to_bronze, to_silver
from tillhouse.plans.sales import SilverSales
from tillhouse.session import SharedSettings, session_settings
from tillhouse.sources.tables import store

ROW_COUNT = 10_000
MEMO_BYTES = 128 * ROW_COUNT


@pytest.fixture
def paths(tmp_path):
    return Layers.under(str(tmp_path))


@pytest.fixture
def listed(spark):
    return merchants(spark, ("M1", "Alpha"), ("M2", "Beta"), ("M2", "Beta Two"))


@pytest.fixture
def history(spark):
    """Two months of synthetic purchases, heavily skewed to M1, with incompressible memos."""
    row_id = F.col("id")
    overrides = {
        "transaction_id": row_id,
        "merchant_id": F.when(row_id % 1000 == 7, "M2").when(row_id != 8, "M1"),
        "purchase_date": F.timestamp_seconds(1_704_067_200 + row_id * 500),
        "memo": F.sha2(row_id.cast("string"), 512),
    }
    base_df = spark.range(ROW_COUNT, numPartitions=1).crossJoin(
        F.broadcast(purchases(spark, {}))
    )
    return base_df.withColumns(overrides).drop("id")


@pytest.fixture
def scattered(history):
    """The `history` purchases with a unique synthetic merchant ID per row."""
    return history.withColumn("merchant_id", F.substring("memo", 1, 24)).drop("memo")


@pytest.fixture
def outgrown_session(spark):
    """Configure a single shuffle partition, far too few for the advisory partition size."""
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def raw_files(scattered, tmp_path):
    """File-backed DataFrames of the `scattered` purchases and half of their merchants."""
    merchants_df = scattered.filter(F.col("transaction_id") % 2 == 0).select(
        "merchant_id", F.concat(F.lit("Shop "), "transaction_id").alias("merchant_name")
    )
    return store(scattered, str(tmp_path / "history")), store(
        merchants_df, str(tmp_path / "export")
    )


def assert_gold_matches_silver(spark, paths):
    sales = SilverSales(layers.read_silver(spark, paths.silver))
    for table in layers.GOLD_TABLES:
        assert_same_rows(table.read(spark, paths.gold), table.question(sales))


def test_increasing_ids_and_timestamps_compress_well(history, listed, paths):
    layers.write_silver(history.drop("memo"), listed, paths.silver)
    assert (
        sum(path.stat().st_size for path in get_parquet_mtimes(paths.silver))
        < 3 * ROW_COUNT
    )


def test_rename_writes_once_with_bounded_shuffle(
    spark, as_if_large, history, listed, paths
):
    with measured(spark) as build_metrics:
        layers.build_layers(history, listed, paths)
    changes_df = merchant_changes(
        spark, {"merchant_id": "M2", "merchant_name": "Bravo"}
    )
    with measured(spark) as metrics:
        MerchantRenames(spark, listed, paths).apply(changes_df)
    assert 0 < metrics.written < 1.2 * build_metrics.written
    assert 0 < metrics.shuffled < MEMO_BYTES / 2
    expected = to_silver(history, merchants(spark, ("M1", "Alpha"), ("M2", "Bravo")))
    assert_same_rows(layers.read_silver(spark, paths.silver), expected)


def test_shared_settings_apply_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    settings = SharedSettings({key: "7"})
    first_context = settings.applied(spark)
    first_context.__enter__()
    with settings.applied(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_upsert_does_not_shuffle_unchanged_rows(
    spark, as_if_large, history, listed, paths
):
    history = history.withColumn("transaction_id", F.nullif("transaction_id", F.lit(3)))
    layers.write_silver(history, listed, paths.silver)
    is_updated = F.col("transaction_id").eqNullSafe(7)
    updates_df = history.filter(is_updated).withColumn("category", F.lit("fuel"))
    silver_updates_df = to_silver(updates_df, listed)
    with measured(spark) as metrics:
        replace_purchases(
            layers.silver_table(spark, paths.silver), updates_df, silver_updates_df
        )
    assert 0 < metrics.shuffled < MEMO_BYTES / 10
    expected = to_silver(history.filter(~is_updated).union(updates_df), listed)
    assert_same_rows(layers.read_silver(spark, paths.silver), expected)


def test_merchant_join_does_not_shuffle_hot_keys(
    spark, history, listed, paths, tmp_path
):
    inactive_merchants = [(f"M{i}", f"Shop {i}") for i in range(3, 2000)]
    merchants_df = listed.union(merchants(spark, ("M1", None), *inactive_merchants))
    merchants_df = store(merchants_df, str(tmp_path / "export"))
    history = store(history, str(tmp_path / "history"))
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with session_settings(spark, low_broadcast_threshold), measured(spark) as metrics:
        layers.write_silver(history, merchants_df, paths.silver)
    assert 0 < metrics.shuffled < MEMO_BYTES / 5
    assert_same_rows(
        layers.read_silver(spark, paths.silver), to_silver(history, merchants_df)
    )


def test_partitioned_write_uses_no_sort_memory(spark, history, listed, tmp_path):
    df = store(to_silver(history, listed).orderBy("memo"), str(tmp_path / "mixed"))
    silver = layers.silver_table(spark, str(tmp_path / "silver"))
    with measured(spark) as metrics:
        silver.overwrite(df)
        silver.rewrite(["2024-01", "2024-02"], silver.read())
    assert metrics.memory == 0
    assert len(get_parquet_mtimes(silver.path)) == 2
    assert_same_rows(layers.read_silver(spark, silver.path), df)


def test_ranking_parallelism_scales_with_silver_size(
    spark, outgrown_session, scattered, listed, paths
):
    layers.write_silver(scattered, listed, paths.silver)
    sales = SilverSales(layers.read_silver(spark, paths.silver))
    with measured(spark) as metrics:
        TOP_MERCHANTS.overwrite(sales, paths.gold)
    assert 0 < metrics.gathered < ROW_COUNT / 4
    assert_same_rows(
        TOP_MERCHANTS.read(spark, paths.gold), TOP_MERCHANTS.question(sales)
    )


def test_large_file_is_split_across_tasks(spark, paths):
    digests = [
        F.unhex(F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512)) for salt in range(8)
    ]
    columns = {"year_month": F.lit("2024-01"), "memo": F.concat(*digests)}
    silver = layers.silver_table(spark, paths.silver)
    silver.overwrite(spark.range(280_000, numPartitions=1).withColumns(columns))
    (file,) = get_parquet_mtimes(paths.silver)
    assert pq.read_metadata(file).num_row_groups > 1
    df = silver.read()
    single_core_settings = {"spark.sql.files.minPartitionNum": "1"}
    with session_settings(spark, single_core_settings), limit_partition_size(df):
        counts = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(counts) == 280_000 and max(counts) < 160_000


def test_gold_is_published_in_bounded_tasks(
    spark, outgrown_session, scattered, listed, paths
):
    layers.write_silver(scattered, listed, paths.silver)
    original_settings = spark.conf.getAll
    with measured(spark) as metrics:
        layers.publish(spark, paths.silver, paths.gold)
    assert 0 < metrics.gathered < ROW_COUNT / 4
    assert spark.conf.getAll == original_settings
    assert_gold_matches_silver(spark, paths)


def test_upsert_of_old_id_does_not_shuffle_all_ids(
    spark, as_if_large, scattered, listed, paths
):
    layers.write_silver(scattered, listed, paths.silver)
    is_updated = F.col("transaction_id").isin(0, ROW_COUNT - 1)
    updates_df = scattered.filter(is_updated).withColumn("category", F.lit("fuel"))
    silver_updates_df = to_silver(updates_df, listed)
    with measured(spark) as metrics:
        replace_purchases(
            layers.silver_table(spark, paths.silver), updates_df, silver_updates_df
        )
    assert 0 < metrics.gathered < ROW_COUNT / 100
    expected = to_silver(scattered.filter(~is_updated).union(updates_df), listed)
    assert_same_rows(layers.read_silver(spark, paths.silver), expected)


@pytest.mark.parametrize(
    ("write", "read", "expected"),
    [
        (layers.write_bronze, layers.read_bronze, to_bronze),
        (layers.write_silver, layers.read_silver, to_silver),
    ],
)
def test_merchant_join_parallelism_scales_with_input_size(
    spark, as_if_large, outgrown_session, raw_files, tmp_path, write, read, expected
):
    path = str(tmp_path / "layer")
    with measured(spark) as metrics:
        write(*raw_files, path)
    assert 0 < metrics.gathered < ROW_COUNT / 4
    assert_same_rows(read(spark, path), expected(*raw_files))


def test_files_are_loaded_in_bounded_tasks(
    spark, as_if_large, outgrown_session, raw_files, paths
):
    history_df, merchants_df = raw_files
    feed_df = history_df.withColumn("file_id", F.lit(1))
    loader = IncrementalFileLoader(spark, paths.silver)
    with measured(spark) as metrics:
        loader.load(feed_df, merchants_df)
    assert 0 < metrics.gathered < ROW_COUNT / 4
    expected = to_silver(feed_df, merchants_df)
    assert_same_rows(loader.read().select(*expected.columns), expected)
