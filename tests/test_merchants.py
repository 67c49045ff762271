"""Check the merchant directory and name history against hand-computed results."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    get_parquet_mtimes,
    merchant_changes,
    merchants,
    micros,
    purchases,
)
from tests.comparing import assert_same_rows
from tillhouse.merchants import audits, history, identity
from tillhouse.merchants.directory import MerchantDirectory


def make_change(change_id, day, name, merchant_id="M1"):
    op = "delete" if name is None else "upsert"
    changed_at = f"2024-01-{day:02d}"
    merchant_fields = {"merchant_id": merchant_id, "merchant_name": name}
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        **merchant_fields,
    }


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_applying_batches_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [
            make_change(1, 5, None),
            make_change(2, 5, "Back", "M2"),
            make_change(3, 5, "", "M9"),
        ],
        [
            make_change(4, 1, "Stale"),
            make_change(5, 1, None, "M2"),
            make_change(6, 1, None, "M8"),
        ],
    ]
    directory = MerchantDirectory(spark, str(tmp_path))
    merchants_df = merchants(spark, ("M1", "A"), ("M2", "B"), ("M3", "D"), ("M3", "C"))
    directory.reset(merchants_df, bucket_rows=3)
    for batch_index in order:
        directory.apply(merchant_changes(spark, *batches[batch_index]))
    assert_same_rows(
        directory.read(),
        [
            ("M2", "Back", "updated", 2),
            ("M3", "C", "kept", None),
            ("M9", None, "inserted", 3),
        ],
    )


TIMELINE = [
    make_change(1, 2, "A"),
    make_change(2, 3, "Lost"),
    make_change(3, 3, "B"),
    make_change(4, 5, None),
    make_change(5, 7, "B"),
]


def test_rename_or_delete_closes_current_version(spark):
    merchants_df = merchants(spark, ("M1", "A"))
    versions_df = history.name_history(merchants_df, merchant_changes(spark, *TIMELINE))
    jan_3, jan_5, jan_7 = (micros(f"2024-01-0{day}") for day in (3, 5, 7))
    assert_same_rows(
        versions_df.drop("merchant_id"),
        [
            (1, "A", None, jan_3, False),
            (2, "B", jan_3, jan_5, False),
            (3, "B", jan_7, None, True),
        ],
    )


def test_attaches_merchant_name_as_of_purchase_date(spark):
    dates = [None, "2024-01-02T23:59:59.999999", "2024-01-03", "2024-01-06"]
    purchases_df = purchases(spark, *({"purchase_date": date} for date in dates))
    enriched_df = history.attach_name_as_of_purchase(
        purchases_df,
        merchants(spark, ("M1", "Listed")),
        merchant_changes(spark, *TIMELINE),
    )
    assert_same_rows(
        enriched_df.select("transaction_id", "merchant_name", "change_id"),
        [(1, "Listed", None), (2, "A", 1), (3, "B", 3), (4, "B", 3)],
    )


def test_shared_names_link_ids_transitively(spark):
    linked_rows = [("M3", "a"), ("M2", " A"), ("M2", "b"), ("M1", "B")]
    merchants_df = merchants(spark, *linked_rows, ("a", " "), ("M5", " "), ("", "a"))
    groups_df = identity.build_identity_groups(
        purchases(spark, {"merchant_id": "M2"}), merchants_df
    )
    expected_group = [(member, "M1", 3, 1, 10.0) for member in ("M1", "M2", "M3")]
    assert_same_rows(
        groups_df, [*expected_group, ("a", "a", 1, 0, 0.0), ("M5", "M5", 1, 0, 0.0)]
    )


def test_change_rewrites_one_bucket_of_configured_size(spark, tmp_path):
    directory = MerchantDirectory(spark, str(tmp_path))
    directory.reset(
        merchants(spark, *((f"M{n}", "A") for n in range(400))), bucket_rows=40
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    directory.apply(merchant_changes(spark, make_change(1, 5, "B")))
    rewritten_files = get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
    assert 0 < spark.read.parquet(*map(str, rewritten_files)).count() < 60


def test_pairs_for_skewed_name_are_spread_across_tasks(spark):
    case_variants = [
        "".join(letters) for letters in product(*zip("abcdefghi", "ABCDEFGHI"))
    ]
    pairs_df = audits.find_similar_names(
        merchants(spark, *(("M1", name) for name in case_variants))
    )
    counts = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 512 * 511 // 2 and max(counts) < 0.4 * sum(counts)
