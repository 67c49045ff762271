"""Test refund matching against a brute-force reference and reconcile net sales to the cent."""

import random
import tracemalloc
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa

from tests.builders import purchases, table
from tests.comparing import assert_same_rows
from tillhouse.insights.refunds import settle_refunds
from tillhouse.operators.allocation import allocate_in_order


def brute_force_refund_matches(rows: list[dict], card_ids: dict) -> list[tuple]:
    def get_account_key(row: dict) -> tuple:
        return card_ids.get(row["transaction_id"]), row["merchant_id"]

    rows = sorted(
        rows, key=lambda row: (row["purchase_date"] or "", row["transaction_id"])
    )
    balances = {row["transaction_id"]: row["purchase_amount"] for row in rows}
    matches = []
    for refund in (row for row in rows if row["purchase_amount"] < 0):
        amount, refund_date = -refund["purchase_amount"], refund["purchase_date"]
        candidates = [
            (
                balances[row["transaction_id"]] == amount,
                row["purchase_date"],
                row["transaction_id"],
            )
            for row in rows
            if refund_date
            and all(get_account_key(refund))
            and get_account_key(row) == get_account_key(refund)
            if (row["purchase_date"] or "9") <= refund_date
            and balances[row["transaction_id"]] >= amount
        ]
        _, sale_date, matched_id = max(candidates, default=(False, refund_date, None))
        if candidates:
            balances[matched_id] -= amount
        match_fields = (
            matched_id,
            balances.get(matched_id),
            refund_date and refund_date[:7],
            sale_date and sale_date[:7],
        )
        matches.append(
            (refund["transaction_id"], *get_account_key(refund), amount, *match_fields)
        )
    return matches


def test_refund_matches_and_net_sales(spark, any_size, tmp_path):
    rng = random.Random(0)
    rows = [
        {
            "transaction_id": i,
            "merchant_id": rng.choice(["M1"] * 6 + ["M2", "", None]),
            "purchase_date": rng.choice(
                [None, *(f"2024-{month:02d}-01" for month in range(1, 13))]
            ),
            "purchase_amount": Decimal(
                rng.choice([-30, -20, -10, -10, 0, 10, 20, 50, 95])
            )
            / 100,
        }
        for i in range(900)
    ]
    card_ids = {i: rng.choice([1, 1, 1, 2, 3, None]) for i in range(20, 920)}
    stale_row = {**rows[30], "purchase_amount": -1, "received_at": "2024-01-01"}
    matches_df = settle_refunds(
        purchases(spark, *rows, *rows[:50], stale_row),
        table(spark, "transaction_id bigint, card_id bigint", list(card_ids.items())),
        str(tmp_path),
    )
    expected = brute_force_refund_matches(rows, card_ids)
    net_sales = defaultdict(Decimal)
    assert_same_rows(matches_df, expected)

    for row in rows:
        net_sales[row["purchase_date"] and row["purchase_date"][:7]] += max(
            row["purchase_amount"], 0
        )
    for match in expected:
        net_sales[match[-1]] -= match[3]
    assert_same_rows(spark.read.parquet(str(tmp_path / "net_sales")), net_sales.items())


def test_large_account_is_matched_with_bounded_memory():
    num_purchases = 60_000
    quantities = [*range(1, num_purchases + 1), -1, -num_purchases, -num_purchases, -1]
    rows = [
        {"account": "a", "id": i, "quantity": quantity, "label": f"month {i % 2}"}
        for i, quantity in enumerate(quantities)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(1000)
    tracemalloc.start()
    try:
        allocations = pa.Table.from_batches(list(allocate_in_order(iter(batches))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [tuple(row.values()) for row in allocations.to_pylist()] == [
        (num_purchases, 0, "month 0", 0),
        (num_purchases + 1, num_purchases - 1, "month 1", 0),
        (num_purchases + 3, num_purchases - 2, "month 0", num_purchases - 2),
    ]
    assert peak_bytes < 4 << 20
