"""Check that models beat baselines on holdout data, handle edge cases and avoid target leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import purchases, utc
from tests.comparing import assert_same_rows, collect_rows, select
from tillhouse.models import queries
from tillhouse.models.forecast import forecast_city_sales
from tillhouse.models.segments import segment_by_hours
from tillhouse.sources.tables import Tables, store

TRAINING_FILTER = "year_month < '2024-10'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def aggregate_training_data(data_dir, agg_expr):
    return select(
        data_dir, f"SELECT {agg_expr} FROM purchases WHERE {TRAINING_FILTER}"
    )[0][0]


def test_category_imputation_beats_merchant_mode_baseline(spark, data_dir):
    from_clause = (
        f"FROM purchases WHERE {TRAINING_FILTER} AND category <> 'Unknown category'"
    )
    ((global_mode,),) = select(data_dir, f"SELECT mode(category) {from_clause}")
    counts_sql = (
        f"SELECT merchant_id, category, count(*) AS n {from_clause} GROUP BY ALL"
    )
    modes_sql = (
        f"SELECT merchant_id, first(category ORDER BY -n, category) FROM ({counts_sql})"
    )
    modes = dict(select(data_dir, f"{modes_sql} WHERE merchant_id NOT NULL GROUP BY 1"))
    holdout_df = queries.category_imputation(spark, data_dir).where(
        "category <> 'Unknown category'"
    )
    rows = collect_rows(
        holdout_df.select("merchant_id", "category", "predicted_category")
    )
    hits = sum(category == predicted for _, category, predicted in rows)
    assert hits > 1.1 * sum(
        category == modes.get(key, global_mode) for key, category, _ in rows
    )


def test_forecast_beats_last_month_baseline(spark, data_dir):
    pdf = queries.city_sales_forecast(spark, data_dir).toPandas()
    error = (pdf.forecast_sales - pdf.actual_sales).abs().sum()
    baseline_error = (pdf.naive_sales - pdf.actual_sales).abs().sum()
    assert error < (0.6 if data_dir.endswith("sf0.1") else 0.95) * baseline_error


def test_installment_propensity_beats_base_rate(spark, data_dir):
    base_rate = aggregate_training_data(data_dir, "avg((installments > 1)::INT)")
    pdf = queries.installment_propensity(spark, data_dir).toArrow().to_pandas()
    error = ((pdf.probability - pdf.is_installment) ** 2).mean()
    baseline_error = ((base_rate - pdf.is_installment) ** 2).mean()
    assert error < 0.6 * baseline_error


def test_predicted_amounts_beat_global_median_baseline(spark, data_dir):
    median = aggregate_training_data(data_dir, "median(purchase_amount::DOUBLE)")
    pdf = queries.expected_sale_amount(spark, data_dir).toArrow().to_pandas()
    error = (pdf.predicted_amount - pdf.purchase_amount).abs().mean()
    baseline_error = (median - pdf.purchase_amount).abs().mean()
    assert error < 0.65 * baseline_error


def test_segments_are_compact_with_correct_centroid_distances(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(24))
    hourly_sql = """SELECT merchant_id, hour(utc_time), count(*) FROM purchases
                WHERE hour NOT NULL GROUP BY ALL"""
    for merchant_id, hour, count in select(data_dir, hourly_sql):
        counts[merchant_id][hour] = count
    rows = queries.merchant_hour_segments(spark, data_dir).collect()
    assert {row.merchant_id for row in rows} == set(counts) - {None}
    assert all((row.segment is None) == (row.tx_count < 20) for row in rows)

    rows = [row for row in rows if row.segment is not None]
    profiles = np.array([counts[row.merchant_id] / row.tx_count for row in rows])
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(segment_ids) <= set(range(6))
    assert np.allclose(assigned_distances, [row.distance for row in rows])
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert (assigned_distances**2).sum() < 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def get_cities_by_merchant(data_dir, period_filter):
    return dict(
        select(
            data_dir,
            f"""SELECT merchant_id, list(DISTINCT city_id) FROM purchases
                WHERE {period_filter} AND merchant_id NOT NULL AND city_id NOT NULL GROUP BY 1""",
        )
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train, holdout = (
        get_cities_by_merchant(data_dir, predicate)
        for predicate in (TRAINING_FILTER, f"NOT {TRAINING_FILTER}")
    )
    merchant_counts = Counter(city for cities in train.values() for city in cities)
    popular = sorted(merchant_counts, key=lambda city: (-merchant_counts[city], city))
    baseline = [
        (m, c)
        for m, seen in train.items()
        for c in [c for c in popular if c not in seen][:3]
    ]
    recs_df = queries.merchant_city_recommendations(spark, data_dir).select(
        "merchant_id", "city_id"
    )
    hits = sum(
        city in holdout.get(merchant, ()) for merchant, city in collect_rows(recs_df)
    )
    baseline_hits = sum(
        city in holdout.get(merchant, ()) for merchant, city in baseline
    )
    assert hits > 2 * baseline_hits


def test_recommends_up_to_three_new_cities_per_merchant(spark, tmp_path):
    cities_by_merchant = {"all": range(5), "most": range(4), "": [0], "stateless": [4]}
    rows = [
        {
            "merchant_id": merchant,
            "city_id": city,
            "state_id": None if city == 4 else city % 2,
        }
        for merchant, cities in cities_by_merchant.items()
        for city in cities
    ]
    null_rows = [
        {"merchant_id": None, "city_id": 8},
        {"purchase_date": None, "city_id": 9},
    ]
    store(
        purchases(spark, *rows, *null_rows),
        Tables(spark, str(tmp_path)).path("card_transactions"),
    )
    recs = (
        queries.merchant_city_recommendations(spark, str(tmp_path))
        .orderBy("rank")
        .collect()
    )
    assert Counter(row.merchant_id for row in recs) == {
        "most": 1,
        "": 3,
        "stateless": 3,
    }
    for merchant, cities in cities_by_merchant.items():
        ranking = [
            (-row.score, row.city_id) for row in recs if row.merchant_id == merchant
        ]
        assert ranking == sorted(set(ranking)) and not {
            city for _, city in ranking
        } & set(cities)


PREDICTIONS = {
    queries.category_imputation: (
        ["transaction_id", "predicted_category", "confidence"],
        "category",
    ),
    queries.city_sales_forecast: (
        ["city_id", "year_month", "forecast_sales"],
        "purchase_amount",
    ),
    queries.installment_propensity: (["transaction_id", "probability"], "installments"),
    queries.expected_sale_amount: (
        ["transaction_id", "predicted_amount"],
        "purchase_amount",
    ),
    queries.merchant_city_recommendations: (
        ["merchant_id", "city_id", "score"],
        "city_id",
    ),
}


@pytest.mark.parametrize("query", PREDICTIONS, ids=lambda query: query.__name__)
def test_predictions_handle_edge_cases_without_target_leakage(
    spark, awkward_dir, tmp_path, as_if_large, query
):
    columns, target_col = PREDICTIONS[query]
    predictions = collect_rows(query(spark, awkward_dir).select(*columns))
    assert predictions and all(
        None not in row and math.isfinite(row[-1]) for row in predictions
    )
    if columns[-1] in ("confidence", "probability"):
        assert all(0 <= row[-1] <= 1 for row in predictions)

    history_df = Tables(spark, awkward_dir).transactions
    sentinel = F.lit(77).cast(history_df.schema[target_col].dataType)
    has_holdout_target = (
        F.col("purchase_date") >= queries.DEFAULT_CUTOFF
    ) & F.isnotnull(target_col)
    masked_target = F.when(has_holdout_target, sentinel).otherwise(F.col(target_col))
    store(
        history_df.withColumn(target_col, masked_target),
        f"{tmp_path}/card_transactions.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)).select(*columns), predictions)


def test_forecast_scales_prior_year_seasonality_to_current_level(spark):
    sales = {"2023-09": "10", "2023-10": "30", "2023-11": "40", "2024-09": "20"}
    rows = [
        {"purchase_date": f"{month}-05", "purchase_amount": sales[month]}
        for month in sales
    ]
    history_df = purchases(spark, *rows)
    forecast_df = forecast_city_sales(history_df, utc("2024-10-01"), months=2)
    assert_same_rows(
        forecast_df, [(1, "2024-10", 0.0, 20.0, 60.0), (1, "2024-11", 0.0, 20.0, 80.0)]
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [{"merchant_id": name} for name in ("a", "b") for _ in range(20)] + [
        {"merchant_id": ""}
    ]
    segmentation = segment_by_hours(purchases(spark, *rows, {"purchase_date": None}))
    expected = [("a", 20, 0, 0.0), ("b", 20, 0, 0.0), ("", 1, None, None)]
    assert_same_rows(segmentation.merchants, expected)
    assert_same_rows(segmentation.segments, [(0, 2, [0.0] * 12 + [1.0] + [0.0] * 11)])
