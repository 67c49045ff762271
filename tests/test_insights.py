"""Check estimates against error bounds and iterative scores against reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from tests.builders import purchases
from tests.comparing import assert_same_rows, collect_rows, select
from tillhouse.insights import cities, queries, trends
from tillhouse.session import session_settings


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_merchant_density_is_within_error_bounds(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT city_id, period, count(*), count(DISTINCT merchant_id)
           FROM (SELECT *, unnest([year_month, year_month[:4], 'all']) AS period FROM purchases)
           WHERE city_id NOT NULL AND merchant_id NOT NULL AND purchase_date NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(collect_rows(queries.approx_merchant_density(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, approx_count), (*_, exact_count) in zip(estimated, exact):
        assert abs(approx_count - exact_count) <= max(1, 0.05 * exact_count)


def test_quantiles_are_within_error_bounds(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT (state_id, category), list(purchase_amount::DOUBLE ORDER BY purchase_amount)
           FROM purchases WHERE purchase_amount NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = dict(groups)
    estimated = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(estimated) == len(groups)
    for state_id, category, count, min_amount, max_amount, *quantiles in estimated:
        amounts = amounts_by_group[state_id, category]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_sampled_trend_is_within_error_bounds(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT year_month, count(*), sum(amount), sum(amount * amount)
           FROM (SELECT *, coalesce(purchase_amount, 0)::DOUBLE AS amount FROM purchases)
           GROUP BY ALL""",
    )
    sampled = {
        row[0]: row for row in queries.sampled_monthly_trend(spark, data_dir).collect()
    }
    for month, count, sales, sum_of_squares in exact:
        if month in sampled or count >= 200:
            assert abs(sampled[month].estimated_count - count) <= 18 * math.sqrt(count)
            assert abs(sampled[month].estimated_sales - sales) <= 18 * math.sqrt(
                sum_of_squares
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    baseline = collect_rows(queries.sampled_monthly_trend(spark, data_dir, seed=1))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_same_rows(
            queries.sampled_monthly_trend(spark, data_dir, seed=1), baseline
        )
    assert set(
        collect_rows(queries.sampled_monthly_trend(spark, data_dir, seed=2))
    ) != set(baseline)


def test_importance_matches_reference_pagerank(spark, awkward_dir, any_size):
    pairs = select(
        awkward_dir,
        """SELECT ('merchant', merchant_id, NULL), ('city', NULL, city_id), count(*) FROM purchases
           WHERE merchant_id NOT NULL AND city_id NOT NULL GROUP BY merchant_id, city_id""",
    )
    edges = pairs + [(city, merchant, weight) for merchant, city, weight in pairs]
    degrees, weights = Counter(), Counter()
    for source, _, weight in edges:
        degrees[source] += 1
        weights[source] += weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(10):
        prev_scores, scores = scores, dict.fromkeys(weights, 0.15 / len(weights))
        for source, target, weight in edges:
            scores[target] += 0.85 * prev_scores[source] * weight / weights[source]
    assert_same_rows(
        queries.city_merchant_importance(spark, awkward_dir),
        [(*node, degrees[node], score) for node, score in scores.items()],
    )


def test_expected_demand_matches_reference_iterative_proportional_fitting(
    spark, awkward_dir
):
    observed = Counter(
        select(
            awkward_dir,
            """SELECT city_id, category, year_month FROM purchases
               WHERE city_id NOT NULL AND year_month NOT NULL""",
        )
    )

    def compute_margin(cells, a, b):
        sums = Counter()
        for cell, value in cells.items():
            sums[cell[a], cell[b]] += value
        return sums

    margins = {
        (a, b): compute_margin(observed, a, b) for a, b in ((0, 1), (0, 2), (1, 2))
    }
    fit = {
        cell: 1.0
        for cell in product(*map(set, zip(*observed)))
        if all((cell[a], cell[b]) in target for (a, b), target in margins.items())
    }
    for (a, b), target in list(margins.items()) * 10:
        current = compute_margin(fit, a, b)
        fit = {
            c: value * target[c[a], c[b]] / current[c[a], c[b]]
            for c, value in fit.items()
        }
    assert len(fit) > len(observed)
    assert_same_rows(
        queries.expected_demand_fit(spark, awkward_dir),
        [
            (*cell, observed[cell], value, observed[cell] / value)
            for cell, value in fit.items()
        ],
    )


def test_empty_day_after_constant_volume_is_flagged_as_drop(spark):
    days = [day for day in range(1, 31) if day != 29]
    purchases_df = purchases(
        spark, *({"purchase_date": f"2024-01-{day:02d}"} for day in days * 3)
    )
    (anomaly,) = trends.detect_daily_anomalies(purchases_df).collect()
    assert (anomaly.sales_day.day, *anomaly[2:]) == (29, 0, 3.0, 0.0, "drop")


def test_cramers_v_ranges_from_zero_to_one(spark):
    def cramers_v(*pairs):
        df = purchases(
            spark, *({"city_id": city, "category": name} for city, name in pairs)
        )
        return cities.category_association(df).first().cramers_v

    assert cramers_v(*product((1, 2, 2), "abbb")) == 0
    assert cramers_v((1, "a"), (2, "b"), (2, "b")) == pytest.approx(1)
    assert cramers_v((1, "a"), (1, "b")) is None


def test_subtotals_include_grand_total_for_empty_input(spark):
    assert collect_rows(cities.compute_subtotals(purchases(spark))) == [
        ("all", None, None, None, 0, None, 0)
    ]
