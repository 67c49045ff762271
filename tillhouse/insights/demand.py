"""Expected demand per city, category and month, by iterative proportional fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_label, utc_month
from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.text import category_or_unknown
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null

_KEYS = ("city_id", "category", "month")

# Marginal totals that the fit must reproduce, in fitting order.
_MARGINS = {
    "taste": ("city_id", "category"),
    "trend": ("city_id", "month"),
    "season": ("category", "month"),
}

_ITERATIONS_PER_PLAN = 4
_MAX_TASKS = 64


def fit_expected_demand(transactions: DataFrame, iterations: int = 10) -> DataFrame:
    """Return observed and expected transaction counts per candidate city, category and month.

    The model fits only the three pairwise marginals: local category preference, local trend and
    seasonality. A ``lift`` far from 1 indicates demand that they do not explain. Transactions are
    scanned once; the fit runs on aggregated cells, whose count does not grow with input volume.
    """
    valid_transactions = filter_not_null(
        transactions, "city_id", "purchase_date"
    ).withColumns(
        {"category": category_or_unknown(), "month": utc_month("purchase_date")}
    )
    cells = _build_candidate_cells(
        materialize(valid_transactions.groupBy(*_KEYS).count(), "observed")
    )
    cells = cells.withColumn("expected", F.lit(1.0))
    # The data is small but sort-heavy, so AQE would coalesce it into too few partitions.
    num_partitions = min(
        transactions.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            cells = materialize(cells, "fit")
        # The first two margins share a single shuffle by city.
        cells = _rescale_to_margin(
            _rescale_to_margin(cells.repartition(num_partitions, "city_id"), "taste"),
            "trend",
        )
        cells = _rescale_to_margin(
            cells.repartition(num_partitions, *_MARGINS["season"]), "season"
        )
    return cells.select(
        "city_id",
        "category",
        month_label("month").alias("year_month"),
        zero_if_null("count").alias("observed_count"),
        F.col("expected").alias("expected_count"),
        (zero_if_null("count") / F.col("expected")).alias("lift"),
    )


def _rescale_to_margin(cells: DataFrame, margin: str) -> DataFrame:
    fitted_total = F.sum("expected").over(Window.partitionBy(*_MARGINS[margin]))
    return cells.withColumn(
        "expected", F.col("expected") * F.col(margin) / fitted_total
    )


def _build_candidate_cells(observed: DataFrame) -> DataFrame:
    """Return the cells present in all three margins, with marginal totals and observed counts."""
    city_category, city_month, category_month = (
        observed.groupBy(*keys).agg(F.sum("count").alias(margin))
        for margin, keys in _MARGINS.items()
    )
    cells = city_category.join(city_month, "city_id").join(
        category_month, list(_MARGINS["season"])
    )
    return cells.join(observed, list(_KEYS), "left")
