"""PageRank on the bipartite city-merchant graph, with edges weighted by purchase count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null

DAMPING = 0.85


def city_merchant_importance(transactions: DataFrame, steps: int = 10) -> DataFrame:
    """Return merchant and city PageRank scores, summing to 1, after an even number of ``steps``.

    Edges are partitioned by merchant once. Each pass propagates city scores to merchants and back
    without reshuffling the edges, advancing two steps. Even and odd steps are independent in a
    bipartite graph, so both are computed in the same pass. Only city scores are written per pass.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    edge_keys = ("merchant_id", "city_id")
    counts = filter_not_null(transactions, *edge_keys).groupBy(*edge_keys).count()
    edges = materialize(counts.withColumnRenamed("count", "weight"), "links")
    city_scores = _compute_city_scores(edges, steps // 2)
    merchant_scores = (
        lookup_join(edges, city_scores.drop("neighbour_count"), ["city_id"], "inner")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("neighbour_count"),
            _apply_damping(F.sum(_city_contribution("odd"))).alias("score"),
        )
    )
    nodes = merchant_scores.withColumn("node_type", F.lit("merchant")).unionByName(
        city_scores.withColumns({"node_type": F.lit("city"), "score": F.col("even")}),
        allowMissingColumns=True,
    )
    # Each merchant is counted in exactly one of its cities.
    node_count = city_scores.agg(F.count("*") + F.sum("first_city_of")).scalar()
    score = (F.col("score") / node_count).alias("score")
    return nodes.select("node_type", "merchant_id", "city_id", "neighbour_count", score)


def _compute_city_scores(edges: DataFrame, num_passes: int) -> DataFrame:
    """Return city scores after the final ``even`` and ``odd`` steps. All nodes start at 1."""
    merchant_window = Window.partitionBy("merchant_id")
    partitioned_edges = edges.withColumns(
        {
            "share": F.col("weight") / F.sum("weight").over(merchant_window),
            "is_first_city": F.col("city_id") == F.min("city_id").over(merchant_window),
        }
    ).persist()
    city_weights = edges.groupBy("city_id").agg(F.sum("weight").alias("city_weight"))
    city_scores = materialize(
        city_weights.withColumn("even", F.lit(1.0)), "city-scores"
    )

    def compute_merchant_score(score_column: str) -> Column:
        return _apply_damping(
            F.sum(_city_contribution(score_column)).over(merchant_window)
        )

    try:
        for iteration in range(num_passes):
            scored_edges = lookup_join(
                partitioned_edges, city_scores, ["city_id"], "inner"
            ).withColumns(
                {
                    "even": compute_merchant_score("even"),
                    "odd": compute_merchant_score("odd") if iteration else F.lit(1.0),
                }
            )
            updated_scores = scored_edges.groupBy("city_id", "city_weight").agg(
                _apply_damping(F.sum(F.col("even") * F.col("share"))).alias("even"),
                _apply_damping(F.sum(F.col("odd") * F.col("share"))).alias("odd"),
                F.count("*").alias("neighbour_count"),
                F.count_if("is_first_city").alias("first_city_of"),
            )
            city_scores = materialize(updated_scores, "city-scores")
    finally:
        partitioned_edges.unpersist()
    return city_scores


def _city_contribution(score_column: str) -> Column:
    return F.col(score_column) * F.col("weight") / F.col("city_weight")


def _apply_damping(contribution_sum: Column) -> Column:
    return (1 - DAMPING) + DAMPING * contribution_sum
