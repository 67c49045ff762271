"""Recommend new cities to a merchant based on where its peers sell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import ranking_order, top_k_per_group
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


def recommend_cities(training: DataFrame, k: int = 3) -> DataFrame:
    """Return up to ``k`` top-scoring cities per merchant, excluding those it already sells in.

    Peers are merchants with the same home state, the state of their location with the most
    transactions. A city's ``score`` is the number of peers selling there plus a global popularity
    term below 1, which breaks ties and ranks cities with no peers.

    For a merchant selling in ``n`` cities, the top ``k`` are within the first ``n + k`` of the peer
    or global ranking, so pruning candidates to those positions keeps the result exact.
    """
    merchant_cities = materialize(_get_merchant_cities(training), "presence")
    city_counts = merchant_cities.groupBy("merchant_id", "home_state").agg(
        F.count("*").alias("cities")
    )
    positions = city_counts.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("cities") + k))
    )
    candidate_positions = positions.withColumn(
        "of_peers", F.explode(F.lit([True, False]))
    ).select(
        "merchant_id",
        "of_peers",
        F.when(F.col("of_peers"), F.col("home_state")).alias("home_state"),
        "position",
    )
    rankings = materialize(_rank_cities(merchant_cities), "rankings")
    join_keys = ["of_peers", "home_state", "position"]
    scores = (
        lookup_join(candidate_positions, rankings, join_keys, "inner", match_nulls=True)
        .groupBy("merchant_id", "city_id")
        .agg(F.max("score").alias("score"))
        .join(merchant_cities, ["merchant_id", "city_id"], "left_anti")
    )
    top_cities = top_k_per_group(scores, ["merchant_id"], "score", "city_id", k)
    return top_cities.select("merchant_id", "rank", "city_id", "score")


def _get_merchant_cities(training: DataFrame) -> DataFrame:
    """Return distinct merchant-city pairs with each merchant's home state."""
    valid_purchases = filter_not_null(training, "merchant_id", "city_id")
    by_location = valid_purchases.groupBy("merchant_id", "city_id", "state_id")
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        *ranking_order("count", "state_id")
    )
    home_state = F.first("state_id").over(merchant_window).alias("home_state")
    return by_location.count().select("merchant_id", "city_id", home_state).distinct()


def _rank_cities(merchant_cities: DataFrame) -> DataFrame:
    """Assign each city a ``position`` per home state (``of_peers`` is true) and globally."""
    peer_counts = merchant_cities.groupBy("home_state", "city_id").count()
    merchant_count = F.sum("count").over(Window.partitionBy("city_id"))
    scored = peer_counts.withColumn(
        "reach",
        merchant_count / (merchant_count + peer_counts.agg(F.max("count")).scalar()),
    )
    peer_scores = scored.withColumns(
        {"of_peers": F.lit(True), "score": F.col("count") + F.col("reach")}
    )
    global_scores = scored.selectExpr("city_id", "false AS of_peers", "reach AS score")
    ranking_window = Window.partitionBy("of_peers", "home_state").orderBy(
        *ranking_order("score", "city_id")
    )
    return peer_scores.unionByName(
        global_scores.distinct(), allowMissingColumns=True
    ).select(
        "of_peers",
        "home_state",
        F.row_number().over(ranking_window).alias("position"),
        "city_id",
        "score",
    )
