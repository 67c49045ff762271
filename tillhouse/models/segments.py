"""Segment merchants by their distribution of purchases over the hours of the day."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import HOURS_PER_DAY, utc_hour
from tillhouse.functions.hours import by_hour
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import filter_not_null


class Segmentation(NamedTuple):
    """The result of :func:`segment_by_hours`."""

    merchants: DataFrame
    """``merchant_id``, ``tx_count``, ``segment`` and the ``distance`` to the segment's centroid."""
    segments: DataFrame
    """``segment``, ``merchant_count`` and the ``mean_profile`` of 24 hourly shares."""


def segment_by_hours(
    transactions: DataFrame, k: int = 6, min_purchases: int = 20, seed: int = 0
) -> Segmentation:
    """Cluster merchants into at most ``k`` segments using k-means on purchase shares per UTC hour.

    Merchants with fewer than ``min_purchases`` have no reliable profile and get a null segment.
    """
    profiles = materialize(
        _build_hourly_profiles(transactions, min_purchases), "hour-profiles"
    )
    assignments = _cluster_profiles(filter_not_null(profiles, "profile"), k, seed)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    segments = assignments.groupBy("segment").agg(
        F.count("*").alias("merchant_count"), mean_profile.alias("mean_profile")
    )
    segments = materialize(segments, "segments")

    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: segments has at most k rows.
    segmented = assignments.join(F.broadcast(segments), "segment").select(
        "merchant_id", "tx_count", "segment", distance.alias("distance")
    )
    unsegmented = profiles.filter(F.isnull("profile")).select("merchant_id", "tx_count")
    return Segmentation(
        segmented.unionByName(unsegmented, allowMissingColumns=True), segments
    )


def _build_hourly_profiles(transactions: DataFrame, min_purchases: int) -> DataFrame:
    shares = F.transform("counts", lambda count: count / F.col("tx_count"))
    return (
        filter_not_null(transactions, "merchant_id", "purchase_date")
        .groupBy("merchant_id", utc_hour("purchase_date").alias("hour"))
        .count()
        .groupBy("merchant_id")
        .agg(F.sum("count").alias("tx_count"), by_hour("hour", "count").alias("counts"))
        .select(
            "merchant_id",
            "tx_count",
            F.when(F.col("tx_count") >= min_purchases, shares).alias("profile"),
        )
    )


def _cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(
        k=k, seed=seed, maxIter=50, tol=1e-3, solver="row", predictionCol="segment"
    )
    return k_means.fit(features).transform(features)
