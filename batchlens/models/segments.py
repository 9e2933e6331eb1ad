"""Cluster subscribers by their hourly activity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.times import hour_of_day
from batchlens.sources.scratch import materialize


def activity_profiles(pings: DataFrame, min_pings: int = 20) -> DataFrame:
    """Return ``(imsi, pings, profile)`` with the fraction of distinct ping times in each hour."""
    hourly_shares = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(24)
    )
    return (
        pings.select("imsi", "ts")
        .distinct()
        .withColumn("hour", hour_of_day("ts"))
        .groupBy("imsi")
        .agg(F.count("*").alias("pings"), F.expr(f"array({hourly_shares}) AS profile"))
        .where(F.col("pings") >= min_pings)
    )


def subscriber_segments(
    pings: DataFrame, num_segments: int = 4, min_pings: int = 20, num_runs: int = 3
) -> DataFrame:
    """Cluster activity profiles with k-means and return ``(imsi, pings, segment)``.

    A single run often converges to a poor local optimum, so the lowest-cost model from several
    seeded runs is used.
    """
    profiles_differ = F.expr("min(xxhash64(profile)) < max(xxhash64(profile))")
    profiles = materialize(activity_profiles(pings, min_pings), differ=profiles_differ)
    if not profiles.metrics["differ"]:
        return profiles.frame.selectExpr("imsi", "pings", "0 AS segment")
    features = profiles.frame.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(
            k=num_segments, seed=seed, initSteps=3, maxIter=100, predictionCol="segment"
        ).fit(features)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("imsi", "pings", "segment")
