"""Infer each employee's shift pattern by clustering their entry times."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import HOUR, slot_of_day
from gatehouse.operators.swipes import is_entry
from gatehouse.sources.scratch import materialize

_HOURS = range(24)
_PROFILES_PER_TASK = 20_000


def shift_patterns(
    valid: DataFrame, clusters: int = 4, min_entries: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster employees by the fraction of their entries in each UTC hour; return `entries`, `cluster_no` and `distance`.

    K-means runs with several seeds and the lowest-cost model is kept. Profiles are first partitioned and sorted by
    employee, so the result does not depend on row order. `distance` is the Euclidean distance to the cluster centroid.
    """
    entry_hour = slot_of_day("ts", HOUR)
    hourly_fractions = F.array(
        *[F.count_if(entry_hour == hour) / F.count("*") for hour in _HOURS]
    )
    all_profiles = (
        valid.where(is_entry())
        .groupBy("employee_id")
        .agg(F.count("*").alias("entries"), hourly_fractions.alias("profile"))
    )
    profiles = materialize(
        all_profiles.where(F.col("entries") >= min_entries), "profiles"
    )
    clusters = profiles.select("profile").distinct().limit(clusters).count()
    assignments = (
        _cluster_with_k_means(profiles, clusters, restarts)
        if clusters > 1
        else profiles.withColumn("cluster_no", F.lit(0))
    )

    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
        "centre"
    )
    centroids = F.broadcast(
        assignments.groupBy("cluster_no").agg(mean_profile)
    )  # one row per cluster
    squared_distance = sum(
        F.pow(F.col("profile")[hour] - F.col("centre")[hour], 2) for hour in _HOURS
    )
    return assignments.join(centroids, "cluster_no").select(
        "employee_id",
        "entries",
        "cluster_no",
        F.sqrt(squared_distance).alias("distance"),
    )


def _cluster_with_k_means(
    profiles: DataFrame, clusters: int, restarts: int
) -> DataFrame:
    profile_count = profiles.count()
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    num_partitions = profile_count // _PROFILES_PER_TASK + 1
    training_df = features_df.repartition(
        num_partitions, "employee_id"
    ).sortWithinPartitions("employee_id")
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=50, predictionCol="cluster_no")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, training_df) for estimator in estimators],
    )
    # Round the cost so that floating-point summation order cannot break ties between equivalent models.
    return min(
        models, key=lambda model: round(model.summary.trainingCost / profile_count, 9)
    ).transform(features_df)
