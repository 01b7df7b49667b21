"""Cluster zones by their hourly pickup profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.storage import materialize, run_concurrently, write_table

_HOURS = range(24)
_KMEANS_RESTARTS = 3
_MOST_STARTS = 30
_ZONES_PER_TASK = 100_000


def build_hourly_profiles(trips: DataFrame, min_pickups: int) -> DataFrame:
    """Return each zone's pickup count, peak hour and ``profile``, its share of pickups in each of the 24 hours."""
    hourly_counts_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0))" for hour in _HOURS
    )
    return (
        trips.groupBy("pulocationid", F.expr("hour(pickup_time) AS hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("pickups"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .filter(F.col("pickups") >= min_pickups)
        .selectExpr(
            "pulocationid",
            "pickups",
            "int(array_position(counts, array_max(counts))) - 1 AS peak_hour",
            "transform(counts, n -> n / pickups) AS profile",
        )
    )


def _fit_best_kmeans(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Run k-means with several seeds and return the lowest-cost model that has no empty cluster."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, maxIter=500, tol=0.0, predictionCol="cluster"
        ).fit(features_df)

    for first_seed in range(0, _MOST_STARTS, _KMEANS_RESTARTS):
        seeds = range(first_seed, first_seed + _KMEANS_RESTARTS)
        models = run_concurrently(
            features_df.sparkSession, *[partial(fit, seed) for seed in seeds]
        )
        for candidate in sorted(models, key=lambda model: model.summary.trainingCost):
            if min(candidate.summary.clusterSizes) > 0:
                return candidate
    raise RuntimeError(
        f"each of {_MOST_STARTS} starts left one of the {clusters} clusters empty; ask for fewer"
    )


def cluster_zones(
    trips: DataFrame, path: str, clusters: int = 4, min_pickups: int = 20
) -> DataFrame:
    """Assign a ``cluster`` to each zone with at least ``min_pickups`` and write the cluster centroids to ``path``."""
    profiles_df = materialize(build_hourly_profiles(trips, min_pickups))
    num_zones, num_distinct_profiles = profiles_df.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    if num_distinct_profiles < 2:
        clustered_df = profiles_df.withColumn("cluster", F.lit(0))
    else:
        # K-means initialization depends on partitioning and row order, so make both deterministic.
        features_df = (
            profiles_df.repartition(num_zones // _ZONES_PER_TASK + 1, "pulocationid")
            .sortWithinPartitions("pulocationid")
            .withColumn("features", array_to_vector("profile"))
        )
        clustered_df = _fit_best_kmeans(
            features_df, min(clusters, num_distinct_profiles)
        ).transform(features_df)
    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    write_table(
        clustered_df.groupBy("cluster").agg(
            F.expr("count(*) AS zones"), F.expr(f"array({centroid_sql}) AS profile")
        ),
        path,
    )
    return clustered_df.select("pulocationid", "pickups", "peak_hour", "cluster")
