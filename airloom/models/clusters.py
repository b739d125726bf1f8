"""Cluster cities by their normalized daily AQI profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.features.calendar import with_local_time
from airloom.functions.numeric import round_half_up
from airloom.operators.frames import create_literal_df
from airloom.schemas import DOUBLES, INT, LONG, record
from airloom.session import materialize
from airloom.sources.tables import get_readings_with_aqi

CLUSTERS = 4
HOURS_PER_DAY = 24

_CENTROID_SCHEMA = record(cluster=INT, prediction=INT, n_cities=LONG, centre=DOUBLES)
# Profiles that differ only by floating-point noise must compare equal.
_PROFILE_DECIMALS = 12
# Run Lloyd's algorithm to convergence so that each city is assigned to its nearest centroid.
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000
_SEEDS = range(10)


def daily_profiles(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's mean AQI by local hour, normalized by the average of those means.

    Only cities with data for all 24 hours and a positive average are included.
    """
    hourly_stats = (
        with_local_time(get_readings_with_aqi(readings), cities)
        .groupBy("city", "local_hour")
        .agg(F.count("*").alias("n"), F.avg("aqi").alias("aqi"))
    )
    city_stats = hourly_stats.groupBy("city").agg(
        F.sum("n").alias("n_readings"),
        F.avg("aqi").alias("level"),
        F.sort_array(F.collect_list(F.struct("local_hour", "aqi")))["aqi"].alias(
            "means"
        ),
    )
    profile = F.transform(
        "means", lambda mean: round_half_up(mean / F.col("level"), _PROFILE_DECIMALS)
    )
    return city_stats.filter(
        (F.array_size("means") == HOURS_PER_DAY) & (F.col("level") > 0)
    ).select("city", "n_readings", profile.alias("profile"))


def cluster_cities(
    readings: DataFrame, cities: DataFrame, folder: str, max_clusters: int = CLUSTERS
) -> DataFrame:
    """Run k-means and return each city's ``cluster`` and ``distance`` from its centroid.

    Clusters are numbered by their alphabetically first city. Centroids are written to ``folder``.
    """
    profiles = materialize(daily_profiles(readings, cities), "daily-profiles")
    n_clusters = profiles.select("profile").distinct().limit(max_clusters).count()
    for seed in _SEEDS:
        assignments = _assign_clusters(profiles, n_clusters, seed)
        centroids = _compute_centroids(assignments)
        if len(centroids) == n_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {n_clusters} clusters empty with every seed."
        )

    centroids_df = create_literal_df(readings.sparkSession, centroids, _CENTROID_SCHEMA)
    centroids_df.drop("prediction").write.parquet(f"{folder}/centres")
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids_df), "prediction").select(
        "city", "n_readings", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if n_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=n_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    return k_means.fit(vectors).transform(vectors)


def _compute_centroids(assignments: DataFrame) -> list[dict]:
    """Return one centroid record per non-empty cluster, sorted by alphabetically first city."""
    means = [F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    centroids_df = assignments.groupBy("prediction").agg(
        F.min("city").alias("first_city"),
        F.count("*").alias("n_cities"),
        F.array(*means).alias("centre"),
    )
    sorted_rows = sorted(centroids_df.collect(), key=lambda row: row.first_city)
    return [
        {"cluster": cluster_id, **row.asDict()}
        for cluster_id, row in enumerate(sorted_rows)
    ]
