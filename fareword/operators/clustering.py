"""K-means clustering that runs to convergence and guarantees non-empty clusters."""

from itertools import groupby

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareword.sources.scratch import checkpoint

_MAX_ITERATIONS = 1_000
_MAX_ATTEMPTS = 50


def k_means(df: DataFrame, features_col: str, k: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    ``features_col`` is a numeric array column. Each centroid is the mean of its rows, and each row
    is assigned to its nearest centroid. All ``k`` clusters are non-empty if there are at least
    ``k`` distinct points.
    """
    points = checkpoint(
        df.groupBy(features_col)
        .count()
        .select(array_to_vector(features_col).alias("features"), "count")
    )
    k = min(k, points.count())
    for attempt in range(_MAX_ATTEMPTS):
        centroids = _fit_centroids(points, k, seed + attempt)
        assigned = _assign_clusters(df, features_col, centroids)
        # Random initialization can produce an empty cluster, which KMeans doesn't report.
        means = _compute_cluster_means(assigned, features_col)
        if len(means) == k and np.allclose(means, centroids, rtol=1e-9, atol=1e-9):
            return assigned
    raise RuntimeError(f"found no {k} stable clusters in {_MAX_ATTEMPTS} attempts")


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    if k < 2:
        return [row.features.toArray().tolist() for row in points.take(k)]
    model = KMeans(
        k=k, weightCol="count", tol=1e-12, maxIter=_MAX_ITERATIONS, seed=seed
    ).fit(points)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _assign_clusters(
    df: DataFrame, features_col: str, centroids: list[list[float]]
) -> DataFrame:
    distances = F.array(
        *(_euclidean_distance(F.col(features_col), centroid) for centroid in centroids)
    )
    nearest_cluster = F.array_position("_distances", F.array_min("_distances")) - 1
    return (
        df.withColumn("_distances", distances.cast("array<double>"))
        .withColumns(
            {
                "cluster": nearest_cluster.cast("int"),
                "distance": F.array_min("_distances"),
            }
        )
        .drop("_distances")
    )


def _compute_cluster_means(assigned: DataFrame, features_col: str) -> list[list[float]]:
    feature_means = (
        assigned.select("cluster", F.posexplode(features_col))
        .groupBy("cluster", "pos")
        .avg("col")
    )
    by_cluster = groupby(sorted(feature_means.collect()), key=lambda row: row.cluster)
    return [[mean for *_, mean in rows] for _, rows in by_cluster]


def _euclidean_distance(point: Column, centroid: list[float]) -> Column:
    diffs = F.zip_with(point, F.lit(centroid), lambda x, y: x - y)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))
