"""Deterministic k-means whose result depends only on the set of input points.

MLlib's implementation samples initial centroids per partition and may leave a cluster empty, so the same table can
produce different clusters across runs.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]


def kmeans(
    points: DataFrame,
    vector_col: str,
    k: int,
    min_stable_ratio: float = 0.99,
    max_iter: int = 200,
) -> DataFrame:
    """Add each point's `cluster_id` and its Euclidean `distance` from the cluster mean.

    All `k` clusters are used if there are at least `k` distinct vectors. Iteration stops once the fraction of points
    nearest to their own cluster's mean reaches `min_stable_ratio`. Each iteration runs one aggregation over `points`,
    so it should be materialized.
    """
    n_points = points.count()
    centroids = _add_farthest_centroids(points, vector_col, [], k)
    means, _ = _update_centroids(points, vector_col, centroids, centroids)
    for _ in range(max_iter):
        candidates = (
            means
            if len(means) == len(centroids)
            else _add_farthest_centroids(points, vector_col, means, k)
        )
        next_means, n_reassigned = _update_centroids(
            points, vector_col, candidates, centroids
        )
        if candidates is means and n_reassigned <= (1 - min_stable_ratio) * n_points:
            break
        centroids, means = candidates, next_means
    else:
        raise RuntimeError(f"k-means did not settle in {max_iter} passes")

    clustered = points.withColumn(
        "cluster_id", _nearest_centroid(vector_col, centroids)
    )
    return clustered.withColumn(
        "distance", F.sqrt(F.get(_squared_distances(vector_col, means), "cluster_id"))
    )


def _update_centroids(
    points: DataFrame, vector_col: str, centroids: Centroids, previous: Centroids
) -> tuple[Centroids, int]:
    """Assign points to `centroids`; return the non-empty clusters' means and the number reassigned since `previous`."""
    if not centroids:
        return [], 0
    # Sum as decimals, because floating-point sums depend on row order.
    sums = [
        f"sum(CAST({vector_col}[{axis}] AS decimal(38, 20)))"
        for axis in range(len(centroids[0]))
    ]
    clusters = (
        points.select(
            vector_col,
            _nearest_centroid(vector_col, centroids).alias("now"),
            _nearest_centroid(vector_col, previous).alias("before"),
        )
        .groupBy("now")
        .agg(
            F.count("*"),
            F.expr("count_if(now != before)"),
            F.expr(f"array({', '.join(sums)})"),
        )
        .collect()
    )
    means = [
        [float(total / size) for total in totals]
        for _, size, _, totals in sorted(clusters)
    ]
    return means, sum(n_reassigned for _, _, n_reassigned, _ in clusters)


def _add_farthest_centroids(
    points: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids by farthest-first traversal until there are `k` (Gonzalez, 1985)."""
    centroids = list(centroids)
    while len(centroids) < k:
        min_sq_distance = F.coalesce(
            F.array_min(_squared_distances(vector_col, centroids)), F.lit(1.0)
        ).alias("gap")
        farthest = (
            points.select(min_sq_distance, vector_col)
            .orderBy(F.desc("gap"), F.desc(vector_col))
            .first()
        )
        if farthest is None or farthest.gap == 0:
            break
        centroids.append(farthest[vector_col])
    return centroids


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    distances = _squared_distances(vector_col, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(vector_col: str, centroids: Centroids) -> Column:
    """Return the squared distance to each centroid. A single array literal lets iterations reuse generated code."""
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    squares = f"zip_with({vector_col}, centre, (x, c) -> (x - c) * (x - c))"
    return F.expr(
        f"transform({centroids_sql}, centre -> aggregate({squares}, 0D, (total, square) -> total + square))"
    )
