"""Deterministic k-means on a DataFrame.

MLlib seeds its centroids per partition, so its result depends on the file layout, and it may leave
a cluster empty. This implementation uses farthest-first initialisation and reseeds empty clusters.
The points stay distributed; only the ``k`` centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.scratch import materialize

Centroid = tuple[float, ...]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    output_col: str,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add a zero-based cluster id, assigned in ascending centroid order.

    Runs Lloyd's algorithm until no centroid moves by more than ``tolerance``. The result has fewer
    than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    points = materialize(points)
    centroids: list[Centroid] = []
    while True:
        centroids = _add_farthest_centroids(points, features, centroids, k)
        if not centroids:
            return points.withColumn(output_col, F.lit(0))
        means = _compute_cluster_means(points, features, centroids)
        if (
            len(means) == len(centroids)
            and _max_centroid_shift(centroids, means) <= tolerance
        ):
            cluster_ids = F.lit(
                [sorted(centroids).index(centroid) for centroid in centroids]
            )
            return points.withColumn(
                output_col, cluster_ids[_nearest_centroid(features, centroids)["index"]]
            )
        centroids = means


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``index``."""
    # One array literal, rather than many scalars, lets every iteration reuse the generated code.
    centroid_array = F.lit([list(centroid) for centroid in centroids])
    point = F.array(*features)

    def compute_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda x, c: (x - c) * (x - c))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(F.transform(centroid_array, compute_distance))


def _add_farthest_centroids(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid], k: int
) -> list[Centroid]:
    """Add the point farthest from its nearest centroid until there are ``k`` or none remain."""
    centroids = list(centroids)
    while len(centroids) < k:
        distance = (
            _nearest_centroid(features, centroids)["distance"]
            if centroids
            else F.lit(1.0)
        )
        farthest = (
            points.filter(distance > 0)
            .orderBy(distance.desc(), *features)
            .select(*features)
            .first()
        )
        if farthest is None:
            break
        centroids.append(tuple(farthest))
    return centroids


def _compute_cluster_means(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> list[Centroid]:
    """Return the mean of each non-empty cluster, using decimals so sums are order-independent."""
    means = [
        F.avg(F.col(feature).cast("decimal(34,12)")).cast("double")
        for feature in features
    ]
    clusters = (
        points.groupBy(_nearest_centroid(features, centroids)["index"])
        .agg(*means)
        .collect()
    )
    return [tuple(cluster[1:]) for cluster in sorted(clusters)]


def _max_centroid_shift(before: Sequence[Centroid], after: Sequence[Centroid]) -> float:
    return max(abs(x - y) for old, new in zip(before, after) for x, y in zip(old, new))
