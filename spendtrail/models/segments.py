"""Customer segmentation by ad engagement and purchase behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from spendtrail.functions.columns import fill_nulls_with_zero
from spendtrail.scratch import checkpoint

_FEATURES = ("impressions", "clicks", "order_count", "revenue_usd")


def customer_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customer profiles with k-means on log-transformed, standardised counts and revenue.

    Segments are numbered by descending size, with ties broken by lowest user id. No segment is empty as long as there
    are enough distinct points.
    """
    customers = checkpoint(
        profiles.select("user_id", *fill_nulls_with_zero(*_FEATURES))
    )
    log_features = [log1p(name) for name in _FEATURES]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if count == 0:
        return customers.withColumn("segment", lit(1))
    point = array(
        *(
            (feature - mean) / (stddev or 1.0)
            for feature, mean, stddev in zip(log_features, means, stddevs)
        )
    )
    points = checkpoint(
        customers.groupBy(point.alias("point"))
        .agg(F.count("*").alias("customers"), F.min("user_id").alias("least_user"))
        .sortWithinPartitions("least_user")
    )
    # If there are no more distinct points than segments, skip k-means and use each point as a centroid.
    centroids = [row.point for row in points.take(num_segments + 1)]
    if len(centroids) > num_segments:
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            weightCol="customers",
            seed=seed,
            maxIter=100,
            tol=2e-3,
        )
        model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, segments_by_size = _fill_empty_segments(points, centroids, num_segments)
    size_rank = array_position(lit(segments_by_size), col("segment")).cast("int")
    return _assign_nearest_centroid(
        customers.withColumn("point", point), centroids
    ).select("user_id", *_FEATURES, size_rank.alias("segment"))


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``segment`` and the squared ``distance`` to it."""
    distances = (
        sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    )
    return (
        points.withColumn("distances", array(*distances))
        .withColumn("distance", array_min("distances"))
        .withColumn("segment", array_position("distances", col("distance")).cast("int"))
    )


def _fill_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> tuple[list[list[float]], list[int]]:
    """Reseed empty clusters and return the final centroids and the segment ids in descending order of size.

    Each iteration reseeds one empty cluster with the point farthest from its assigned centroid.
    """
    while True:
        cluster_stats = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(
                F.sum("customers").alias("size"),
                F.min("least_user").alias("least_user"),
                F.max(struct("distance", "point")).alias("worst"),
            )
            .collect()
        )
        farthest = max(row.worst for row in cluster_stats)
        if len(cluster_stats) == num_segments or not farthest.distance > 0:
            return centroids, [
                row.segment
                for row in sorted(
                    cluster_stats, key=lambda row: (-row.size, row.least_user)
                )
            ]
        centroids = [
            *(centroids[row.segment - 1] for row in cluster_stats),
            farthest.point,
        ]
