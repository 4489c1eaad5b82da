"""Segment customers by order frequency, spend and average discount."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import clamp
from orderlake.functions.money import Total
from orderlake.sources.workspace import materialize

FEATURES = ("log_orders", "log_revenue", "mean_discount")

# Cap applied to infinite log revenue for clustering; just above the log of the largest double.
_LARGEST_FEATURE = 710.0

# K-means has converged once no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.005


def customer_features(orders: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per customer. Sums are exact, so equal inputs give equal features."""
    discount_total = Total.of(clamp("discount", 0.0, 1.0))
    return orders.groupBy("customer_id").agg(
        F.log1p(F.count_distinct("order_id")).alias("log_orders"),
        F.log1p(Total.of("revenue").unrounded()).alias("log_revenue"),
        discount_total.mean(F.count("*"), places=18).alias("mean_discount"),
    )


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's features and k-means ``segment``, numbered by ascending spend."""
    customers = materialize(customer_features(orders))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    points = customers.withColumn("point", _standardize_features(customers))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=100, tol=_TOLERANCE)
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, mean_spend = _resolve_empty_clusters(
        points, fitted_centroids, num_segments
    )
    ranking = sorted(range(len(centroids)), key=mean_spend.__getitem__)
    segment = F.array_position(
        F.lit(ranking), _nearest_centroid(centroids)["cluster"]
    ).cast("int")
    return points.select(*customers.columns, segment.alias("segment"))


def _resolve_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> tuple[list[list[float]], list[float]]:
    """Return the centroids and mean log revenue of up to ``k`` non-empty clusters.

    Random initialization can leave a cluster empty. It is reseeded with the point farthest from its
    centroid, among clusters with multiple distinct points, and iteration resumes until convergence.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        clusters = sorted(
            points.groupBy(nearest["cluster"].alias("cluster"))
            .agg(
                F.array(
                    *(F.avg(F.col("point")[i]) for i in range(len(FEATURES)))
                ).alias("mean"),
                F.avg("log_revenue").alias("spend"),
                F.max(F.struct(nearest["distance"], "point")).alias("farthest"),
                (F.min("point") != F.max("point")).alias("divisible"),
            )
            .collect()
        )
        max_shift = max(math.dist(row.mean, centroids[row.cluster]) for row in clusters)
        seeds = [
            row.farthest for row in clusters if row.divisible and len(clusters) < k
        ]
        if not seeds and len(clusters) == len(centroids) and max_shift <= _TOLERANCE:
            return centroids, [row.spend for row in clusters]
        centroids = [row.mean for row in clusters] + (
            [max(seeds).point] if seeds else []
        )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the centroid nearest ``point``."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col("point")[i] - value, 2) for i, value in enumerate(centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _standardize_features(customers: DataFrame) -> Column:
    """Return an array of features scaled to mean 0 and variance 1; constant features become 0."""
    features = [F.least(name, F.lit(_LARGEST_FEATURE)) for name in FEATURES]
    stats = customers.agg(
        *(F.struct(F.min(x) < F.max(x), F.avg(x), F.stddev_pop(x)) for x in features)
    ).first()
    scaled = (
        (value - mean) / stddev if has_variance and stddev else F.lit(0.0)
        for value, (has_variance, mean, stddev) in zip(features, stats, strict=True)
    )
    # Merge points that differ only by floating-point error, as they can't get separate centroids.
    return F.array(*(F.round(value, 9) for value in scaled))
