"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import to_scaled
from tallyframe.plans.sales import facts
from tallyframe.sources.workspace import staged

RFM_COLUMNS = ("recency_days", "orders", "revenue")

# Task completion order affects the last digits of a mean, so round for reproducibility.
COORDINATE_PLACES = 7

# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 2e-3


def customer_segments(
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    num_segments: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Return each customer's recency, orders and revenue up to `as_of`, and k-means `segment`.

    Features are log-transformed and standardized so that a few very large customers do not
    dominate the clustering. Segment 1 has the highest mean revenue.
    """
    sales = facts.order_sales(orders.filter(F.col("order_date") <= as_of), items)
    rfm_df = staged(
        facts.customer_sales(sales).select(
            "customer_id",
            F.datediff(F.lit(as_of), "last_order").alias("recency_days"),
            "orders",
            "revenue",
        )
    )
    features = _standardize_features(rfm_df)
    if not features:
        return rfm_df.withColumn("segment", F.lit(1))
    cluster = _nearest_centroid(
        features, _fit_centroids(rfm_df, features, num_segments, seed)
    )
    clustered_df = rfm_df.withColumn("cluster", cluster)
    cluster_revenues = (
        clustered_df.groupBy("cluster").agg(F.avg("revenue").alias("mean")).collect()
    )
    cluster_revenues.sort(key=lambda row: (-row["mean"], row["cluster"]))
    segment = F.array_position(
        F.lit([row["cluster"] for row in cluster_revenues]), F.col("cluster")
    )
    return clustered_df.select(*rfm_df.columns, segment.cast("int").alias("segment"))


def _standardize_features(rfm_df: DataFrame) -> list[Column]:
    """Return z-score expressions for the log-transformed RFM columns, omitting constant ones."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = rfm_df.agg(
        *[F.array(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    features = []
    for value, feature_stats in zip(log_features, stats, strict=True):
        mean, stddev = (round(stat or 0.0, COORDINATE_PLACES) for stat in feature_stats)
        if stddev:
            features.append((value - mean) / stddev)
    return features


def _fit_centroids(
    rfm_df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids with Lloyd's algorithm, using one aggregation per iteration.

    The initial centroids are the distinct points with the lowest seeded customer id hashes.
    Coordinates are summed as scaled integers, so the result does not depend on partitioning.
    """
    names = [f"x{axis}" for axis in range(len(features))]
    points = staged(rfm_df.select("customer_id", *features).toDF("customer_id", *names))
    hashed_points = points.groupBy(*names).agg(
        F.min(F.xxhash64(F.lit(seed), "customer_id")).alias("lot")
    )
    centroids = [
        list(row) for row in hashed_points.orderBy("lot").limit(k).drop("lot").collect()
    ]
    coords = [F.col(name) for name in names]
    means = [
        F.sum(to_scaled(x, COORDINATE_PLACES)) / F.count("*") / 10**COORDINATE_PLACES
        for x in coords
    ]
    while True:
        cluster_means = dict(
            points.groupBy(_nearest_centroid(coords, centroids))
            .agg(F.array(*means))
            .collect()
        )
        new_centroids = [
            cluster_means.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids, 1)
        ]
        if max(map(math.dist, centroids, new_centroids)) <= CONVERGENCE_TOLERANCE:
            return new_centroids
        centroids = new_centroids


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = F.array(
        *[
            sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        ]
    )
    return F.array_position(squared_distances, F.array_min(squared_distances)).cast(
        "int"
    )
