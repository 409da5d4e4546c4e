"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from reelmart.scratch import Scratch, materialize

RFM_MEASURES = ("recency_days", "frequency", "spend")


def segment_customers(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a zero-based `segment` to each customer's RFM metrics; segment 0 has the lowest spend.

    Metrics are log-transformed and standardized so the walk-in account does not form its own
    cluster. K-means is fitted on all customers, with identical points deduplicated and weighted
    by count. The lowest-cost model of `num_runs` runs is used.
    """
    customers = materialize(customers)
    scaled_features = _standardize(
        customers, [log1p(greatest(name, lit(0))) for name in RFM_MEASURES]
    )
    with Scratch(customers.sparkSession) as scratch:
        point_counts = customers.groupBy(array(*scaled_features).alias("point")).count()
        vector = array_to_vector("point").alias("features")
        points = scratch.materialize(
            point_counts.select(vector, col("count").alias("weight"))
        )
        centroids = sorted(
            _fit_centroids(points, num_segments, num_runs),
            key=lambda centroid: centroid[::-1],
        )

    distances = array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    """Fit k-means centroids. With at most `k` points, the points themselves are optimal."""
    head_rows = points.head(k + 1)
    if len(head_rows) <= k:
        return [row.features.toArray().tolist() for row in head_rows] or [
            [0.0] * len(RFM_MEASURES)
        ]
    models = [
        KMeans(k=k, weightCol="weight", seed=seed, maxIter=100, tol=0.005).fit(points)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-9 else feature * 0.0
        for feature, (mean, stddev) in zip(features, stats)
    ]
