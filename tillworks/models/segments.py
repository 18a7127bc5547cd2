"""Behavioural customer segmentation using k-means on the feature table."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import run_concurrently
from tillworks.storage.scratch import materialise
from tillworks.storage.tables import Table

_FEATURE_EXPRS = (
    "log1p(total_orders)",
    "log1p(greatest(total_spend_usd, 0))",
    "return_rate",
    "double(days_since_last_order)",
    "log1p(coalesce(sessions_count, 0))",
)

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_customers(
    customer_features: DataFrame, num_segments: int, model_table: Table
) -> DataFrame:
    """Fit `num_segments` clusters, store the scaling and centroids, and assign every customer."""
    customers = materialise(customer_features, "features")
    means, stddevs = customers.agg(
        F.array(*[F.expr(f"avg({expr})") for expr in _FEATURE_EXPRS]),
        F.array(
            *[
                F.expr(f"if(min({expr}) < max({expr}), stddev_pop({expr}), 0)")
                for expr in _FEATURE_EXPRS
            ]
        ),
    ).first()
    points = customers.select(_standardise_features(means, stddevs).alias("point"))
    centroids = _fit_centroids(points, num_segments) or [[0.0] * len(_FEATURE_EXPRS)]

    columns = [F.lit(means).cast("array<double>"), F.lit(stddevs), F.lit(centroids)]
    model_params = model_table.spark.range(1, numPartitions=1).select(*columns)
    return assign_segments(
        customers, model_table.replace(model_params.toDF("means", "spreads", "centres"))
    )


def assign_segments(customer_features: DataFrame, model_table: Table) -> DataFrame:
    """Return the standardised `features` and nearest `segment` for new or existing customers."""
    means, stddevs, centroids = model_table.read().first()
    features = _standardise_features(means, stddevs).alias("features")
    scaled = customer_features.select("customer_id", features)
    values = [F.get("features", i) for i in range(len(means))]

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(value - coord, 2)
            for value, coord in zip(values, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return scaled.withColumn("segment", nearest.cast("int"))


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    stats = zip(_FEATURE_EXPRS, means, stddevs, strict=True)
    return F.array(
        *[
            (F.expr(expr) - mean) / std if std else F.lit(0.0)
            for expr, mean, std in stats
        ]
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    # MLlib fails with fewer distinct points than clusters; each point is then its own centroid.
    distinct_points = points.distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(row.point for row in distinct_points)
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(vectors)

    models = run_concurrently(points.sparkSession, fit_kmeans, _SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
