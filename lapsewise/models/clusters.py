"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.functions.columns import array_literal, alias_columns
from lapsewise.sources.storage import materialize, create_small_df

Centroids = list[list[float]]

FEATURE_EXPRESSIONS = {
    "recency": "log1p(days_since_last_order)",
    "frequency": "log1p(total_orders)",
    "spending": "log1p(greatest(double(lifetime_sales), 0))",
}
CUSTOMER_COLUMNS = (
    "customer_id",
    "days_since_last_order",
    "total_orders",
    "lifetime_sales",
    "churn_risk_band",
)
_CENTROID_SCHEMA = "cluster_id int, coordinate string, centre double, mean double, standard_deviation double"


class ClusteringResult(NamedTuple):
    """Customers with their ``cluster_id``, and the standardised centroids with their scaling parameters."""

    customers: DataFrame
    centres: DataFrame


def behavior_clusters(
    risk_scores: DataFrame, k: int = 5, seed: int = 0
) -> ClusteringResult:
    """Run k-means on the standardised features and number the clusters from most to least recently active."""
    customers = materialize(risk_scores.selectExpr(*CUSTOMER_COLUMNS))
    stats_exprs = (
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0D))"
        for expr in FEATURE_EXPRESSIONS.values()
    )
    customer_count, *feature_stats = customers.selectExpr(
        "count(*)", *stats_exprs
    ).first()
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(FEATURE_EXPRESSIONS.values(), feature_stats)
    ]
    points = customers.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")

    centroids = [[0.0] * len(FEATURE_EXPRESSIONS)]
    if customer_count > 1:
        vectors = points.select(array_to_vector(F.col("point")).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, clusters = _reseed_empty_clusters(points, centroids, k)

    indices_by_recency = [
        cluster.nearest
        for cluster in sorted(clusters, key=lambda cluster: cluster.silence)
    ]
    centroid_rows = [
        (cluster_id, name, value, mean, stddev)
        for cluster_id, centroid_index in enumerate(indices_by_recency, start=1)
        for name, value, (mean, stddev) in zip(
            FEATURE_EXPRESSIONS, centroids[centroid_index], feature_stats
        )
    ]
    assignments = _assign_nearest_centroid(points, centroids).withColumn(
        "ranked", array_literal(indices_by_recency, "int")
    )
    return ClusteringResult(
        assignments.selectExpr(
            *CUSTOMER_COLUMNS, "int(array_position(ranked, nearest)) AS cluster_id"
        ),
        create_small_df(risk_scores.sparkSession, centroid_rows, _CENTROID_SCHEMA),
    )


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(c)
        )
        for c in centroids
    )
    return points.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) - 1 AS nearest",
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, list[Row]]:
    """Split the cluster with the largest squared error until ``k`` clusters are non-empty or none can be split."""
    aggregates = alias_columns(
        silence="avg(days_since_last_order)",
        least="min(point)",
        greatest="max(point)",
        spread="sum(distance)",
    )
    while True:
        clusters = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("nearest")
            .agg(*aggregates)
            .collect()
        )
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) >= k or not splittable:
            return centroids, clusters
        cluster_to_split = max(splittable, key=lambda cluster: cluster.spread)
        other_centroids = [
            centroids[cluster.nearest]
            for cluster in clusters
            if cluster is not cluster_to_split
        ]
        centroids = [
            *other_centroids,
            cluster_to_split.least,
            cluster_to_split.greatest,
        ]
