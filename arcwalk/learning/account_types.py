"""Account clustering by in-degree (followers) and out-degree (accounts followed)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, log1p, struct

from arcwalk.operators.degrees import SIDES
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import SizedFrame, materialize

Point = tuple[float, float]


def cluster_by_degree(
    degrees: DataFrame, k: int = 5, *, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id``, ``center_in`` and ``center_out`` to a degree table using k-means on ``ln(1 + degree)``.

    The model is fitted on distinct degree pairs weighted by vertex count, which gives the same objective on a
    table that grows much more slowly than the graph. Cluster ids follow the sort order of the centers.
    """
    degrees_df = materialize(degrees).frame
    points = materialize(
        degrees_df.groupBy(*SIDES)
        .count()
        .select(_log_degree_features().alias("point"), "count")
    )
    if points.rows <= k:
        centers = [tuple(row["point"]) for row in points.frame.take(k)] or [(0.0, 0.0)]
    else:
        centers = _fit_kmeans(points, k, restarts, seed)
    return degrees_df.select(
        "*", _nearest_center(_log_degree_features(), sorted(centers)).alias("nearest")
    ).select(
        *degrees_df.columns,
        "nearest.cluster_id",
        "nearest.center_in",
        "nearest.center_out",
    )


def _log_degree_features() -> Column:
    return array(*(log1p(degree_col) for degree_col in SIDES))


def _fit_kmeans(points: SizedFrame, k: int, restarts: int, seed: int) -> list[Point]:
    """Return the centers of the lowest-cost run, reseeding empty clusters at the point farthest from any center."""
    features = points.frame.select(array_to_vector("point").alias("features"), "count")

    def fit_model(run_seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="count", maxIter=200, tol=1e-6, seed=run_seed).fit(
            features
        )

    models = run_concurrently(
        features.sparkSession,
        *(partial(fit_model, seed + attempt) for attempt in range(restarts)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [
        tuple(center.tolist())
        for center, size in zip(
            best_model.clusterCenters(), best_model.summary.clusterSizes
        )
        if size
    ]
    while len(centers) < k:
        farthest = points.frame.orderBy(
            _nearest_center(col("point"), centers)["distance"].desc(), "point"
        ).first()
        centers.append(tuple(farthest["point"]))
    return centers


def _nearest_center(point: Column, centers: list[Point]) -> Column:
    candidates = [
        struct(
            hypot(point[0] - center_in, point[1] - center_out).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
            lit(center_in).alias("center_in"),
            lit(center_out).alias("center_out"),
        )
        for cluster_id, (center_in, center_out) in enumerate(centers)
    ]
    return array_min(array(*candidates))
