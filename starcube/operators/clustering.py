"""K-means clustering with restarts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.scratch import materialize


def assign_clusters(points: DataFrame, k: int, restarts: int = 3) -> DataFrame:
    """Add ``cluster_id`` and ``centre_distance``, the distance from a point's ``vector`` to its cluster centroid.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the lowest-cost model is used.
    """
    points = materialize(points, "points")
    if points.isEmpty():
        return points.selectExpr(
            "*", "int(NULL) AS cluster_id", "double(NULL) AS centre_distance"
        )
    # Round so that vectors differing only by floating-point error stay in the same cluster.
    features = points.withColumn(
        "features",
        array_to_vector(F.transform("vector", lambda value: F.round(value, 12))),
    )
    k_means = KMeans(k=k, predictionCol="cluster_id", initSteps=k, maxIter=100)
    models = (k_means.setSeed(seed).fit(features) for seed in range(restarts))
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    centroids = predictions.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("centre")
    )
    squared_diffs = "zip_with(vector, centre, (a, b) -> (a - b) * (a - b))"
    return predictions.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *points.columns,
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS centre_distance",
    )
