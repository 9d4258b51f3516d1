"""Shared k-means clustering helper for the models in this package."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

FEATURES_COL = "_features"
CLUSTER_COL = "_cluster"


def fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_restarts: int, iterations: int
) -> KMeansModel:
    """Fit k-means on ``FEATURES_COL`` with multiple seeds and return the model with the lowest training cost."""
    features_df = features_df.select(FEATURES_COL).persist()
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=iterations,
        tol=1e-3,
        solver="row",
        featuresCol=FEATURES_COL,
        predictionCol=CLUSTER_COL,
    )
    try:
        models = [
            kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_restarts)
        ]
    finally:
        features_df.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)
