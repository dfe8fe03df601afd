"""Cluster users by travel frequency, distance and speed using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.scratch import materialize

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ["n_days", "median_km", "median_top_kmh"]
_MAX_FIT_ATTEMPTS = 5


def user_mobility_clusters(user_days: DataFrame, k: int = 5) -> DataFrame:
    """Return each travelling user's day count, median distance, median top speed and ``cluster_no``.

    The three features are log-transformed and standardised before clustering. Clusters are
    numbered from 1 (least mobile) in ascending order of the sum of their centroid coordinates.
    """
    users = (
        user_days.dropna(subset=[*USER_DAY_KEYS, "distance_km"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_days"),
            F.median("distance_km").alias("median_km"),
            F.median("max_speed_kmh").alias("median_top_kmh"),
        )
    )
    users = materialize(users, "user-traits")
    n_users, *feature_stats = users.agg(
        F.count("*"), *map(_log_feature_stats, _FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        (F.log1p(feature) - stats.mean) / stats.deviation
        for feature, stats in zip(_FEATURE_COLUMNS, feature_stats)
        if stats.varies
    ]
    if not scaled_features:
        return users.withColumn("cluster_no", F.lit(1))

    vectors = users.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = _fit_kmeans(vectors, k, total_cost=n_users * len(scaled_features))
    mobility_scores = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(mobility_scores)), key=mobility_scores.__getitem__)
    cluster_no = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return model.transform(vectors).select(
        *users.columns, cluster_no.alias("cluster_no")
    )


def _log_feature_stats(trait: str) -> Column:
    return F.struct(
        F.avg(F.log1p(trait)).alias("mean"),
        F.stddev_pop(F.log1p(trait)).alias("deviation"),
        (F.min(F.log1p(trait)) < F.max(F.log1p(trait))).alias("varies"),
    )


def _fit_kmeans(vectors: DataFrame, k: int, total_cost: float) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty or most variance is unexplained."""
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        if model.summary.trainingCost <= total_cost / 2 and all(
            model.summary.clusterSizes
        ):
            return model
        models.append(model)
    logger.warning(
        "The users do not fall into %d clear types; using the best of %d attempts",
        k,
        _MAX_FIT_ATTEMPTS,
    )
    return min(models, key=lambda candidate: candidate.summary.trainingCost)
