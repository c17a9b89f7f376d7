"""Cluster pathways by attendance and interpreter use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log,
    stddev_pop,
    struct,
)

from linguapath.columns import CONTACT_ID
from linguapath.folders import table_path
from linguapath.functions.conditions import indicator, missed, needed_interpreter
from linguapath.operators.populations import get_current_contacts
from linguapath.operators.rows import drop_null_rows
from linguapath.session import run_concurrently
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

PROFILE_FEATURES = ("booked", "missed_share", "interpreter_share")

# k-means only converges to a local optimum, so keep the lowest-cost model of several restarts.
NUM_RESTARTS = 4


def engagement_clusters(
    spark: SparkSession, source: str, target: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster pathways by appointment count, missed share and interpreter share.

    Clusters are fitted with k-means and numbered in ascending order of appointment count.
    """
    with staging(spark) as stage:
        profiles = stage(build_engagement_profiles(Sources(spark, source)))
        scaled_cols = _standardise_features(profiles)
        features = array_to_vector(array(*scaled_cols))
        # Random initialisation samples points by position, so sort to keep runs reproducible.
        profile_counts = (
            profiles.groupBy(*PROFILE_FEATURES).count().orderBy(*PROFILE_FEATURES)
        )
        points = stage(profile_counts.withColumn("features", features))
        clustered = profiles.withColumn(
            "cluster", _nearest_centroid(scaled_cols, _fit_centroids(points, clusters))
        )
        return materialize_table(
            clustered, table_path(spark, target, "engagement_clusters")
        )


def build_engagement_profiles(src: Sources) -> DataFrame:
    """Return each pathway's appointment count and the shares missed and needing an interpreter."""
    return (
        drop_null_rows(get_current_contacts(src), "pathway_id", CONTACT_ID)
        .groupBy("pathway_id", CONTACT_ID)
        .agg(
            F.max(indicator(missed())).alias("missed"),
            F.max(indicator(needed_interpreter())).alias("interpreted"),
        )
        .groupBy("pathway_id")
        .agg(
            count("*").alias("booked"),
            avg("missed").alias("missed_share"),
            avg("interpreted").alias("interpreter_share"),
        )
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return feature columns scaled to zero mean and unit variance; constant features become 0."""
    feature_cols = [log("booked"), F.col("missed_share"), F.col("interpreter_share")]
    moments = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in feature_cols)
    ).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, moments)
    ]


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return sorted weighted k-means centroids, or the sorted points if there are at most ``k``."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, weightCol="count", seed=seed).fit(points)

    centroids = [point.features for point in points.take(k + 1)]
    if len(centroids) > k:
        models = run_concurrently(points.sparkSession, fit, range(NUM_RESTARTS))
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return sorted(list(map(float, centroid)) for centroid in centroids)


def _nearest_centroid(
    feature_cols: list[Column], centroids: list[list[float]]
) -> Column:
    squared_distances = [
        sum((col - coord) ** 2 for col, coord in zip(feature_cols, centroid))
        for centroid in centroids
    ]
    distances = array(*squared_distances).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
