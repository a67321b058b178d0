"""K-means segmentation of users by the characteristics of their friend networks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import DAYS_PER_YEAR
from kithgraph.operators.ages import known_ages
from kithgraph.operators.graph import Graph
from kithgraph.operators.triangles import clustering
from kithgraph.sources.scratch import materialize_with_count

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def segment_users(
    graph: Graph,
    profiles: DataFrame,
    as_of: date,
    segment_count: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster the users who have a friend of known age, assigning each a zero-based ``segment``.

    The features are ``log(friend_count)``, ``clustering`` and ``mean_friend_age``, each
    standardized to zero mean and unit variance.
    """
    friend_ages = graph.attach(graph.ties, known_ages(profiles, as_of), "friend_id")
    mean_ages = friend_ages.groupBy("user_id").agg(
        (F.avg("age_days") / DAYS_PER_YEAR).alias("mean_friend_age")
    )
    graph_features = clustering(graph).select("user_id", "friend_count", "clustering")
    users, user_count = materialize_with_count(
        graph_features.join(mean_ages, "user_id")
    )
    if user_count <= 1:
        return users.withColumn("segment", F.lit(0))

    features = [F.log("friend_count"), F.col("clustering"), F.col("mean_friend_age")]
    moments = users.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    points = users.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=segment_count, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    )
    return kmeans.fit(points).transform(points).drop("features")
