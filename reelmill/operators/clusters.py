"""User segmentation by k-means clustering of user vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from reelmill.functions.vectors import distance, mean_vector
from reelmill.sources.storage import materialize

_MAX_ITERATIONS = 40


def assign_clusters(users: DataFrame, n_clusters: int = 8, seed: int = 42) -> DataFrame:
    """Add a ``cluster_no`` to each ``(user_id, features)``. Users with equal vectors share a cluster."""
    # MLlib fails unless there are at least two distinct points.
    if not users.agg(F.min("features") != F.max("features")).first()[0]:
        return users.withColumn("cluster_no", lit(0))
    points = users.withColumn("point", array_to_vector("features"))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster_no",
        k=n_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=1e-2,
        seed=seed,
    )
    return materialize(kmeans.fit(points).transform(points).drop("point"))


def compute_centroids(assignments: DataFrame, rank: int) -> DataFrame:
    """Compute the size and centroid of each cluster."""
    return assignments.groupBy("cluster_no").agg(
        count("*").alias("cluster_size"), mean_vector("features", rank).alias("centre")
    )


def compute_centroid_distances(
    assignments: DataFrame, centres: DataFrame, rank: int
) -> DataFrame:
    """Return each user's cluster, cluster size and distance to the centroid."""
    # Safe to broadcast: there is one centroid per requested cluster, regardless of the number of users.
    return assignments.join(broadcast(centres), "cluster_no").select(
        "user_id",
        "cluster_no",
        "cluster_size",
        distance("features", "centre", rank).alias("distance"),
    )
