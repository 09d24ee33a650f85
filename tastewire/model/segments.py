"""User segmentation by k-means clustering of the user factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastewire.functions.once import with_columns_evaluated_once
from tastewire.functions.vectors import entries, mean_vector, squared_distance
from tastewire.model.matching import repartition_for_scoring
from tastewire.operators.ratings import SEED
from tastewire.storage.tables import create_literal_df

NUM_SEGMENTS = 8

_USER_SEGMENT_SCHEMA = (
    "user_id BIGINT, segment INT, segment_size BIGINT, distance DOUBLE"
)
_CLUSTER_SUMMARY_SCHEMA = (
    "cluster INT, segment INT, segment_size BIGINT, mean ARRAY<DOUBLE>"
)


def segment_users(
    users: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each user's ``segment``, the segment's size and the user's ``distance`` to its centroid.

    Segments are numbered from 0 in order of their lowest user id. There are fewer than ``num_segments``
    only if there are fewer distinct vectors.
    """
    user_count = users.count()
    if not user_count:
        return create_literal_df(users.sparkSession, [], _USER_SEGMENT_SCHEMA)
    users = repartition_for_scoring(users, user_count)
    # MLlib's block solver fails when it finds fewer than k initial centroids.
    estimator = KMeans(k=num_segments, seed=seed, solver="row")
    kmeans_model = estimator.fit(
        users.select(array_to_vector("features").alias("features"))
    )
    centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    rank = len(centroids[0])
    while True:
        assignments = _assign_nearest_cluster(users, centroids)
        clusters = _summarise_clusters(assignments, rank)
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) >= num_segments or not splittable:
            break
        # With many duplicate vectors k-means can return too few clusters. Split the largest with distinct vectors.
        largest = max(splittable, key=lambda cluster: cluster.users)
        centroids = [cluster.mean for cluster in clusters if cluster is not largest] + [
            largest.least,
            largest.greatest,
        ]

    rows = [
        (cluster.cluster, segment_id, cluster.users, cluster.mean)
        for segment_id, cluster in enumerate(clusters)
    ]
    labelled = assignments.join(
        F.broadcast(
            create_literal_df(users.sparkSession, rows, _CLUSTER_SUMMARY_SCHEMA)
        ),
        "cluster",
    )
    distance = F.sqrt(
        squared_distance(entries("features", rank), entries("mean", rank))
    )
    return labelled.select(
        "user_id", "segment", "segment_size", distance.alias("distance")
    )


def _assign_nearest_cluster(
    users: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add a ``cluster`` column with the 1-based index of the nearest centroid."""
    # Reading each element once keeps the generated code small enough for the JVM to compile.
    coordinates = {
        f"x{dim}": F.expr(f"ifnull({entry}, 0)")
        for dim, entry in enumerate(entries("features", len(centroids[0])))
    }
    distances = F.array(
        *(
            squared_distance(list(coordinates), [f"{entry!r}D" for entry in centroid])
            for centroid in centroids
        )
    )
    nearest = F.array_position("gaps", F.array_min("gaps")).cast("int")
    distances_df = with_columns_evaluated_once(
        with_columns_evaluated_once(users, **coordinates), gaps=distances
    )
    return distances_df.select("user_id", "features", nearest.alias("cluster"))


def _summarise_clusters(assignments: DataFrame, rank: int) -> list[Row]:
    """Collect one summary row per cluster, sorted by lowest user id."""
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("users"),
        F.min("user_id").alias("first_user"),
        mean_vector("features", rank).alias("mean"),
        F.min("features").alias("least"),
        F.max("features").alias("greatest"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_user)
