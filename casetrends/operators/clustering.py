"""K-means clustering in which each returned centroid is the exact mean of its members."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
)

from casetrends.functions.vectors import euclidean_distance

Centres = list[list[float]]

# Maximum fraction of points that may be closer to another centroid at convergence.
CONVERGENCE_THRESHOLD = 0.01
# The mean of identical vectors can differ from them by rounding error, up to about this distance.
_DISTANCE_EPSILON = 1e-12


class ClusteringResult(NamedTuple):
    """The points with their ``cluster`` and ``distance`` to its centroid, and the centroids."""

    members: DataFrame
    centres: Centres


def cluster_points(
    points_df: DataFrame, vector_col: str, k: int, seed: int = 0
) -> ClusteringResult:
    """Group points into ``k`` clusters, or fewer only if there are fewer distinct vectors.

    MLlib fits the centroids. It may leave a cluster empty or stop before converging, so extra
    k-means iterations run until both are resolved; usually none are needed. ``points_df`` is
    scanned several times.
    """
    if points_df.isEmpty():
        return ClusteringResult(
            points_df.withColumns({"cluster": lit(0), "distance": lit(0.0)}), []
        )

    features_df = points_df.select(array_to_vector(col(vector_col)).alias("features"))
    # The default solver fails when it is given fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-3, solver="row").fit(features_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        members_df, means = _assign_clusters(points_df, vector_col, centres)
        is_misassigned = (
            _nearest_centre(vector_col, means).distance
            < col("distance") - _DISTANCE_EPSILON
        )
        stats = members_df.agg(
            avg(is_misassigned.cast("int")).alias("unsettled"),
            F.max(struct("distance", vector_col)).alias("farthest"),
        ).first()
        if len(means) < k and stats.farthest.distance > _DISTANCE_EPSILON:
            centres = [*means, stats.farthest[vector_col]]
        elif stats.unsettled > CONVERGENCE_THRESHOLD:
            centres = means
        else:
            return ClusteringResult(members_df, means)


def _assign_clusters(
    points_df: DataFrame, vector_col: str, centres: Centres
) -> ClusteringResult:
    """Assign points to their nearest centroid and renumber non-empty clusters, sorted by mean."""
    assigned_df = points_df.withColumn(
        "cluster", _nearest_centre(vector_col, centres).cluster
    )
    axis_means = (
        assigned_df.select("cluster", posexplode(vector_col).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .avg("value")
        .collect()
    )
    means: dict[int, list[float]] = {}
    for cluster, _, value in sorted(axis_means):
        means.setdefault(cluster, []).append(value)

    sorted_ids = sorted(means, key=means.get)
    sorted_means = [means[cluster] for cluster in sorted_ids]
    new_cluster_id = (array_position(lit(sorted_ids), col("cluster")) - 1).cast("int")
    assigned_centre = get(_centres_literal(sorted_means), "cluster")
    members_df = assigned_df.withColumn("cluster", new_cluster_id)
    distance = euclidean_distance(col(vector_col), assigned_centre)
    return ClusteringResult(members_df.withColumn("distance", distance), sorted_means)


def _nearest_centre(vector_col: str, centres: Centres) -> Column:
    """Return a struct with the ``distance`` and ``cluster`` id of the nearest centroid."""

    def build_distance_struct(centre: Column, cluster_id: Column) -> Column:
        distance = euclidean_distance(col(vector_col), centre)
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    return array_min(transform(_centres_literal(centres), build_distance_struct))


def _centres_literal(centres: Centres) -> Column:
    sql_rows = (", ".join(f"{value!r}D" for value in centre) for centre in centres)
    return array(*(expr(f"array({row})") for row in sql_rows))
