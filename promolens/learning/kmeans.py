"""K-means with robust initialization for sparse vectors of any dimensionality.

Standard k-means often places two centroids in one natural cluster and one between two others, a local
optimum that takes many restarts to avoid. Here MLlib first builds many microclusters, which are merged by
Ward's criterion. Lloyd's algorithm then refines the assignments, with the centroids stored as a table.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.session import write_through

_MICROCLUSTERS_PER_CLUSTER = 8
# For initialization only, keep this many of the highest-weight dimensions and hash the rest onto them.
_INIT_DIMENSIONS = 64
# Converged once at most this fraction of rows is closer to another centroid than to its assigned one.
_CONVERGENCE_TOLERANCE = 0.005
_ROUNDING_TOLERANCE = 1e-12


def cluster(
    df: DataFrame, features_col: str, num_clusters: int, seed: int
) -> DataFrame:
    """Add a ``cluster`` ID and the squared ``distance`` from ``features_col`` to that cluster's centroid.

    ``features_col`` holds a sorted, non-empty array of structs with a string ``axis`` and a ``value``.
    Identical vectors share a cluster. ``df`` must not be empty and should be checkpointed.
    """
    distinct_points = df.groupBy(F.col(features_col).alias("point")).agg(
        F.count("*").alias("weight")
    )
    points = write_through(
        distinct_points.withColumn("id", F.monotonically_increasing_id()), "points"
    )
    assignments = write_through(
        _initialize_clusters(points, num_clusters, seed), "clusters"
    )
    while True:
        distances = write_through(
            _compute_centroid_distances(points.join(assignments, "id"), num_clusters),
            "clusters",
        )
        reassignment_rate = F.sum(
            F.when(F.col("nearest") != F.col("cluster"), F.col("weight")).otherwise(0)
        ) / F.sum("weight")
        if distances.agg(reassignment_rate).first()[0] <= _CONVERGENCE_TOLERANCE:
            final_assignments = points.join(distances, "id").select(
                F.col("point").alias(features_col), "cluster", "distance"
            )
            return lookup(df, final_assignments, features_col)
        assignments = distances.selectExpr("id", "nearest AS cluster")


def _compute_centroid_distances(points: DataFrame, num_clusters: int) -> DataFrame:
    """Compute each point's squared ``distance`` to its assigned centroid and find its ``nearest`` cluster."""
    sizes = dict(points.groupBy("cluster").sum("weight").collect())
    entries = points.select("id", "weight", "cluster", F.inline("point"))
    means = [
        F.expr(f"sum(IF(cluster = {n}, weight * value, 0)) / {size} AS mean_{n}")
        for n, size in sizes.items()
    ]
    centroids = write_through(entries.groupBy("axis").agg(*means), "centres")
    squared_norms = dict(
        zip(
            sizes,
            centroids.agg(*[F.sum(F.col(f"mean_{n}") ** 2) for n in sizes]).first(),
            strict=True,
        )
    )
    distances = [
        (
            F.greatest(
                F.expr(f"sum(value * (value - 2 * mean_{n}))") + squared_norms[n],
                F.lit(0.0),
            )
            if n in sizes
            else F.lit(None)
        )
        for n in range(num_clusters)
    ]
    return (
        lookup(entries, centroids, "axis")
        .groupBy("id", "weight", "cluster")
        .agg(F.array(*distances).alias("to"))
        .selectExpr(
            "* EXCEPT (to)",
            "to[cluster] AS distance",
            f"IF(array_min(to) < distance - {_ROUNDING_TOLERANCE}, int(array_position(to, array_min(to))) - 1, cluster) nearest",
        )
    )


def _initialize_clusters(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    axis_weights = (
        points.select("weight", F.inline("point"))
        .groupBy("axis")
        .agg(F.expr("sum(weight * value) AS mass"))
    )
    top_axes = sorted(
        row.axis
        for row in axis_weights.orderBy(F.desc("mass"), "axis").take(_INIT_DIMENSIONS)
    )
    position_sql = "array_position(axes, entry.axis)"
    index_sql = f"IF({position_sql} > 0, {position_sql}, 1 + pmod(xxhash64(entry.axis), {len(top_axes)}))"
    dense_sql = "transform(axes, (axis, n) -> aggregate(placed, 0D, (sum, it) -> sum + IF(it.place = n + 1, it.value, 0)))"
    indexed = points.withColumn("axes", F.lit(top_axes)).withColumn(
        "placed",
        F.expr(
            f"transform(point, entry -> struct({index_sql} AS place, entry.value AS value))"
        ),
    )
    vectors = write_through(
        indexed.select("id", "weight", F.expr(dense_sql).alias("features")), "points"
    )
    vectors = vectors.withColumn("features", array_to_vector("features"))

    # The block solver fails when there are fewer points than clusters.
    estimator = KMeans(
        k=num_clusters * _MICROCLUSTERS_PER_CLUSTER,
        maxIter=5,
        seed=seed,
        weightCol="weight",
        solver="row",
    )
    microcluster_model = estimator.fit(vectors)
    predictions = microcluster_model.transform(vectors)
    sizes = dict(predictions.groupBy("prediction").sum("weight").collect())
    cluster_mapping = _merge_by_ward(
        sizes, microcluster_model.clusterCenters(), num_clusters
    )
    return predictions.select(
        "id", F.lit(cluster_mapping)[F.col("prediction")].alias("cluster")
    )


def _merge_by_ward(
    sizes: dict[int, int], micro_centroids: list[np.ndarray], num_clusters: int
) -> list[int]:
    """Map each microcluster to a final cluster by repeatedly merging the pair with the lowest Ward cost."""
    groups = [
        (size, micro_centroids[micro_id], [micro_id])
        for micro_id, size in sorted(sizes.items())
    ]
    while len(groups) > num_clusters:
        weights, centroids = (
            np.array([group[field] for group in groups]) for field in (0, 1)
        )
        merge_cost = ((centroids[:, None] - centroids) ** 2).sum(axis=2) / (
            1 / weights[:, None] + 1 / weights
        )
        np.fill_diagonal(merge_cost, np.inf)
        pair = [*np.unravel_index(merge_cost.argmin(), merge_cost.shape)]
        centroid = np.average(centroids[pair], axis=0, weights=weights[pair])
        merged = weights[pair].sum(), centroid, groups[pair[0]][2] + groups[pair[1]][2]
        groups = [group for index, group in enumerate(groups) if index not in pair] + [
            merged
        ]
    cluster_mapping = {
        micro_id: index
        for index, (_, _, micro_ids) in enumerate(groups)
        for micro_id in micro_ids
    }
    return [
        cluster_mapping.get(micro_id, 0) for micro_id in range(len(micro_centroids))
    ]
