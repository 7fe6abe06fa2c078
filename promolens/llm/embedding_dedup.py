"""Near-duplicate embedding detection: join on spherical-cap filters, then verify in double precision.

Identical vectors are deduplicated into one point. Points that share a filter are compared tile by
tile, and each pair is counted only under its first shared filter. A tile emits one count and one
spanning edge per point, so the pairs in a dense group are never materialised.

Dense clusters of near duplicates skip pairwise comparison. Their points lie within half the
threshold angle of the centroid, which guarantees that every pair is linked.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.arrays import RaggedArray
from promolens.llm.cap_filters import ProductCode, compute_filter_keys, plan_codes
from promolens.llm.tasks import Batches, map_batches
from promolens.llm.tiles import (
    Tile,
    compare_tiles,
    assign_tiles,
    assign_minority_probes,
    find_shared_bucket_members,
)
from promolens.operators.components import connected_components
from promolens.operators.joins import collect_salt_buckets, spread_lookup
from promolens.session import write_through

COSINE_THRESHOLD = 0.95
_DECODE_BATCH_SIZE = 1024
# Minimum number of points in a filter bucket to search it for a dense cluster.
_DENSE_CLUSTER_POINTS = 64


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    miss_rate: float = 1e-3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``cosine``, returning one row per input row.

    * ``n_links``: the number of other rows directly linked to this row;
    * ``component_id``: the smallest id in the row's connected component;
    * ``kept``: whether the row's id equals ``component_id``.

    ``miss_rate`` is the false negative rate at the threshold; more similar pairs are missed far less
    often. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are rows with a null id or vectors of different dimensions. Ids must be integers.
    A repeated row counts as an additional duplicate.
    """
    if not 0 < cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1.")
    dtype = (
        "array<float>"
        if dict(vectors.dtypes)[vector_col] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("row_id"),
        F.col(vector_col).cast(dtype).alias("vector"),
    )
    distinct_vectors = (
        rows.dropna()
        .groupBy("vector")
        .agg(
            F.min("row_id").alias("first_id"),
            F.count("*").alias("copies"),
            collect_salt_buckets("row_id"),
        )
    )
    codes = partial(
        plan_codes,
        population=rows.count(),
        cosine=cosine,
        miss_rate=miss_rate,
        seed=seed,
    )
    schema = (
        f"vector {dtype}, first_id long, copies long, _lanes long, filters array<long>"
    )
    decoded = map_batches(distinct_vectors, partial(_list_decode, codes), schema)
    points = write_through(
        decoded.withColumn("id", F.monotonically_increasing_id()), "points"
    )

    members = find_shared_bucket_members(points, "filters", label="id")
    clusters = write_through(_find_dense_clusters(points, members, cosine), "crowds")
    tiles = assign_tiles(
        assign_minority_probes(
            members, clusters.selectExpr("id AS node", "label AS component")
        ),
        block_rows,
    )
    tile_edges = compare_tiles(
        tiles,
        points,
        partial(_link, cosine),
        "id long, node long, links long, root long",
    )
    edges = (
        tile_edges.unionByName(clusters.drop("label"))
        .groupBy("id", "node", "root")
        .agg(F.sum("links").alias("links"))
    )
    edges = write_through(edges, "links")
    components = connected_components(edges, "node", "root").withColumnRenamed(
        "node", "first_id"
    )

    linked_points = (
        points.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .selectExpr(
            "vector", "first_id", "_lanes", "zeroifnull(links) + copies - 1 AS n_links"
        )
        .filter("n_links > 0")
        .join(components, "first_id", "left")
    )
    return spread_lookup(rows, linked_points, "vector", "row_id", "left").selectExpr(
        f"row_id AS `{id_col}`",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component, first_id, row_id) AS component_id",
        "component_id <=> row_id AS kept",
    )


def _find_dense_clusters(
    points: DataFrame, members: DataFrame, cosine: float
) -> DataFrame:
    """Return the points near the centroid of their largest bucket, with their ``links`` count in that cluster."""
    dense_members = members.filter(F.col("size") >= _DENSE_CLUSTER_POINTS)
    largest_buckets = dense_members.groupBy("id").agg(
        F.expr("max(struct(size, bucket)).bucket AS bucket")
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    with_norms = (
        points.join(largest_buckets, "id")
        .withColumn("norm", norm)
        .filter("norm BETWEEN 1e-100 AND 1e100")
    )
    unit_vectors = with_norms.selectExpr(
        "id", "bucket", "first_id", "copies", "transform(vector, x -> x / norm) AS unit"
    )
    unit_vectors = write_through(unit_vectors, "crowds")

    # Integer sums are order-independent, so a retried task computes the same centroid.
    sums = (
        unit_vectors.select("id", "bucket", F.posexplode("unit"))
        .groupBy("bucket", "pos")
        .agg(
            F.expr("double(sum(bigint(col * 1e6))) AS value"),
            collect_salt_buckets("id"),
        )
    )
    centroids = sums.groupBy("bucket").agg(
        F.expr("sort_array(collect_list(struct(pos, value))).value AS centre"),
        F.expr("sqrt(sum(value * value)) AS length"),
        F.bit_or("_lanes").alias("_lanes"),
    )
    projection = F.expr(
        "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    is_close = projection > F.col("length") * (math.sqrt((1 + cosine) / 2) + 1e-9)
    inliers = spread_lookup(
        unit_vectors, centroids, "bucket", "id", where=is_close
    ).select("id", "bucket", "first_id", "copies")
    cluster_stats = inliers.groupBy("bucket").agg(
        F.min("id").alias("label"),
        F.min("first_id").alias("root"),
        F.sum("copies").alias("rows"),
        collect_salt_buckets("id"),
    )
    with_stats = spread_lookup(inliers, cluster_stats, "bucket", "id")
    return with_stats.selectExpr(
        "id", "label", "first_id AS node", "root", "rows - copies AS links"
    )


def _normalise_vectors(vectors: RaggedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension in double precision. Zero or non-finite vectors produce NaN."""
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _list_decode(
    codes: Callable[[int], list[ProductCode]], batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch[start : start + _DECODE_BATCH_SIZE]
            lengths = chunk["vector"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths[lengths > 0]).tolist():
                same_dim_rows = chunk.filter(lengths == dimensions)
                unit_vectors = _normalise_vectors(
                    RaggedArray.from_lists(same_dim_rows["vector"])
                )
                is_valid = np.isfinite(unit_vectors).all(axis=1)
                filters = compute_filter_keys(unit_vectors[is_valid], codes(dimensions))
                yield same_dim_rows.filter(is_valid).append_column(
                    "filters", filters.to_lists()
                )


def _link(
    cosine: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    vectors = RaggedArray.from_lists(batch["vector"])
    filters = RaggedArray.from_lists(batch["filters"])
    buckets, labels, nodes, row_counts = (
        batch[name].to_numpy() for name in ("bucket", "label", "first_id", "copies")
    )
    link_counts = np.zeros(len(batch), np.int64)
    roots = nodes.copy()
    for tile in tiles:
        start, stop = tile.left.start, tile.right.stop
        left = slice(tile.left.stop - start)
        right = slice(tile.right.start - start, None)
        unit_vectors = _normalise_vectors(vectors.rows(start, stop))
        matches = tile.once(
            (unit_vectors[left] @ unit_vectors[right].T >= cosine)
            & (labels[tile.left, None] != labels[tile.right])
        )
        if matches.any():
            earlier_filters = _shared_earlier_filter_mask(
                filters.rows(start, stop), buckets[start]
            )
            new_matches = matches & (
                earlier_filters[left] @ earlier_filters[right].T == 0
            )
            if new_matches.any():
                link_counts[tile.left] += new_matches @ row_counts[tile.right]
                link_counts[tile.right] += row_counts[tile.left] @ new_matches
                _propagate_min_root(roots, tile, matches)
    yield pa.record_batch(
        {"id": batch["id"], "node": nodes, "links": link_counts, "root": roots}
    ).filter(link_counts > 0)


def _shared_earlier_filter_mask(filters: RaggedArray, current_key: int) -> np.ndarray:
    """Build a row-by-filter indicator matrix for the keys below ``current_key`` that multiple rows share."""
    is_earlier = filters.values < current_key
    _, columns, counts = np.unique(
        filters.values[is_earlier], return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    mask = np.zeros((len(filters), np.count_nonzero(counts > 1)), np.float32)
    mask[
        filters.owners[is_earlier][is_shared],
        (np.cumsum(counts > 1) - 1)[columns[is_shared]],
    ] = 1
    return mask


def _propagate_min_root(roots: np.ndarray, tile: Tile, adjacency: np.ndarray) -> None:
    """Update each row's root in place to the minimum root of its connected component within ``tile``."""
    sentinel = np.iinfo(np.int64).max
    converged = False
    while not converged:
        converged = True
        for target, source, edges in (
            (tile.left, tile.right, adjacency),
            (tile.right, tile.left, adjacency.T),
        ):
            neighbour_min = np.where(edges, roots[source], sentinel).min(axis=1)
            converged &= not (neighbour_min < roots[target]).any()
            roots[target] = np.minimum(roots[target], neighbour_min)
