"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.operators.joins import lookup
from promolens.session import write_through


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node it is connected to.

    The smallest node of a component has no output row. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    is logarithmic in path length. Each step is a min aggregation and a join, so a node's
    neighbours are never collected in a single task.
    """
    oriented = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("smaller"),
    )
    edges = write_through(oriented.filter("node > smaller").distinct(), "components")
    while not _is_star_forest(edges):
        edges = write_through(_small_star(_shortcut_edges(edges)), "components")
    return edges.withColumnRenamed("smaller", "component")


def extend_components(
    components: DataFrame, new_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Incrementally update a :func:`connected_components` result with ``new_edges``.

    Each existing component is contracted to a single node, so the iterations process only the new edges.
    """
    contracted_edges = relabel(
        relabel(new_edges.select(src_col, dst_col), src_col, components),
        dst_col,
        components,
    )
    merged = connected_components(contracted_edges, src_col, dst_col)
    return relabel(components, "component", merged).unionByName(merged)


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component. Nodes missing from ``components`` are unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    return (
        lookup(df, mapping, column, "left")
        .withColumn(column, F.coalesce("_component", column))
        .drop("_component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, downward)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(downward) AND count(*) > 1 AS midway"))
        .filter("midway")
        .isEmpty()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("smallest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    return relabel(
        edges,
        "smaller",
        _smallest_neighbours(edges).withColumnRenamed("smallest", "component"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    with_smallest = lookup(edges, _smallest_neighbours(edges), "node")
    return with_smallest.selectExpr(
        "IF(smaller = smallest, node, smaller) AS node", "smallest AS smaller"
    ).distinct()
