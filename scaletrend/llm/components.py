"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from scaletrend.operators.skew import adaptive_skew_join
from scaletrend.sources.scratch import materialize, staging


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` contains ``(node, parent)`` rows with ``parent < node``. The large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), are applied alternately until every component is a
    star. Neighbours are only aggregated to their minimum, so a high-degree node is never collected in a single task.
    """
    with staging(edges.sparkSession) as stage:
        while True:
            edges = stage(edges.distinct())
            children = stage(_nodes_with_smaller_neighbour(edges))
            if children.filter(col("degree") > 1).isEmpty():
                return materialize(children.select("node", col("least").alias("root")))
            edges = _small_star(_large_star(edges, children))


def _nodes_with_smaller_neighbour(edges: DataFrame) -> DataFrame:
    symmetric_edges = (
        edges.select("node", "parent")
        .union(edges.select("parent", "node"))
        .toDF("node", "neighbour")
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return nodes.filter(col("least") < col("node"))


def _large_star(edges: DataFrame, children: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum neighbour, if smaller."""
    joined = adaptive_skew_join(
        edges, children.select(col("node").alias("parent"), "least"), ["parent"], "left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = adaptive_skew_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent"))


def contract_to_stars(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's ``pairs`` to node and parent arrays with the same connectivity and fewer edges than nodes."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
