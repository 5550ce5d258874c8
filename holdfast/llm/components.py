"""Connected components of a graph that is too large for one machine."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from holdfast.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given materialized (``node``, ``root``) edges.

    Component roots and isolated nodes have no output row. In each iteration, a node's parent is its smallest
    neighbour, if smaller than the node itself. The edge to the parent is redirected to the grandparent (pointer
    jumping), and every other edge moves to the parents of its endpoints. This preserves connectivity, halves path
    lengths and never adds edges. The algorithm converges when no node has both a parent and another edge.

    Adjacency lists are never collected: minima are aggregated map-side, and both sides of each join are plain
    shuffles, so adaptive query execution can split partitions skewed by high-degree nodes. Every iteration is
    checkpointed.
    """
    # The shuffle partition count is tuned for the corpus and would produce many small files per checkpoint.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / EDGES_PER_TASK),
    )
    edges = _materialize_edges(edges, col("node"), col("root"), n_partitions)
    while True:
        endpoints = edges.union(edges.select("root", lit(None)))
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("parent"), count("*").alias("degree")
        )
        children = materialize(
            nodes.filter(col("parent").isNotNull()).coalesce(n_partitions)
        )
        if children.filter("degree > 1").isEmpty():
            return edges
        parents = children.drop("degree")
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = _materialize_edges(
            joined, new_src, coalesce("above", "root"), n_partitions
        )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, n_partitions: int
) -> DataFrame:
    """Materialize the distinct edges, directed from the larger node to the smaller, dropping self-loops."""
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(edges.distinct().coalesce(n_partitions))
