"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settled


def _is_flat(edges: DataFrame) -> bool:
    """Whether every node points straight at a root, and at one root only."""
    several = edges.groupBy("node").count().where("count > 1").select("node")
    inner = edges.join(edges.select(F.col("node").alias("parent")).distinct(), "parent", "left_semi").select("node")
    return several.unionByName(inner).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links``, a table of two columns.

    The component is its smallest node. Two steps alternate until all edges
    point at a root: each node's larger neighbours are tied to its smallest
    neighbour, then its smaller neighbours are. The number of steps grows with
    the logarithm of the longest path. Only minima are gathered for each node,
    so a node with very many links costs no more memory than others. Links with
    a null end, and from a node to itself, are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = settled(links.toDF("a", "b").where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    while not _is_flat(edges):
        both = edges.select(F.col("node").alias("u"), F.col("parent").alias("v")).union(edges.select("parent", "node"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), F.col("low").alias("parent")).distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        edges = settled(small.union(lowest).distinct())
    roots = edges.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return edges.withColumnRenamed("parent", "component").unionByName(roots)
