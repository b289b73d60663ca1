"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(lowest, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select(F.col("m").alias("a"), "b")).distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``.

    ``links`` has pairs ``a`` < ``b``.  Each pass roughly halves the depth of the trees; the
    loop ends when every node hangs directly under the smallest node of its component.
    """
    edges = checkpointed(links.select("a", "b"))
    if edges.isEmpty():
        return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    while True:
        edges = checkpointed(_small_star(_large_star(edges).distinct()))
        # Done once no node is both a parent and a child, and each child has one parent.
        children = edges.groupBy("b").agg(F.count("*").alias("n"))
        parents = edges.select(F.col("a").alias("b")).distinct()
        if children.where("n > 1").isEmpty() and children.join(parents, "b", "left_semi").isEmpty():
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct()
    )
