"""Connected components of an undirected edge list.

Alternates two star operations. The large-star step links every larger neighbour of a node
to the node's smallest neighbour; the small-star step does the same with the node itself and
its smaller neighbours. Every component ends as a star around its smallest node, after a
number of rounds that grows with the logarithm of the component's size. A node's smallest
neighbour is an aggregate that combines map-side, and it meets the edges again in an equi-join
whose large partitions Spark can split, so a node with very many edges is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import checkpoint_dir


def _restar(groups: DataFrame) -> DataFrame:
    """For ``(node, other)`` rows, link each ``other`` to the smallest of its group."""
    least = groups.groupBy("node").agg(F.min("other").alias("least"))
    return (groups.join(least, "node")
            .select(F.col("other").alias("a"), F.least("least", "node").alias("b"), "node"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges; the label is the smallest node.

    Loops and repeated edges change nothing, except that a node with only a loop is listed.
    Edges with a null end are ignored. Runs until nothing changes.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").dropna().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
        large = _restar(both).where("a > node").select("a", "b").distinct()
        low = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        least = low.groupBy("node").agg(F.min("other").alias("least"))
        small = (low.join(least, "node").where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct())
        stars = small.checkpoint()
        after = _summary(stars)
        if after == before:
            break
        before = after
    return (nodes.join(stars.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))
