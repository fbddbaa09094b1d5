"""Follow-graph analytics: connected communities and PageRank influence.

Ranks are iterative. Each round is one join of the edge list with the current
per-node values and one aggregation by destination (combined map-side, so a user
followed by a large share of everyone is reduced inside each task). Each round's
result is checkpointed to reliable storage, which keeps lineage short and lets a
lost executor recompute only the current round. The joins are sort-merge joins: a
broadcast would bring a row per user to the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.components import connected_components
from plover.operators.skew import hot_keys, salted_join
from plover.plans.feed import follow_edges
from plover.session import checkpoint_dir
from plover.sources.tables import read_table

DAMPING = 0.85


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("follower").alias("uid"))
            .unionByName(edges.select(F.col("followee").alias("uid"))).distinct())


def follow_components(edges: DataFrame) -> DataFrame:
    """``(uid, component)``: each user labelled with the smallest uid linked to it, ignoring direction."""
    found = connected_components(edges.select(F.col("follower").alias("a"), F.col("followee").alias("b")))
    return found.withColumnRenamed("node", "uid")


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-5) -> DataFrame:
    """``(uid, rank)``: the PageRank fixed point, dangling rank spread evenly, ranks summing to 1.

    Links run follower to followee; self-follows are dropped, but their users remain nodes.
    Iterates until no rank changes by more than ``tol`` relative to itself, which the damping
    guarantees to happen; the distance
    to the fixed point is then within about ``tol * damping / (1 - damping)``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = (edges.where(F.col("follower") != F.col("followee"))
             .select(F.col("follower").alias("src"), F.col("followee").alias("dst")))
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = (graph_nodes(edges).join(degree.withColumnRenamed("src", "uid").hint("merge"), "uid", "left")
             .select("uid", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("uid", F.lit(0.0).alias("rank"))
    links = links.checkpoint()
    ranks = nodes.select("uid", "deg", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where("deg = 0").agg(F.sum("rank")).first()[0] or 0.0
    hot = hot_keys(links, "src")
    while True:
        share = ranks.where("deg > 0").select(F.col("uid").alias("giver"), (F.col("rank") / F.col("deg")).alias("s")).hint("merge")
        incoming = salted_join(links, share, "src", "giver", spread_by=["dst"], hot=hot).groupBy("dst").agg(F.sum("s").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.join(incoming.hint("merge"), ranks["uid"] == incoming["dst"], "left")
                   .select("uid", "deg",
                           (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                           F.col("rank").alias("prev"))
                   .checkpoint())
        stats = updated.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")).alias("delta"),
                            F.sum(F.when(F.col("deg") == 0, F.col("rank"))).alias("dangling")).first()
        ranks = updated.drop("prev")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    return ranks.select("uid", "rank")


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return follow_edges(read_table(spark, base, "follow_requests"))


def follow_components_job(spark: SparkSession, base: str) -> DataFrame:
    return follow_components(_edges(spark, base))


def influence_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return pagerank(_edges(spark, base))
