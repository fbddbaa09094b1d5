"""Whom to follow next: the users that most of one's followees follow.

Counting common followees walks every path of two follows. A user with many fans who also follows
many others lies on fans times followees of them, far more than there are follows. Such users
("hubs") are therefore not walked through for each fan. All users who follow the same hubs would
find the same people there, so each set of hubs is counted once and ranked. A user who follows m
people needs only the first m + 1 + k of that ranking: m + 1 of them may be known already, and
nobody further down can beat the k that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.ordered import top_k_per_group
from plover.operators.row_id import row_number_within
from plover.operators.skew import salted_join
from plover.plans.feed import follow_edges
from plover.session import save
from plover.sources.tables import read_table

SUGGESTIONS = 10
#: A user with more fans and more followees than this is a hub. All other users lie on at most
#: this many times two paths per follow.
HUB_DEGREE = 100


def _walk(steps: DataFrame, follows: DataFrame, start: str) -> DataFrame:
    """``(start, suggested, common)``: how many of the ``via`` users that belong to a start follow each other user."""
    onward = follows.select(F.col("uid").alias("from_uid"), F.col("followee").alias("suggested"))
    return (salted_join(steps.select(start, "via"), onward, "via", "from_uid", spread_by=[start])
            .groupBy(start, "suggested").agg(F.count(F.lit(1)).alias("common")))


def _hub_sets(steps: DataFrame, follows: DataFrame) -> DataFrame:
    """``(uid, known, peer)``: users who follow the same hubs share one ``peer``, the smallest of them.

    A set is told by its size and two hashes that don't depend on order, so no list is built.
    """
    known = follows.groupBy("uid").agg((F.count(F.lit(1)) + 1).alias("known"))
    sets = steps.groupBy("uid").agg(F.concat_ws(" ", F.count(F.lit(1)), F.bit_xor(F.xxhash64(F.lit(1), "via")),
                                                F.bit_xor(F.xxhash64(F.lit(2), "via"))).alias("hubs")).join(known, "uid")
    peers = sets.groupBy(F.col("hubs").alias("same_hubs")).agg(F.min("uid").alias("peer"))
    return salted_join(sets, peers, "hubs", "same_hubs", spread_by=["uid"]).select("uid", "known", "peer")


def common_followees(edges: DataFrame, k: int = SUGGESTIONS, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``(uid, suggested, common)`` with each user's ``k`` best among others; counts are exact.

    Users already followed, and the user, can be among the rows.
    """
    follows = save(edges.select(F.col("follower").alias("uid"), "followee").where("uid <> followee"))
    fans = follows.groupBy(F.col("followee").alias("uid")).agg(F.count(F.lit(1)).alias("fans"))
    via = (follows.groupBy("uid").agg(F.count(F.lit(1)).alias("followees")).join(fans, "uid")
           .select(F.col("uid").alias("via"), (F.least("fans", "followees") > hub_degree).alias("hub")))
    steps = save(salted_join(follows, via, "followee", "via", spread_by=["uid"]).select("uid", "via", "hub"))
    plain = _walk(steps.where("not hub"), follows, "uid")
    if steps.where("hub").isEmpty():
        return plain

    through_hubs = steps.where("hub").select("uid", "via")
    sets = save(_hub_sets(through_hubs, follows))
    of_peers = through_hubs.join(sets.select(F.col("peer").alias("uid")).distinct(), "uid", "left_semi")
    found = save(row_number_within(_walk(of_peers.withColumnRenamed("uid", "peer"), follows, "peer"), ["peer"],
                                   [F.col("common").desc(), F.col("suggested").asc()], out="place"))
    wanted = sets.select("uid", F.col("peer").alias("of_peer"), F.explode(F.sequence(F.lit(1), (F.col("known") + k).cast("int"))).alias("at"))
    listed = salted_join(wanted, found, ["of_peer", "at"], ["peer", "place"], spread_by=["uid"]).select("uid", "suggested", "common")
    both = (plain.join(sets.select("uid", "peer"), "uid", "left")
            .join(found.select("peer", "suggested", F.col("common").alias("more")), ["peer", "suggested"], "left")
            .select("uid", "suggested", (F.col("common") + F.coalesce("more", F.lit(0))).alias("common")))
    return both.unionByName(listed).groupBy("uid", "suggested").agg(F.max("common").alias("common"))


def follow_suggestions(edges: DataFrame, k: int = SUGGESTIONS, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``(uid, rank, suggested, common)``: for each user the ``k`` others whom most followees follow, ties by smaller uid."""
    known = edges.select(F.col("follower").alias("uid"), F.col("followee").alias("suggested"))
    new = common_followees(edges, k, hub_degree).where("uid <> suggested").join(known, ["uid", "suggested"], "left_anti")
    best = top_k_per_group(new, ["uid"], [F.col("common").desc(), F.col("suggested").asc()], k, rank_col="rank")
    return best.select("uid", "rank", "suggested", "common")


def follow_suggestions_job(spark: SparkSession, base: str) -> DataFrame:
    return follow_suggestions(follow_edges(read_table(spark, base, "follow_requests")))


FOLLOW_SUGGESTIONS_SQL = """
WITH edges AS (SELECT DISTINCT uid, followee
               FROM (SELECT uid, unnest(followees) AS followee FROM follow_requests) f WHERE uid <> followee),
counted AS (SELECT a.uid, b.followee AS suggested, count(*) AS common
            FROM edges a JOIN edges b ON a.followee = b.uid WHERE a.uid <> b.followee GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY common DESC, suggested) AS rank
           FROM counted c WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.uid = c.uid AND e.followee = c.suggested))
SELECT uid, CAST(rank AS INTEGER) AS rank, suggested, common FROM ranked WHERE rank <= 10
"""
