"""Home pages kept current while posts and follow requests both arrive as streams.

Both streams are read by one query, so a batch may hold posts, requests or both. New posts meet all
follows of their authors, and new follows meet the newest posts of their followees, whichever came
first. What a reader may see never shrinks: an earlier request only moves the start of a follow
back. Pointers found in any order of batches therefore add up to those of all rows at once, of which
a reader's newest per author count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.scalars import composite_key
from plover.operators.ordered import top_k_per_group
from plover.plans.feed import INBOX_DEPTH, follow_edges, inbox, number_pages, relation_cells, resolve_pointers
from plover.session import scratch_path
from plover.streaming.merged import MergedTable
from plover.streaming.sources import table_stream


class LiveFeed:
    """The stores of a feed below one folder: follows, newest posts, contents and inbox pointers."""

    def __init__(self, spark: SparkSession, root: str, depth: int = INBOX_DEPTH, every: int = 20):
        self.depth = depth
        newest = lambda rows, *group: top_k_per_group(rows.distinct(), list(group), [F.col("ts_ms").desc()], depth)
        table = lambda name, schema, key, merge: MergedTable(spark, f"{root}/{name}", schema, key, merge, every)
        self.follows = table("follows", "follower string, followee string, since_ms bigint", "followee",
                             lambda rows: rows.groupBy("follower", "followee").agg(F.min("since_ms").alias("since_ms")))
        self.newest = table("newest", "author string, ts_ms bigint, post_key string", "author", lambda rows: newest(rows, "author"))
        self.contents = table("contents", "post_key string, post_seq bigint, content string", "post_key",
                              lambda rows: rows.groupBy("post_key").agg(F.max(F.struct("post_seq", "content")).alias("p")).select("post_key", "p.*"))
        self.pointers = table("pointers", "reader string, author string, post_key string, ts_ms bigint", "reader",
                              lambda rows: newest(rows, "reader", "author"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of posts (``followees`` is null) and follow requests; a replay rewrites the same rows."""
        batch = batch.persist()
        try:
            posts = batch.where("followees is null").select("post_seq", "content", F.col("uid").alias("author"), "ts_ms",
                                                            composite_key(F.col("uid"), F.col("ts_ms")).alias("post_key"))
            follows = self.follows.add(follow_edges(batch.where("followees is not null")), batch_id)
            newest = self.newest.add(self.newest.merge(posts.select("author", "ts_ms", "post_key")), batch_id)
            self.contents.add(self.contents.merge(posts.select("post_key", "post_seq", "content")), batch_id)
            of_posts = inbox(newest, self.follows.matching(newest.select("author"), batch_id), self.depth)
            of_follows = inbox(self.newest.matching(follows.select("followee"), batch_id), follows, self.depth)
            self.pointers.add(of_posts.unionByName(of_follows).distinct(), batch_id)
        finally:
            batch.unpersist()

    def relations(self) -> DataFrame:
        return relation_cells(self.follows.read())

    def timeline(self) -> DataFrame:
        """Every reader's home page, by author and then newest first."""
        return number_pages(resolve_pointers(self.pointers.read(), self.contents.read()))


def start_live_feed(posts: DataFrame, requests: DataFrame, feed: LiveFeed, checkpoint: str, trigger: dict | None = None):
    """Keep ``feed`` current from a stream of posts and one of follow requests."""
    rows = (posts.select("post_seq", "uid", "ts_ms", "content")
            .unionByName(requests.select("uid", "ts_ms", F.coalesce("followees", F.array()).alias("followees")), allowMissingColumns=True))
    return (rows.writeStream.foreachBatch(feed.apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def feed_live_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream both tables to the end and return all home pages."""
    root = scratch_path(spark, "live_feed")
    feed = LiveFeed(spark, f"{root}/stores")
    start_live_feed(table_stream(spark, base, "posts"), table_stream(spark, base, "follow_requests"), feed,
                    f"{root}/checkpoint").awaitTermination()
    return feed.timeline()
