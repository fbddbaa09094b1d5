"""Publishing posts from a stream while keeping every fan's inbox current.

Each micro-batch writes, under its batch id, only what it adds: the batch's posts
(with their request sequence, for key collisions) to the content store, and the
inbox pointers those posts create. A replayed batch overwrites its own folders.
The current store keeps the latest request per key across all batches, and the
current inbox the ``depth`` newest pointers per reader and author; both equal the
batch job over all posts, because the newest ``depth`` of a union are the newest
``depth`` of the per-batch newest ``depth``. Per-batch work is proportional to the
batch, not to the store. Late posts count by their own time. The static edges are
stored once partitioned by followee bucket, and each batch reads only the buckets
of its own authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.scalars import composite_key
from plover.operators.ordered import top_k_per_group
from plover.operators.skew import hot_keys
from plover.plans.feed import (INBOX_DEPTH, follow_edges, hot_followees, inbox, number_pages, post_store,
                                resolve_pointers)
from plover.session import scratch_path
from plover.sources.tables import read_table
from plover.streaming.batches import prepare, read_batches
from plover.streaming.sources import table_stream


def _store_rows(posts: DataFrame) -> DataFrame:
    keyed = posts.select(composite_key(F.col("uid"), F.col("ts_ms")).alias("post_key"), "post_seq",
                         F.col("uid").alias("author"), "ts_ms", "content")
    return (keyed.groupBy("post_key").agg(F.max(F.struct("post_seq", "author", "ts_ms", "content")).alias("p"))
            .select("post_key", "p.post_seq", "p.author", "p.ts_ms", "p.content"))


EDGE_BUCKETS = 256
STORE = T.StructType().add("post_key", "string").add("post_seq", "long").add("author", "string").add("ts_ms", "long").add("content", "string")
INBOX = T.StructType().add("reader", "string").add("author", "string").add("post_key", "string").add("ts_ms", "long")


def followee_bucket(col: str, buckets: int = EDGE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def edge_store(edges: DataFrame, path: str, buckets: int = EDGE_BUCKETS) -> DataFrame:
    """Write the edges once, partitioned by a hash bucket of the followee, and read them back.

    A micro-batch then reads only the buckets of its own authors (partition pruning
    on a list of at most ``buckets`` values) instead of the whole edge table.
    """
    rows = edges.select("follower", "followee", "since_ms", followee_bucket("followee", buckets).alias("fan_bucket"))
    rows.write.partitionBy("fan_bucket").mode("errorifexists").parquet(path)
    return edges.sparkSession.read.schema(rows.schema).parquet(path)


def publish_batch(root: str, edges: DataFrame, depth: int, hot: list[int] | None = None,
                  buckets: int | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = _store_rows(batch).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{root}/store/batch_id={batch_id}")
            store = rows.select("post_key", "author", "ts_ms", "content")
            fans = edges
            if buckets:
                touched = [r[0] for r in store.select(followee_bucket("author", buckets)).distinct().collect()]
                fans = edges.where(F.col("fan_bucket").isin(touched))
            inbox(store, fans, depth, hot=hot).write.mode("overwrite").parquet(f"{root}/inbox/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return handle


def start_feed_publish(posts: DataFrame, edges: DataFrame, root: str, checkpoint: str,
                       depth: int = INBOX_DEPTH, trigger: dict | None = None, hot: list[int] | None = None,
                       buckets: int | None = None):
    """Publish a stream of posts against static edges; hot followees are found once, up front.

    Pass an ``edge_store`` and its ``buckets`` to read only the touched edge partitions per batch.
    """
    hot = hot_keys(edges, "followee") if hot is None else hot
    prepare(edges.sparkSession, f"{root}/store", STORE)
    prepare(edges.sparkSession, f"{root}/inbox", INBOX)
    return (posts.writeStream.foreachBatch(publish_batch(root, edges, depth, hot, buckets))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_store(spark: SparkSession, root: str) -> DataFrame:
    rows = read_batches(spark, f"{root}/store", STORE)
    return (rows.groupBy("post_key").agg(F.max(F.struct("post_seq", "author", "ts_ms", "content")).alias("p"))
            .select("post_key", "p.author", "p.ts_ms", "p.content"))


def current_inbox(spark: SparkSession, root: str, depth: int = INBOX_DEPTH) -> DataFrame:
    pointers = (read_batches(spark, f"{root}/inbox", INBOX).select("reader", "author", "post_key", "ts_ms")
                .dropDuplicates(["reader", "post_key"]))
    return top_k_per_group(pointers, ["reader", "author"], [F.col("ts_ms").desc()], depth)


def current_timeline(spark: SparkSession, root: str, depth: int = INBOX_DEPTH) -> DataFrame:
    """Every reader's home page from the stored inbox and content store."""
    return number_pages(resolve_pointers(current_inbox(spark, root, depth), current_store(spark, root)))


def feed_publish_stream_job(spark: SparkSession, base: str, depth: int = INBOX_DEPTH) -> DataFrame:
    """Stream the posts table through the publisher to completion and return the current inbox."""
    root = scratch_path(spark, "feed_stream")
    requests = read_table(spark, base, "follow_requests")
    edges = edge_store(follow_edges(requests), f"{root}/edges")
    query = start_feed_publish(table_stream(spark, base, "posts"), edges, f"{root}/out", f"{root}/checkpoint", depth,
                               hot=hot_followees(requests), buckets=EDGE_BUCKETS)
    query.awaitTermination()
    return current_inbox(spark, f"{root}/out", depth)


__all__ = ["post_store", "edge_store", "start_feed_publish", "current_store", "current_inbox", "current_timeline",
           "feed_publish_stream_job"]
