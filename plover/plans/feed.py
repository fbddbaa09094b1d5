"""Microblog feed: content store, follow graph, fan-out inboxes and timelines.

The store holds each post once under ``<uid>_<epoch ms>``; the follow graph is one
edge table ``(follower, followee, since_ms)``; an inbox pointer is a post pushed to a
fan who followed its author no later than the post. All users are served at once.

Fan-out is computed without pairing every post with every fan: a reader's newest
eligible posts from an author are always among the author's newest posts overall
(eligibility is a suffix in time), so each author is first cut to its newest
``depth`` posts by a limited window, and only those meet the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.scalars import composite_key, utc_day_of_millis
from plover.operators.ordered import count_earlier, rank_in_time, top_k_per_group
from plover.operators.row_id import row_number_within
from plover.operators.skew import hot_keys, salted_join
from plover.session import save
from plover.sources.tables import read_table

INBOX_DEPTH = 2


def post_store(posts: DataFrame) -> DataFrame:
    """``(post_key, author, ts_ms, content)``: one row per key, the latest request winning.

    Grouping by the key's two parts lets a filter on the author reach the scan.
    """
    newest = posts.groupBy("uid", "ts_ms").agg(F.max(F.struct("post_seq", "content")).alias("p"))
    return newest.select(composite_key(F.col("uid"), F.col("ts_ms")).alias("post_key"), F.col("uid").alias("author"),
                         "ts_ms", F.col("p.content").alias("content"))


def _named_pairs(requests: DataFrame) -> DataFrame:
    return (requests.select(F.col("uid").alias("follower"), F.explode("followees").alias("followee"), "ts_ms")
            .where(F.col("followee").isNotNull()))


def follow_edges(requests: DataFrame) -> DataFrame:
    """``(follower, followee, since_ms)``: distinct pairs, since the first request naming them."""
    return _named_pairs(requests).groupBy("follower", "followee").agg(F.min("ts_ms").alias("since_ms"))


def remaining_edges(requests: DataFrame, unfollows: DataFrame) -> DataFrame:
    """The edges left after unfollow requests (rows like follow requests).

    A pair counts from its first follow since the last unfollow; at equal times the unfollow comes first.
    """
    pair = ["follower", "followee"]
    left = _named_pairs(unfollows).groupBy(*pair).agg(F.max("ts_ms").alias("left_ms"))
    follows = _named_pairs(requests).distinct().join(left, pair, "left")
    return (follows.where(F.col("left_ms").isNull() | (F.col("ts_ms") >= F.col("left_ms")))
            .groupBy(*pair).agg(F.min("ts_ms").alias("since_ms")))


def relation_cells(edges: DataFrame) -> DataFrame:
    """Each follow as the follower's ``attends`` cell and the followee's ``fans`` cell."""
    both = F.array(
        F.struct(F.col("follower").alias("row_key"), F.lit("attends").alias("family"),
                 F.col("followee").alias("qualifier")),
        F.struct(F.col("followee").alias("row_key"), F.lit("fans").alias("family"),
                 F.col("follower").alias("qualifier")))
    return (edges.select(F.inline(both), "since_ms")
            .select("row_key", "family", "qualifier", F.col("qualifier").alias("value"), "since_ms"))


def newest_posts(store: DataFrame, depth: int = INBOX_DEPTH) -> DataFrame:
    return top_k_per_group(store, ["author"], [F.col("ts_ms").desc()], depth)


def hot_followees(requests: DataFrame) -> list[int]:
    """Users named in a large share of follow requests, from one map-side sketch pass
    over the raw request lists (repeats included: the list only steers placement)."""
    return hot_keys(requests.select(F.explode("followees").alias("followee")), "followee")


def inbox(store: DataFrame, edges: DataFrame, depth: int = INBOX_DEPTH,
          backfill: bool = False, with_content: bool = False, hot: list[int] | None = None) -> DataFrame:
    """Inbox pointers ``(reader, author, post_key, ts_ms)``: the ``depth`` newest received posts.

    Without backfill a fan receives posts made at or after the follow; with backfill,
    every post of the followed author. Followees with a large share of all edges
    (``hot``, found from the edges when not given) are salted, so their fans are spread
    over many tasks.
    """
    top = newest_posts(store, depth)
    condition = None if backfill else (F.col("ts_ms") >= F.col("since_ms"))
    joined = salted_join(edges.select("follower", "followee", "since_ms"), top, "followee", "author",
                         spread_by=["follower"], condition=condition, hot=hot)
    cols = [F.col("follower").alias("reader"), "author", "post_key", "ts_ms"]
    if with_content:
        cols.append("content")
    return joined.select(*cols)


def resolve_pointers(pointers: DataFrame, store: DataFrame) -> DataFrame:
    """Inbox pointers joined to the stored posts; a pointer whose post is missing gives no row.

    A popular author's post is pointed to by every fan, so hot keys are salted.
    """
    joined = salted_join(pointers.select("reader", "author", "post_key", "ts_ms"),
                         store.select(F.col("post_key").alias("stored_key"), "content"),
                         "post_key", "stored_key", spread_by=["reader"])
    return joined.select("reader", "author", "post_key", "ts_ms", "content")


def number_pages(resolved: DataFrame) -> DataFrame:
    """Number each reader's rows by author, then newest first (a reader following very
    many authors is numbered across several tasks)."""
    numbered = row_number_within(resolved, ["reader"], [F.col("author").asc(), F.col("ts_ms").desc()], out="pos")
    return numbered.select("reader", "pos", "author", "post_key", "ts_ms", "content")


def timeline(store: DataFrame, edges: DataFrame, depth: int = INBOX_DEPTH, hot: list[int] | None = None) -> DataFrame:
    """Every reader's home page: pointers resolved to content, by author then newest first.

    The content travels with each author's newest posts through the fan-out join, so
    freshly computed pointers need no second lookup; ``stored_timeline`` serves stored pointers.
    """
    return number_pages(inbox(store, edges, depth, with_content=True, hot=hot))


def backfill_stamps(store: DataFrame, edges: DataFrame, depth: int = INBOX_DEPTH) -> DataFrame:
    """Versions a backfill would give a new follow's earlier posts.

    The author's posts before the follow, in key order, are stamped ``since_ms``,
    ``since_ms + 1`` and so on; the ``depth`` highest stamps survive. An author's keys order
    like their times among times with equally many digits. So for each number of digits, an edge
    gets its count of earlier posts from an as-of count and is joined to just the last ``depth``
    of them by the posts' positions in time; the greatest keys of these survive. Both counts are
    bucketed in time, so a prolific author is never handled by a single task; where many readers
    want the same post, Spark splits that partition of the join as it runs.
    """
    posts = store.select("author", F.length(F.col("ts_ms").cast("string")).alias("digits"), "ts_ms", "post_key")
    digits = [F.lit(r.digits) for r in posts.select("digits").distinct().collect()]
    numbered = rank_in_time(posts, ["author", "digits"], "ts_ms")
    probes = edges.select(F.col("followee").alias("author"), F.explode(F.array(*digits).cast("array<int>")).alias("digits"),
                          F.col("follower").alias("reader"), "since_ms")
    counted = count_earlier(posts.select("author", "digits", "ts_ms"), probes, ["author", "digits"], "ts_ms",
                            "since_ms", out="n")
    wanted = (counted.where(F.col("n") > 0)
              .select("reader", "author", "digits", "since_ms", "n",
                      F.explode(F.sequence(F.greatest(F.col("n") - depth + 1, F.lit(1)), F.col("n"))).alias("idx")))
    last = (wanted.join(numbered.drop("ts_ms"), ["author", "digits", "idx"])
            .groupBy("reader", "author", "since_ms")
            .agg(F.sum(F.when(F.col("idx") == F.col("n"), F.col("n"))).alias("n"),
                 F.slice(F.sort_array(F.collect_list("post_key"), asc=False), 1, depth).alias("keys")))
    return (last.select("*", F.posexplode("keys").alias("back", "post_key"))
            .select("reader", "author", "post_key", (F.col("since_ms") + F.col("n") - 1 - F.col("back")).cast("bigint").alias("version")))


def fanout_volume(store: DataFrame, edges: DataFrame) -> DataFrame:
    """Per author: stored posts, and inbox writes before the depth cap (posts times eligible fans)."""
    posts = store.groupBy("author").agg(F.count(F.lit(1)).alias("posts"))
    probes = edges.select(F.col("followee").alias("author"), "since_ms")
    earlier = count_earlier(store.select("author", "ts_ms"), probes, ["author"], "ts_ms",
                            "since_ms", out="n")
    per_author = earlier.groupBy("author").agg(F.count(F.lit(1)).alias("fans"), F.sum("n").alias("before"))
    pointers = F.col("posts") * F.coalesce("fans", F.lit(0)) - F.coalesce("before", F.lit(0))
    return (posts.join(per_author, "author", "left")
            .select("author", F.col("posts").cast("bigint"), pointers.cast("bigint").alias("pointers")))


def follower_counts(edges: DataFrame) -> DataFrame:
    """Per uid: edges it follows and edges following it, in one aggregation."""
    sides = edges.select(F.inline(F.array(
        F.struct(F.col("follower").alias("uid"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("followee").alias("uid"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return sides.groupBy("uid").agg(F.sum("o").cast("bigint").alias("followees"),
                                    F.sum("i").cast("bigint").alias("fans"))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Pairs following each other, found by grouping each edge under its unordered pair."""
    e = edges.where(F.col("follower") != F.col("followee"))
    pair = e.select(F.least("follower", "followee").alias("user_a"),
                    F.greatest("follower", "followee").alias("user_b"),
                    (F.col("follower") < F.col("followee")).alias("forward"), "since_ms")
    grouped = pair.groupBy("user_a", "user_b").agg(
        F.countDistinct("forward").alias("dirs"), F.max("since_ms").alias("since_ms"))
    return grouped.where(F.col("dirs") == 2).select("user_a", "user_b", "since_ms")


def posts_per_author_day(store: DataFrame) -> DataFrame:
    return (store.groupBy("author", utc_day_of_millis(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts")))


def key_collisions(posts: DataFrame) -> DataFrame:
    """Posts whose key was overwritten by a later request for the same author and millisecond."""
    keyed = (posts.select("post_seq", composite_key(F.col("uid"), F.col("ts_ms")).alias("post_key"), "content")
             .distinct())
    winners = keyed.groupBy("post_key").agg(F.max("post_seq").alias("winner_seq"))
    return (keyed.join(winners, "post_key").where(F.col("post_seq") != F.col("winner_seq"))
            .select("post_seq", "post_key", "content", "winner_seq"))


def user_posts(store: DataFrame, users: list[str]) -> DataFrame:
    """All posts of the given users, matching the author exactly, in key order."""
    return (store.where(F.col("author").isin(users))
            .select("author", "post_key", "ts_ms", "content").orderBy("post_key"))


def user_posts_substring(store: DataFrame, uid: str) -> DataFrame:
    """Posts whose key contains ``<uid>_`` ignoring case, as a substring (no wildcards)."""
    needle = (uid + "_").lower()
    return (store.where(F.lower(F.col("post_key")).contains(F.lit(needle)))
            .select("post_key", "author", "content"))


def home_pointers(store: DataFrame, edges: DataFrame, reader: str, depth: int = INBOX_DEPTH) -> DataFrame:
    """One reader's received posts; only the reader's edges and the followees' posts are read,
    and one reader's edges name each followee once, so no key is hot."""
    mine = edges.where(F.col("follower") == F.lit(reader))
    theirs = store.join(mine.select(F.col("followee").alias("author")), "author", "left_semi")
    return inbox(theirs, mine, depth, with_content=True, hot=[])


def home_page(store: DataFrame, edges: DataFrame, reader: str, depth: int = INBOX_DEPTH) -> DataFrame:
    """One reader's timeline."""
    return number_pages(home_pointers(store, edges, reader, depth)).drop("reader")


def lookup_audit(store: DataFrame, edges: DataFrame) -> DataFrame:
    """What the substring look-up returns for every user: own posts, and those of how many other authors.

    ``<uid>_`` can only end where an author's name, followed by ``_``, has an underscore. So each
    author is listed under the endings before these, of the lengths that uids have, and users meet
    authors by equality. Posts are counted per author first.
    """
    authors = save(store.groupBy("author").agg(F.count(F.lit(1)).alias("posts")))
    users = save(edges.select(F.explode(F.array("follower", "followee")).alias("uid")).unionByName(authors.select(F.col("author").alias("uid"))).distinct())
    lengths = [r[0] for r in users.select(F.length(F.lower("uid"))).distinct().collect()]
    named = authors.select("posts", F.concat(F.lower("author"), F.lit("_")).alias("name"), F.array(*map(F.lit, lengths)).cast("array<int>").alias("lengths"))
    endings = F.expr("""array_distinct(flatten(transform(filter(sequence(1, length(name)), p -> substring(name, p, 1) = '_'),
                        p -> transform(filter(lengths, n -> n < p), n -> substring(name, p - n, n)))))""")
    returned = (named.select("posts", F.explode(endings).alias("ending")).groupBy("ending")
                .agg(F.sum("posts").alias("all_posts"), F.count(F.lit(1)).alias("all_authors")))
    own = F.coalesce("posts", F.lit(0))
    return (users.join(returned, F.lower("uid") == F.col("ending"), "left").join(authors, F.col("uid") == F.col("author"), "left")
            .select("uid", own.cast("bigint").alias("own_posts"), (F.coalesce("all_posts", F.lit(0)) - own).alias("foreign_posts"),
                    (F.coalesce("all_authors", F.lit(0)) - F.when(F.col("posts").isNull(), 0).otherwise(1)).cast("bigint").alias("foreign_authors")))


# Jobs over the tables under ``base``.

def _store(spark: SparkSession, base: str) -> DataFrame:
    return post_store(read_table(spark, base, "posts"))


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return follow_edges(read_table(spark, base, "follow_requests"))


def _hot(spark: SparkSession, base: str) -> list[int]:
    return hot_followees(read_table(spark, base, "follow_requests"))


def _snapshot(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a store's table, as ``name`` below ``target`` if given, and return it as read back."""
    return save(df, target and f"{target}/{name}")


def apply_removals(posts: DataFrame, requests: DataFrame, unfollows: DataFrame, deleted: DataFrame,
                   depth: int = INBOX_DEPTH, target: str | None = None) -> DataFrame:
    """Write the relation store, content store and inboxes as they stand after unfollows and deletions.

    ``deleted`` holds the ``post_key`` of each deleted post; the next newest post takes its place in
    the inboxes. Returns the inboxes.
    """
    edges = remaining_edges(requests, unfollows)
    _snapshot(relation_cells(edges), "relation_store", target)
    store = _snapshot(post_store(posts).join(deleted.select("post_key").distinct(), "post_key", "left_anti"),
                      "content_store", target)
    return _snapshot(inbox(store, edges, depth, hot=hot_followees(requests)), "inbox", target)


def post_content_store_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _snapshot(_store(spark, base), "content_store", target)


def feed_follow_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _snapshot(relation_cells(_edges(spark, base)), "relation_store", target)


def feed_publish_job(spark: SparkSession, base: str, depth: int = INBOX_DEPTH, target: str | None = None) -> DataFrame:
    store = _snapshot(_store(spark, base), "content_store", target)
    return _snapshot(inbox(store, _edges(spark, base), depth, hot=_hot(spark, base)), "inbox", target)


def feed_follow_backfill_job(spark: SparkSession, base: str, depth: int = INBOX_DEPTH, target: str | None = None) -> DataFrame:
    return _snapshot(inbox(_store(spark, base), _edges(spark, base), depth, backfill=True, hot=_hot(spark, base)),
                     "inbox_backfill", target)


def backfill_version_stamps_job(spark: SparkSession, base: str) -> DataFrame:
    return backfill_stamps(_store(spark, base), _edges(spark, base))


def archive_version_stamps_job(spark: SparkSession, base: str) -> DataFrame:
    """Version stamps for posts taken over from older services, whose times have fewer digits; with each post's time."""
    stamps = backfill_stamps(post_store(read_table(spark, base, "archive_posts")), _edges(spark, base))
    return stamps.select("reader", "author", "post_key", F.substring_index("post_key", "_", -1).cast("bigint").alias("ts_ms"), "version")


def post_lookup_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return lookup_audit(_store(spark, base), _edges(spark, base))


def stored_timeline(inbox_rows: DataFrame, content: DataFrame, depth: int = INBOX_DEPTH) -> DataFrame:
    """Every reader's home page from stored pointers and posts.

    Each cell keeps its ``depth`` newest versions; a pointer whose post is gone gives no row. Only
    pointers are numbered, the content joins them last.
    """
    newest = top_k_per_group(inbox_rows, ["reader", "author"], [F.col("version").desc()], depth)
    kept = salted_join(newest.select("reader", "author", "version", "post_key"),
                       content.select(F.col("post_key").alias("stored_key")), "post_key", "stored_key", spread_by=["reader"])
    numbered = row_number_within(kept.select("reader", "author", "version", "post_key"), ["reader"],
                                 [F.col("author").asc(), F.col("version").desc()])
    return salted_join(numbered, content.select(F.col("post_key").alias("stored_key"), "content"), "post_key", "stored_key",
                       spread_by=["reader"]).select("reader", "pos", "author", "post_key", "version", "content")


def feed_timeline_from_store_job(spark: SparkSession, base: str) -> DataFrame:
    return stored_timeline(read_table(spark, base, "inbox_store"), read_table(spark, base, "content_store"))


def feed_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    return timeline(_store(spark, base), _edges(spark, base), hot=_hot(spark, base))


def feed_home_page_job(spark: SparkSession, base: str, reader: str = "5") -> DataFrame:
    return home_page(_store(spark, base), _edges(spark, base), reader)


def feed_user_posts_job(spark: SparkSession, base: str, users: tuple[str, ...] = ("1", "11")) -> DataFrame:
    return user_posts(_store(spark, base), list(users))


def feed_user_posts_substring_job(spark: SparkSession, base: str, uid: str = "1") -> DataFrame:
    return user_posts_substring(_store(spark, base), uid)


def follower_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return follower_counts(_edges(spark, base))


def mutual_follows_job(spark: SparkSession, base: str) -> DataFrame:
    return mutual_follows(_edges(spark, base))


def fanout_volume_by_author_job(spark: SparkSession, base: str) -> DataFrame:
    return fanout_volume(_store(spark, base), _edges(spark, base))


def posts_per_author_day_job(spark: SparkSession, base: str) -> DataFrame:
    return posts_per_author_day(_store(spark, base))


def post_key_collisions_job(spark: SparkSession, base: str) -> DataFrame:
    return key_collisions(read_table(spark, base, "posts"))


# Expected-result SQL (DuckDB dialect) for the tests.

STORE_SQL = """
SELECT post_key, uid AS author, ts_ms, content
FROM (SELECT uid || '_' || CAST(ts_ms AS VARCHAR) AS post_key, *,
             row_number() OVER (PARTITION BY uid || '_' || CAST(ts_ms AS VARCHAR) ORDER BY post_seq DESC) AS rn
      FROM posts) p
WHERE rn = 1
"""

EDGES_SQL = """
SELECT uid AS follower, f AS followee, min(ts_ms) AS since_ms
FROM (SELECT uid, unnest(followees) AS f, ts_ms FROM follow_requests) x
WHERE f IS NOT NULL
GROUP BY uid, f
"""

FEED_FOLLOW_SQL = f"""
SELECT follower AS row_key, 'attends' AS family, followee AS qualifier, followee AS value, since_ms FROM ({EDGES_SQL}) e
UNION ALL
SELECT followee, 'fans', follower, follower, since_ms FROM ({EDGES_SQL}) e
"""

FEED_PUBLISH_SQL = f"""
SELECT reader, author, post_key, ts_ms
FROM (SELECT e.follower AS reader, s.author, s.post_key, s.ts_ms,
             row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.ts_ms DESC) AS rn
      FROM ({EDGES_SQL}) e JOIN ({STORE_SQL}) s ON s.author = e.followee AND s.ts_ms >= e.since_ms) x
WHERE rn <= 2
"""

FEED_FOLLOW_BACKFILL_SQL = f"""
SELECT reader, author, post_key, ts_ms
FROM (SELECT e.follower AS reader, s.author, s.post_key, s.ts_ms,
             row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.ts_ms DESC) AS rn
      FROM ({EDGES_SQL}) e JOIN ({STORE_SQL}) s ON s.author = e.followee) x
WHERE rn <= 2
"""

BACKFILL_VERSION_STAMPS_SQL = f"""
SELECT reader, author, post_key, CAST(version AS BIGINT) AS version
FROM (SELECT e.follower AS reader, s.author, s.post_key,
             e.since_ms + row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.post_key) - 1 AS version,
             row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.post_key DESC) AS back
      FROM ({EDGES_SQL}) e JOIN ({STORE_SQL}) s ON s.author = e.followee AND s.ts_ms < e.since_ms) x
WHERE back <= 2
"""

FEED_TIMELINE_SQL = f"""
SELECT i.reader, CAST(row_number() OVER (PARTITION BY i.reader ORDER BY i.author, i.ts_ms DESC) AS INTEGER) AS pos,
       i.author, i.post_key, i.ts_ms, s.content
FROM ({FEED_PUBLISH_SQL}) i JOIN ({STORE_SQL}) s ON i.post_key = s.post_key
"""

FEED_HOME_PAGE_SQL = f"""
SELECT pos, author, post_key, ts_ms, content FROM ({FEED_TIMELINE_SQL}) t WHERE reader = '5'
"""

FEED_USER_POSTS_SQL = f"""
SELECT author, post_key, ts_ms, content FROM ({STORE_SQL}) s WHERE author IN ('1', '11')
"""

FEED_USER_POSTS_SUBSTRING_SQL = f"""
SELECT post_key, author, content FROM ({STORE_SQL}) s WHERE contains(lower(post_key), '1_')
"""

FOLLOWER_COUNTS_SQL = f"""
SELECT uid, CAST(sum(o) AS BIGINT) AS followees, CAST(sum(i) AS BIGINT) AS fans
FROM (SELECT follower AS uid, 1 AS o, 0 AS i FROM ({EDGES_SQL}) a
      UNION ALL SELECT followee, 0, 1 FROM ({EDGES_SQL}) b) x
GROUP BY uid
"""

MUTUAL_FOLLOWS_SQL = f"""
SELECT a.follower AS user_a, a.followee AS user_b, greatest(a.since_ms, b.since_ms) AS since_ms
FROM ({EDGES_SQL}) a JOIN ({EDGES_SQL}) b ON a.follower = b.followee AND a.followee = b.follower
WHERE a.follower < a.followee
"""

FANOUT_VOLUME_SQL = f"""
SELECT s.author, CAST(s.posts AS BIGINT) AS posts, CAST(coalesce(p.pointers, 0) AS BIGINT) AS pointers
FROM (SELECT author, count(*) AS posts FROM ({STORE_SQL}) x GROUP BY author) s
LEFT JOIN (SELECT st.author, count(*) AS pointers
           FROM ({STORE_SQL}) st JOIN ({EDGES_SQL}) e ON e.followee = st.author AND e.since_ms <= st.ts_ms
           GROUP BY st.author) p ON s.author = p.author
"""

POSTS_PER_AUTHOR_DAY_SQL = f"""
SELECT author, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS posts
FROM ({STORE_SQL}) s GROUP BY 1, 2
"""

POST_KEY_COLLISIONS_SQL = """
SELECT post_seq, post_key, content, winner_seq
FROM (SELECT post_seq, post_key, content, max(post_seq) OVER (PARTITION BY post_key) AS winner_seq
      FROM (SELECT DISTINCT post_seq, uid || '_' || CAST(ts_ms AS VARCHAR) AS post_key, content FROM posts) d) x
WHERE post_seq <> winner_seq
"""

STORED_TIMELINE_SQL = """
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY reader, author ORDER BY version DESC) AS age FROM inbox_store)
SELECT reader, CAST(row_number() OVER (PARTITION BY reader ORDER BY author, version DESC) AS INTEGER) AS pos,
       author, post_key, version, content
FROM newest JOIN content_store USING (post_key) WHERE age <= 2
"""

POST_LOOKUP_AUDIT_SQL = f"""
WITH authors AS (SELECT author, count(*) AS posts FROM ({STORE_SQL}) s GROUP BY 1),
users AS (SELECT author AS uid FROM authors UNION SELECT follower FROM ({EDGES_SQL}) e UNION SELECT followee FROM ({EDGES_SQL}) f)
SELECT uid, CAST(coalesce(sum(posts) FILTER (WHERE author = uid), 0) AS BIGINT) AS own_posts,
       CAST(coalesce(sum(posts) FILTER (WHERE author <> uid), 0) AS BIGINT) AS foreign_posts,
       count(author) FILTER (WHERE author <> uid) AS foreign_authors
FROM users LEFT JOIN authors ON contains(lower(author) || '_', lower(uid) || '_') GROUP BY uid
"""

ARCHIVE_VERSION_STAMPS_SQL = f"""
SELECT reader, author, post_key, ts_ms, CAST(version AS BIGINT) AS version
FROM (SELECT e.follower AS reader, s.author, s.post_key, s.ts_ms,
             e.since_ms + row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.post_key) - 1 AS version,
             row_number() OVER (PARTITION BY e.follower, s.author ORDER BY s.post_key DESC) AS back
      FROM ({EDGES_SQL}) e JOIN ({STORE_SQL.replace("FROM posts", "FROM archive_posts")}) s ON s.author = e.followee AND s.ts_ms < e.since_ms) x
WHERE back <= 2
"""
