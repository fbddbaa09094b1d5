import pytest
from pyspark.sql import functions as F

from plover.plans import feed
from tests.oracle import assert_matches

CASES = [
    (feed.feed_timeline_from_store_job, feed.STORED_TIMELINE_SQL),
    (feed.post_content_store_job, feed.STORE_SQL),
    (feed.feed_follow_job, feed.FEED_FOLLOW_SQL),
    (feed.feed_publish_job, feed.FEED_PUBLISH_SQL),
    (feed.feed_follow_backfill_job, feed.FEED_FOLLOW_BACKFILL_SQL),
    (feed.backfill_version_stamps_job, feed.BACKFILL_VERSION_STAMPS_SQL),
    (feed.feed_timeline_job, feed.FEED_TIMELINE_SQL),
    (feed.feed_home_page_job, feed.FEED_HOME_PAGE_SQL),
    (feed.feed_user_posts_job, feed.FEED_USER_POSTS_SQL),
    (feed.feed_user_posts_substring_job, feed.FEED_USER_POSTS_SUBSTRING_SQL),
    (feed.follower_counts_job, feed.FOLLOWER_COUNTS_SQL),
    (feed.mutual_follows_job, feed.MUTUAL_FOLLOWS_SQL),
    (feed.fanout_volume_by_author_job, feed.FANOUT_VOLUME_SQL),
    (feed.posts_per_author_day_job, feed.POSTS_PER_AUTHOR_DAY_SQL),
    (feed.post_key_collisions_job, feed.POST_KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_seq bigint, uid string, ts_ms bigint, content string")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "req_id bigint, uid string, followees array<string>, ts_ms bigint")


def test_follow_then_publish_and_backfill(spark):
    posts = _posts(spark, [(1, "B", 1, "p1"), (2, "B", 2, "p2"), (3, "B", 4, "p4")])
    reqs = _requests(spark, [(1, "A", ["B"], 3)])
    store, edges = feed.post_store(posts), feed.follow_edges(reqs)
    plain = sorted(r.ts_ms for r in feed.inbox(store, edges).collect())
    full = sorted(r.ts_ms for r in feed.inbox(store, edges, backfill=True).collect())
    assert plain == [4] and full == [2, 4]
    more = _posts(spark, [(1, "B", 1, "p1"), (2, "B", 2, "p2"), (3, "B", 4, "p4"), (4, "B", 5, "p5"), (5, "B", 6, "p6")])
    store2 = feed.post_store(more)
    assert sorted(r.ts_ms for r in feed.inbox(store2, edges).collect()) == [5, 6]
    assert sorted(r.ts_ms for r in feed.inbox(store2, edges, backfill=True).collect()) == [5, 6]


def test_version_stamps_follow_key_order(spark):
    posts = _posts(spark, [(i, "B", t, "p") for i, t in enumerate([9, 10, 11, 100, 5])] + [(9, "C", 3, "p")])
    edges = feed.follow_edges(_requests(spark, [(1, "A", ["B", "C"], 12), (2, "D", ["B"], 101), (3, "E", ["B"], 5)]))
    stamps = {tuple(r) for r in feed.backfill_stamps(feed.post_store(posts), edges).collect()}
    assert stamps == {("A", "B", "B_9", 15), ("A", "B", "B_5", 14), ("A", "C", "C_3", 12), ("D", "B", "B_9", 105), ("D", "B", "B_5", 104)}
    assert feed.backfill_stamps(feed.post_store(posts.limit(0)), edges).count() == 0


def test_follow_twice_and_empty_lists(spark):
    reqs = _requests(spark, [(1, "A", ["B", "B"], 3), (2, "A", ["B"], 9), (3, "C", [], 1), (4, "D", ["D"], 2)])
    cells = sorted(tuple(r) for r in feed.relation_cells(feed.follow_edges(reqs)).collect())
    assert cells == [("A", "attends", "B", "B", 3), ("B", "fans", "A", "A", 3),
                     ("D", "attends", "D", "D", 2), ("D", "fans", "D", "D", 2)]


def test_same_millisecond_later_request_wins(spark):
    posts = _posts(spark, [(1, "B", 7, "first"), (2, "B", 7, "second"), (2, "B", 7, "second")])
    assert [r.content for r in feed.post_store(posts).collect()] == ["second"]
    lost = feed.key_collisions(posts).collect()
    assert [(r.post_seq, r.winner_seq) for r in lost] == [(1, 2)]


def test_user_posts_exact_and_substring(spark):
    posts = _posts(spark, [(1, "1001", 5, "a"), (2, "1001a", 5, "b"), (3, "10012", 5, "c"), (4, "21001", 5, "d")])
    store = feed.post_store(posts)
    assert [r.post_key for r in feed.user_posts(store, ["1001"]).collect()] == ["1001_5"]
    assert sorted(r.post_key for r in feed.user_posts_substring(store, "1001").collect()) == ["1001_5", "21001_5"]


def test_dangling_pointer_gives_no_row(spark):
    pointers = spark.createDataFrame([("A", "B", "B_1", 1), ("A", "B", "B_9", 9)],
                                     "reader string, author string, post_key string, ts_ms bigint")
    store = feed.post_store(_posts(spark, [(1, "B", 1, "p1")]))
    got = [tuple(r) for r in feed.resolve_pointers(pointers, store).collect()]
    assert got == [("A", "B", "B_1", 1, "p1")]


def test_as_of_count_matches_brute_force_across_bucket_sizes(spark):
    import random
    from plover.operators.ordered import count_earlier, rank_in_time
    rng = random.Random(3)
    events = [("g%d" % rng.randint(0, 3), rng.randint(0, 10_000)) for _ in range(400)]
    probes = [("g%d" % rng.randint(0, 4), rng.randint(-50, 10_050), i) for i in range(150)]
    ev = spark.createDataFrame(events, "g string, t bigint")
    pr = spark.createDataFrame(probes, "g string, at bigint, id int")
    for width in (1, 97, 1000, 1_000_000):
        got = {r.id: r.n for r in count_earlier(ev, pr, ["g"], "t", "at", out="n", bucket_ms=width).collect()}
        want = {i: sum(1 for g2, t in events if g2 == g and t < at) for g, at, i in probes}
        assert got == want
    distinct = spark.createDataFrame(sorted({(g, t) for g, t in events}), "g string, t bigint")
    ranked = rank_in_time(distinct, ["g"], "t", bucket_ms=250).collect()
    for r in ranked:
        assert r.idx == 1 + sum(1 for g, t in {(g, t) for g, t in events} if g == r.g and t < r.t)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from plover.operators.skew import hot_keys, salted_join
    # made-up follow graph: user "h" is followed by most readers
    edges = [(f"r{i}", "h", i) for i in range(300)] + [(f"r{i}", f"a{i % 7}", i) for i in range(60)]
    posts = [("h", 5), ("h", 250), ("a1", 10), ("a3", 99), ("zz", 1)]
    e = spark.createDataFrame(edges, "follower string, followee string, since_ms bigint")
    p = spark.createDataFrame(posts, "author string, ts_ms bigint")
    from plover.operators.skew import key_hash
    h = spark.createDataFrame([("h",)], "followee string").select(key_hash("followee")).first()[0]
    assert hot_keys(e, "followee", 0.2) == [h]
    got = salted_join(e, p, "followee", "author", ["follower"], F.col("ts_ms") >= F.col("since_ms"),
                      share=0.2, salts=5)
    want = e.join(p, (e.followee == p.author) & (p.ts_ms >= e.since_ms))
    cols = ["follower", "followee", "since_ms", "author", "ts_ms"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_salted_join_on_two_keys(spark):
    from plover.operators.skew import salted_join
    # made-up pointers: most readers want the same (author, idx)
    big = spark.createDataFrame([(f"r{i}", "a", 3 if i < 90 else i % 4) for i in range(120)],
                                "reader string, author string, idx int")
    small = spark.createDataFrame([("a", j, f"a_{j}") for j in range(5)], "p_author string, p_idx int, post_key string")
    got = salted_join(big, small, ["author", "idx"], ["p_author", "p_idx"], ["reader"], share=0.1, salts=4)
    want = big.join(small, (big.author == small.p_author) & (big.idx == small.p_idx))
    cols = ["reader", "author", "idx", "post_key"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_follow_twice_with_backfill_gives_one_pointer(spark):
    posts = _posts(spark, [(1, "B", 1, "only")])
    reqs = _requests(spark, [(1, "A", ["B"], 3), (2, "A", ["B"], 5)])
    edges = feed.follow_edges(reqs)
    assert edges.count() == 1
    got = [(r.reader, r.post_key) for r in feed.inbox(feed.post_store(posts), edges, backfill=True).collect()]
    assert got == [("A", "B_1")]


def test_reapplying_posts_and_requests_changes_nothing(spark, sf0001):
    from tests.oracle import rows_of
    posts = spark.read.parquet(f"{sf0001}/posts.parquet")
    reqs = spark.read.parquet(f"{sf0001}/follow_requests.parquet")
    assert rows_of(feed.post_store(posts.unionByName(posts))) == rows_of(feed.post_store(posts))
    once = feed.relation_cells(feed.follow_edges(reqs))
    twice = feed.relation_cells(feed.follow_edges(reqs.unionByName(reqs)))
    assert rows_of(once) == rows_of(twice)


def test_no_followees_changes_nothing(spark):
    reqs = _requests(spark, [(1, "A", [], 3)])
    assert feed.follow_edges(reqs).count() == 0
    store = feed.post_store(_posts(spark, [(1, "B", 1, "x")]))
    assert feed.inbox(store, feed.follow_edges(reqs)).count() == 0


def test_salted_join_refuses_keys_of_different_types(spark):
    import pytest
    from plover.operators.skew import salted_join
    big = spark.createDataFrame([(1, "x")], "k int, v string")
    small = spark.createDataFrame([(1, "y")], "k2 bigint, w string")
    with pytest.raises(TypeError):
        salted_join(big, small, "k", "k2", ["v"], hot=[])
