import random

import pytest

from plover.plans import feed
from plover.streaming.live_feed import LiveFeed, feed_live_timeline_job
from tests.oracle import assert_matches, rows_of


def test_job_matches_sql(spark, sf001):
    assert_matches(feed_live_timeline_job(spark, sf001), sf001, feed.FEED_TIMELINE_SQL)


def made_batches(seed, count):
    """Made-up posts and requests in small batches, in no order of time, with repeats."""
    rng = random.Random(seed)
    users = ["1", "11", "2", "3", "4"]
    posts = [(n, rng.choice(users), rng.randrange(40), f"text {n}") for n in range(60)]
    requests = [(rng.choice(users), rng.randrange(40), rng.choices([*users, None], k=rng.randrange(4))) for _ in range(25)]
    rows = [(n, u, t, c, None) for n, u, t, c in posts] + [(None, u, t, None, f) for u, t, f in requests]
    rows += rng.choices(rows, k=15)
    rng.shuffle(rows)
    return posts, requests, [rows[i::count] for i in range(count)]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_batches_and_replays(spark, tmp_path, seed):
    posts, requests, batches = made_batches(seed, 7)
    live = LiveFeed(spark, str(tmp_path), every=3)  # snapshots before the batches 3 and 6
    schema = "post_seq bigint, uid string, ts_ms bigint, content string, followees array<string>"
    for number, rows in enumerate(batches):
        for _ in range(2 if number in (0, 3, 4) else 1):
            live.apply(spark.createDataFrame(rows, schema), number)
    store = feed.post_store(spark.createDataFrame(posts, "post_seq bigint, uid string, ts_ms bigint, content string"))
    edges = feed.follow_edges(spark.createDataFrame(requests, "uid string, ts_ms bigint, followees array<string>"))
    assert rows_of(live.timeline()) == rows_of(feed.timeline(store, edges))
    assert rows_of(live.relations()) == rows_of(feed.relation_cells(edges))


def test_a_lookup_reads_the_snapshot_and_the_batches_since(spark, tmp_path):
    live = LiveFeed(spark, str(tmp_path), every=3)
    for number in range(8):
        live.follows.add(spark.createDataFrame([("a", str(number), 1)], live.follows.schema), number)
    found = live.follows.matching(spark.createDataFrame([("2",), ("7",)], "u string"), 7)
    folders = {f.split("/follows/")[1].rsplit("/", 1)[0] for f in found.inputFiles()}
    assert {f for f in folders if f.startswith("added")} == {"added/batch=6", "added/batch=7"}
    assert {f.split("/")[1] for f in folders if f.startswith("snapshot")} == {"before=6"}
    assert {"2", "7"} <= {r.followee for r in found.collect()} and live.follows.read().count() == 8
