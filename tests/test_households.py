import datetime as dt
import json

import pytest

from plover.plans import access, cells, feed, warehouse


def test_sessions_end_only_after_a_longer_pause(spark):
    low, high = -2**63, 2**63 - 1
    times = [0, 1_800_000, 3_600_001, -1, -1_799_999, -3_700_000, low, high]
    records = spark.createDataFrame(
        [("v", "p", str(t)) for t in times] + [("v", None, "0"), ("w", None, "5"), ("w", "p", "5.0"), (None, "p", "5")],
        "openid string, page string, time string")
    got = {tuple(r) for r in access.sessions(records).collect()}
    assert got == {("v", -3_700_000, -3_700_000, 1, 1), ("v", -1_799_999, 1_800_000, 5, 1), ("v", 3_600_001, 3_600_001, 1, 1),
                   ("v", low, low, 1, 1), ("v", high, high, 1, 1), ("w", 5, 5, 1, 0)}


@pytest.mark.parametrize("ready", [{}, {"pause_ms": access.SESSION_PAUSE_MS, "order": ("page", "ms")}], ids=["plain", "by slot"])
def test_sessions_count_a_page_once_however_long_they_are(spark, ready):
    """Made-up visits: a repeated message, pages seen again in later half hours, records without page, visitor or integer time."""
    seen = [("v", "a", "10"), ("v", "b", "20"), ("v", "b", "20"), ("v", "a", "30"), ("v", None, "1790000"), ("v", "a", "1900000"),
            ("v", "c", "3650000"), ("v", "b", "3650000"), ("v", "a", "9000000"), ("w", "a", "7"), ("w", "a", "7"), ("w", None, "9"),
            ("u", None, "5"), (None, "a", "5"), ("u", "a", "x"), ("u", "a", None), ("", "", "-5")]
    log = [("access", 0, n, json.dumps({"openid": o, "page": p, "time": t})) for n, (o, p, t) in enumerate(seen)]
    log[2] = log[1]
    messages = spark.createDataFrame(log, "topic string, partition int, offset bigint, value string")
    found = access.sessions(access.distinct_records(messages, "openid", "page", "time", **ready))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("", -5, -5, 1, 1), ("u", 5, 5, 1, 0), ("v", 10, 3650000, 7, 3), ("v", 9000000, 9000000, 1, 1), ("w", 7, 9, 3, 1)]
    assert found.columns == ["openid", "start_ms", "end_ms", "events", "pages"]
    assert access.sessions(access.distinct_records(messages.where("false"), "openid", "page", "time", **ready)).collect() == []


def test_a_difference_between_report_and_export_is_counted(spark):
    built = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "name string, id bigint")
    stored = spark.createDataFrame([("a", 1), ("a ", 1), (None, 2)], "name string, id int")
    assert warehouse.unmatched_rows(built, stored) == (1, 1)
    assert warehouse.unmatched_rows(built, built) == (0, 0)


def test_following_again_starts_anew_and_deleted_posts_make_room(spark):
    shape = "uid string, followees array<string>, ts_ms bigint"
    requests = spark.createDataFrame([("r", ["a", "b", "c"], 10), ("r", ["a"], 30), ("r", ["c"], 20)], shape)
    unfollows = spark.createDataFrame([("r", ["a", "b", "c"], 20)], shape)
    assert {tuple(r) for r in feed.remaining_edges(requests, unfollows).collect()} == {("r", "a", 30), ("r", "c", 20)}
    posts = spark.createDataFrame([(i, "a", t, "text") for i, t in enumerate([25, 30, 31, 32, 33])],
                                  "post_seq bigint, uid string, ts_ms bigint, content string")
    deleted = spark.createDataFrame([("a_33",), ("a_31",)], "post_key string")
    got = {r.post_key for r in feed.apply_removals(posts, requests, unfollows, deleted).collect()}
    assert got == {"a_32", "a_30"}
