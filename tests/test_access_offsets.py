import json

import pytest
from pyspark.sql import functions as F

from plover.plans import access
from tests.oracle import duck


def _records_job(spark, base):
    return access.records(access.decode(access.access_messages(spark.read.parquet(f"{base}/topic_messages.parquet"))))


def _per_minute_job(spark, base):
    return access.events_per_minute(_records_job(spark, base))


def test_approx_visitors_within_tolerance(spark, sf001):
    got = {r.page: r.visitors_est for r in access.access_distinct_visitors_approx_job(spark, sf001).collect()}
    _, exact = duck(sf001, access.ACCESS_DISTINCT_VISITORS_EXACT_SQL)
    assert set(got) == {p for p, _ in exact}
    for page, n in exact:
        assert abs(got[page] - n) <= 0.1 * n


def _msgs(spark, values):
    rows = [("access", 0, i, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string")


def test_decoder_rules(spark):
    values = ['{bad', '', 'null', '[1]', '{"evnet_type":"x"}', None, '{}', '{"time":12,"evnet_type":"1"}',
              ' {"longitude":"3.5","openid":"o"} ', '{"time":true}', '{"evnet_type":1.5}', '{"event_type":2}',
              '{"page":"p"} trailing', '\n\t{"page":"q"}\r\n']
    d = access.decode(_msgs(spark, values))
    acc = {r.offset: tuple(r[f] for f in access.RECORD_FIELDS) for r in access.records(d).collect()}
    assert acc == {6: (None, 0.0, 0.0, None, None, 0), 7: ("12", 0.0, 0.0, None, None, 1),
                   8: (None, 3.5, 0.0, "o", None, 0), 11: (None, 0.0, 0.0, None, None, 0),
                   13: (None, 0.0, 0.0, None, "q", 0)}
    rej = sorted(r.offset for r in access.rejects(d).collect())
    assert rej == [0, 1, 2, 3, 4, 5, 9, 10, 12]


def test_encode_then_decode_round_trip(spark, sf001):
    recs = _records_job(spark, sf001)
    enc = access.encode(recs)
    again = access.records(access.decode(enc.select(F.lit("access").alias("topic"), "partition", "offset", "key", "value")))
    a = sorted(tuple(r) for r in recs.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b
    sample = enc.where(F.col("key").isNull()).limit(1).collect()
    for r in sample:
        assert "openid" not in json.loads(r.value)


def test_publish_offline_writes_parquet(spark, sf0001):
    out = access.access_event_publish_job(spark, sf0001)
    assert out.columns == ["partition", "offset", "topic", "key", "value"]
    assert out.count() == _records_job(spark, sf0001).count()
