"""Property checks over generated inputs (kept to a few examples: each runs Spark jobs)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from plover.plans import access

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


record = st.fixed_dictionaries({
    "time": st.one_of(st.none(), st.text(max_size=8), st.integers(0, 2**40).map(str)),
    "longitude": st.floats(-180, 180, allow_nan=False),
    "latitude": st.floats(-100, 100, allow_nan=False),
    "openid": st.one_of(st.none(), st.text(max_size=12)),
    "page": st.one_of(st.none(), st.text(max_size=12)),
    "evnet_type": st.integers(-5, 5),
})


@SETTINGS
@given(records=st.lists(record, min_size=1, max_size=30))
def test_encode_then_decode_gives_back_the_fields(spark, records):
    rows = [(0, i, None, json.dumps(r)) for i, r in enumerate(records)]
    msgs = spark.createDataFrame(rows, "partition int, offset bigint, key string, value string") \
        .withColumn("topic", F.lit("access"))
    decoded = access.records(access.decode(msgs))
    again = access.records(access.decode(access.encode(decoded).select("topic", "partition", "offset", "key", "value")))
    first = sorted(tuple(r) for r in decoded.collect())
    assert len(first) == len(records)
    assert first == sorted(tuple(r) for r in again.collect())
