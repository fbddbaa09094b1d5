import datetime

from plover.plans import access
from plover.streaming import access_ingest, minute_counts
from tests.oracle import assert_matches


def test_ingest_matches_expected_sql(spark, sf001):
    assert_matches(access_ingest.access_log_ingest_job(spark, sf001), sf001, access.ACCESS_LOG_INGEST_SQL)


def test_minute_counts_match_expected_sql(spark, sf001):
    assert_matches(minute_counts.access_events_per_minute_stream_job(spark, sf001), sf001,
                   access.ACCESS_EVENTS_PER_MINUTE_SQL)


MESSAGE = "topic string, partition int, offset long, key string, value string, timestamp timestamp_ntz"


def message(partition, offset, day, millis="1767225600000"):
    return ("access", partition, offset, "k", f'{{"time":"{millis}","page":"p"}}', datetime.datetime(2026, 1, day))
