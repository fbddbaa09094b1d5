import pytest

from plover.plans import feed
from plover.streaming import feed_stream
from tests.oracle import assert_matches


def test_stream_inbox_equals_batch_job(spark, sf001):
    assert_matches(feed_stream.feed_publish_stream_job(spark, sf001), sf001, feed.FEED_PUBLISH_SQL)
