"""Continuous per-minute access counts per page on event time.

Each micro-batch of the access ingestion writes the counts of its own records under its batch id;
readers add them up. There is no state and no watermark: a record counts in its own minute however
late it comes, and a wrong clock in one record touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.plans.access import events_per_minute
from plover.session import scratch_path
from plover.streaming.access_ingest import start_access_ingest
from plover.streaming.batches import prepare, read_batches, write_batch
from plover.streaming.sources import table_stream

COUNTS = T.StructType().add("window_start", "timestamp").add("page", "string").add("events", "long")


def start_minute_counts(envelopes: DataFrame, sink_path: str, counts_path: str, checkpoint: str, trigger: dict | None = None):
    """Ingest access messages and keep their counts beside them."""
    prepare(envelopes.sparkSession, counts_path, COUNTS)

    def count(rows: DataFrame, batch_id: int) -> None:
        write_batch(events_per_minute(rows.where(F.col("status") == "accepted")), counts_path, batch_id)

    return start_access_ingest(envelopes, sink_path, checkpoint, trigger, then=count)


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Count per window and page over all batches so far."""
    return (read_batches(spark, counts_path, COUNTS).groupBy("window_start", "page")
            .agg(F.sum("events").alias("events")))


def access_events_per_minute_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "minute_counts")
    query = start_minute_counts(table_stream(spark, base, "topic_messages"), f"{root}/sink", f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{root}/counts")
