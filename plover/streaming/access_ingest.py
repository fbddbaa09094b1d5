"""Streaming ingestion of the access topic into Parquet, with a quarantine for rejects.

Each micro-batch is decoded once and written under its batch id. A row has ``status`` accepted,
with the six-field record, or rejected, with the raw key and value. The checkpoint moves on only
after a batch is written, and a replayed batch rewrites its own folder, so a restart neither
loses nor repeats rows, however far a partition lags behind the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.plans.access import ACCESS_TOPIC, RECORD_FIELDS, decode
from plover.session import scratch_path
from plover.streaming.batches import SeenOffsets, prepare, read_batches, write_batch
from plover.streaming.sources import table_stream

ROWS = (T.StructType().add("partition", "integer").add("offset", "long").add("key", "string").add("value", "string")
        .add("time", "string").add("longitude", "double").add("latitude", "double").add("openid", "string")
        .add("page", "string").add("evnet_type", "integer").add("status", "string"))


def ingest_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages tagged ``accepted`` or ``rejected``."""
    decoded, ok = decode(messages), F.col("accepted")
    return decoded.select(
        "partition", "offset",
        F.when(~ok, F.col("key")).alias("key"), F.when(~ok, F.col("value")).alias("value"),
        *[F.when(ok, F.col(f)).alias(f) for f in RECORD_FIELDS],
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"))


def start_access_ingest(envelopes: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                        topic: str = ACCESS_TOPIC, then: Callable[[DataFrame, int], None] | None = None):
    """Write the topic's messages batch by batch; ``then`` gets each batch's rows as written.

    A batch without messages of the topic writes nothing.
    """
    spark = envelopes.sparkSession
    prepare(spark, sink_path, ROWS)
    seen = SeenOffsets(spark, sink_path, {"partition": "int"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.where(F.col("topic") == topic)
        written = spark.createDataFrame([], ROWS)
        if not messages.isEmpty():
            write_batch(ingest_rows(seen.unseen(messages, batch_id)), sink_path, batch_id)
            written = spark.read.schema(ROWS).parquet(f"{sink_path}/batch_id={batch_id}")
            if then:
                then(written, batch_id)
        seen.add(written, batch_id)

    return (envelopes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_accepted(spark: SparkSession, sink_path: str) -> DataFrame:
    return (read_batches(spark, sink_path, ROWS).where(F.col("status") == "accepted")
            .select("partition", "offset", *RECORD_FIELDS))


def read_rejected(spark: SparkSession, sink_path: str) -> DataFrame:
    return (read_batches(spark, sink_path, ROWS).where(F.col("status") == "rejected")
            .select("partition", "offset", "key", "value"))


def access_log_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the whole topic table to completion and return the accepted records."""
    root = scratch_path(spark, "access_ingest")
    start_access_ingest(table_stream(spark, base, "topic_messages"), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return read_accepted(spark, f"{root}/sink")
