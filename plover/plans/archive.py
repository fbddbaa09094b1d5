"""A standing archive of the access log by day, with rejected messages in a standing quarantine.

A day can be loaded again, after a failure or a correction, and then stands as last loaded. Nothing
is deleted for that: each load writes folders of its own, ``day=<day>/load=<id>``, and is entered
into the archive's list of loads once both of its parts are written. Readers take each day's last
listed load, so a load that broke off is never seen.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.plans.access import ACCESS_TOPIC, RECORD_FIELDS, decode

LOADS = "place bigint, load string, day date"
ACCEPTED = ("partition int, offset bigint, time string, longitude double, latitude double, openid string, page string, evnet_type int, "
            "day date, load string")
REJECTED = "partition int, offset bigint, key string, value string, day date, load string"


class AccessArchive:
    """Accepted records below ``archive`` and rejected messages below ``quarantine``; later loads add to both."""

    def __init__(self, spark: SparkSession, archive: str, quarantine: str):
        self.spark, self.archive, self.quarantine = spark, archive, quarantine
        for path, schema in ((archive, ACCEPTED), (quarantine, REJECTED)):
            spark.createDataFrame([], schema).write.partitionBy("day", "load").mode("append").parquet(path)
        spark.createDataFrame([], LOADS).coalesce(1).write.mode("ignore").parquet(f"{archive}/_loads")

    def load(self, messages: DataFrame, topic: str = ACCESS_TOPIC) -> None:
        """Decode the topic's messages once and store them; each of their days replaces what it held.

        A message's day is the UTC date of its broker time. A repeated ``(partition, offset)`` is one message.
        """
        load = uuid.uuid4().hex
        decoded = decode(messages.where(F.col("topic") == topic).withColumn("day", F.to_date("timestamp")))
        ok = F.col("accepted")
        rows = decoded.select("day", F.lit(load).alias("load"), "accepted", "partition", "offset", *RECORD_FIELDS,
                              *[F.when(~ok, F.col(c)).alias(c) for c in ("key", "value")]).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for path, part, columns in ((self.archive, ok, RECORD_FIELDS), (self.quarantine, ~ok, ["key", "value"])):
                # Few files per day, and several for a day too large for one.
                (rows.where(part).select("partition", "offset", *columns, "day", "load").hint("rebalance", "day")
                 .write.partitionBy("day", "load").mode("append").parquet(path))
            place = (self._loads().agg(F.max("place")).first()[0] or 0) + 1
            (rows.select(F.lit(place).cast("long").alias("place"), "load", "day").distinct().coalesce(1)
             .write.mode("append").parquet(f"{self.archive}/_loads"))
        finally:
            rows.unpersist()

    def _loads(self) -> DataFrame:
        return self.spark.read.schema(LOADS).parquet(f"{self.archive}/_loads")

    def _current(self, path: str, schema: str) -> DataFrame:
        last = self._loads().groupBy("day").agg(F.max_by("load", "place").alias("load"))  # one row per day
        return self.spark.read.schema(schema).parquet(path).join(F.broadcast(last), ["day", "load"]).drop("load")

    def accepted(self) -> DataFrame:
        """``(day, partition, offset, ...)``: the records as last loaded."""
        return self._current(self.archive, ACCEPTED)

    def rejected(self) -> DataFrame:
        """``(day, partition, offset, key, value)``: the messages set aside, as last loaded."""
        return self._current(self.quarantine, REJECTED)

    def account(self, messages: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
        """``(day, messages, accepted, rejected)``: the log's messages per day beside what is stored of them."""
        logged = messages.where(F.col("topic") == topic).select(F.to_date("timestamp").alias("day"), "partition", "offset").distinct()
        counted = [rows.groupBy("day").agg(F.count(F.lit(1)).alias(name)) for name, rows in
                   (("messages", logged), ("accepted", self.accepted()), ("rejected", self.rejected()))]
        found = counted[0].join(counted[1], "day", "full").join(counted[2], "day", "full")
        return found.na.fill(0, ["messages", "accepted", "rejected"])
