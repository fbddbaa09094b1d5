"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and the
shards take turns claiming their best free slot. Each ends with an equal number of slots, and when
a shard joins or leaves, nearly all other slots keep their owner. A row finds its shard with one
hash and one look into the table, which has a fixed size and is broadcast.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.columns import column, unused
from plover.sources.tables import read_table

SLOTS = 65_537
SHARDS = 64


def claim_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot; ``slots`` is prime and at least the number of shards."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError(f"between 1 and {slots} different shards are needed")
    start = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1)
    free = slots
    while free:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            owner[start[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def with_shard(rows: DataFrame, key: str, shards: list[str]) -> DataFrame:
    """``rows`` with two more columns, ``slot_`` and ``shard_``, which get underscores where ``rows`` has such names.

    Rows with equal keys meet in one shard; null is a key like any other.
    """
    slot, shard = unused(rows, "slot_"), unused(rows, "shard_")
    owner = claim_slots(shards)
    table = rows.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], f"{slot} long, {shard} string")
    placed = rows.withColumn(slot, F.pmod(F.xxhash64(F.col(column(key))), F.lit(SLOTS)))
    return placed.join(F.broadcast(table), slot).select(*map(column, rows.columns), slot, shard)


def document_shards_job(spark: SparkSession, base: str) -> DataFrame:
    """The output shard of every document, and the size of its text."""
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    names = [f"shard-{i:05d}" for i in range(SHARDS)]
    return with_shard(docs, "doc_id", names).withColumnRenamed("slot_", "slot").withColumnRenamed("shard_", "shard")
