"""Lines that many documents share, such as menus and notices, kept in one document only.

Every long line is reduced to a hash of its key: the line without white space at its ends and with
A-Z in lower case. The hashes are range-partitioned and sorted, the largest document id first, so
that a task reads each key's documents in order: the first one keeps its lines, and from the second
on they go if enough documents follow. No text travels: what comes back is one compressed bitmap of
kept lines per document.

A very common line spans several partitions. A task can't decide about the first and the last key
that it reads, so it passes their rows on, and they are settled by one summary row per such key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import changes, text_blocks
from plover.llm.columns import unused
from plover.session import save
from plover.sources.tables import read_table

SHORTEST = 20
DOCUMENTS = 3
WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, shortest: int = SHORTEST) -> tuple[list[int], bytes]:
    """Numbers of the lines whose key has at least ``shortest`` characters, and the keys' 16-byte hashes."""
    lines, hashes = [], []
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip(WHITE).lower()
        if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
            lines.append(number)
            hashes.append(xxhash.xxh3_128_digest(key))
    return lines, b"".join(hashes)


def long_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """``(high, low, id, print, line)`` for every long line of ``(id, print, text)`` rows; ``high`` and ``low`` are its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(2)):
                found = [line_keys(data[a:b].tobytes(), shortest) for a, b in zip(offsets[:-1], offsets[1:])]
                rows = pa.array(np.repeat(np.arange(first, last), [len(lines) for lines, _ in found]))
                halves = np.frombuffer(b"".join(h for _, h in found), "<i8").reshape(-1, 2)
                numbers = np.array([n for lines, _ in found for n in lines], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows),
                                                  batch.column(1).take(rows), pa.array(numbers)], ["high", "low", "id", "print", "line"])

    return docs.mapInArrow(run, T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType()), docs.schema["id"],
                                              docs.schema["print"], T.StructField("line", T.IntegerType())]))


def later_occurrences(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    """Rows to drop from one sorted partition, with ``fresh`` null, and rows of its first and last key.

    Of the latter, ``fresh`` is 1 where a document begins and 0 on its further lines. If the last
    key has enough documents already, a single row without a line number stands for its first
    document and counts for ``documents``. Rows wait only while their key has fewer documents than that.
    """
    before, held, leader, first_key = None, None, None, True

    def answer(rows: pa.RecordBatch, fresh: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, fresh.cast(pa.int32())], [*rows.schema.names, "fresh"])

    for batch in batches:
        if not len(batch):
            continue
        rows = pa.concat_batches([x for x in (before, held, batch) if x is not None])
        context = int(before is not None)
        new_key = np.r_[not context, changes(rows.columns[:2])]
        new_document = new_key | np.r_[False, changes(rows.columns[:4])]
        starts = np.flatnonzero(new_key)
        known = int(starts[0]) if len(starts) else len(rows)  # rows before this one continue the key before
        if first_key:
            end = known if context else (int(starts[1]) if len(starts) > 1 else len(rows))
            fresh = new_document[context:end].astype(np.int32)
            yield answer(rows.slice(context, end - context), pa.array(fresh))
            starts = starts[starts >= end]
            first_key = not len(starts)
        else:
            yield answer(rows.slice(context, known - context), pa.nulls(known - context))
        held = None
        end = len(rows)
        if len(starts):
            run = np.cumsum(new_key[starts[0]:]) - 1
            place = np.cumsum(new_document[starts[0]:])
            place = place - place[starts - starts[0]][run]
            count = np.maximum.reduceat(place, starts - starts[0]) + 1
            drop = np.flatnonzero((place > 0) & (count[run] >= documents)) + starts[0]
            yield answer(rows.take(pa.array(drop)), pa.nulls(len(drop)))
            leader = rows.slice(starts[-1], 1)
            if count[-1] < documents:
                end = int(starts[-1])
                held = rows.slice(end)
        before = rows.slice(end - 1, 1) if end else None
    if held is not None:
        yield answer(held, pa.array(np.r_[True, changes(held.columns[:4])].astype(np.int32)))
    elif leader is not None:
        leader = leader.set_column(4, "line", pa.nulls(1, pa.int32()))
        yield answer(leader, pa.array([documents]))


def keep_bitmap(dropped: np.ndarray) -> bytes:
    """One bit per line up to the last dropped one, 1 if it stays, compressed; all later lines stay."""
    bits = np.ones(dropped.max() + 1, bool)
    bits[dropped] = False
    return zlib.compress(np.packbits(bits).tobytes() + bytes([-len(bits) % 8]))


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without its dropped lines, how many lines it had, and how many were dropped."""
    lines = text.split(b"\n")
    if keep is None:
        return text, len(lines), 0
    packed = zlib.decompress(keep)
    bits = np.unpackbits(np.frombuffer(packed[:-1], np.uint8))[:8 * (len(packed) - 1) - packed[-1]]
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def keep_bitmaps(docs: DataFrame, shortest: int = SHORTEST, documents: int = DOCUMENTS) -> DataFrame:
    """``(id, print, keep)`` for those rows ``(id, print, text)`` that lose a line.

    ``print`` tells apart texts that share an id; rows equal in both are one document. Of equal ids
    the one with the larger ``print`` counts as larger, and a null id is the smallest.
    """
    lines = long_lines(docs, shortest)
    order = [F.col("high"), F.col("low"), F.col("id").desc_nulls_last(), F.col("print").desc()]
    found = save(lines.repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(
        lambda batches: later_occurrences(batches, documents), lines.schema.add("fresh", T.IntegerType())))
    open_rows = found.where("fresh is not null")
    # Two keys per partition at most, so this table is small however common a line is.
    keys = (open_rows.groupBy("high", "low").agg(F.sum("fresh").alias("documents"), F.max(F.struct("id", "print")).alias("largest"))
            .where(F.col("documents") >= documents))
    settled = open_rows.join(F.broadcast(keys), ["high", "low"]).where("line is not null and struct(id, print) <> largest")
    gone = found.where("fresh is null").select("id", "print", "line").unionByName(settled.select("id", "print", "line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [keep_bitmap(lines.values.to_numpy()) for lines in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.binary())], ["id", "print", "keep"])

    per_document = gone.groupBy("id", "print").agg(F.collect_list("line").alias("lines"))
    return per_document.mapInArrow(run, T.StructType([docs.schema["id"], docs.schema["print"], T.StructField("keep", T.BinaryType())]))


def with_kept_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                    documents: int = DOCUMENTS, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept``: the text without lines that also stand in larger documents.

    Lines whose key has at least ``shortest`` characters and stands in at least ``documents``
    documents stay only in the one with the largest id. A null text reads as one empty line. With
    ``digest``, ``kept`` is the SHA-256 of the kept text. If ``docs`` has a column of a new name
    already, the new one gets underscores.
    """
    names = [unused(docs, n) for n in ("n_lines", "n_dropped", "kept")]
    of_id, of_print, keep = (unused(docs, n) for n in ("id_of", "print_of", "keep"))
    fingerprint = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    bitmaps = keep_bitmaps(docs.select(F.col(id_column).alias("id"), fingerprint.alias("print"), F.col(text).alias("text")), shortest, documents)
    rows = docs.join(bitmaps.toDF(of_id, of_print, keep), F.col(id_column).eqNullSafe(F.col(of_id)) & (fingerprint == F.col(of_print)), "left")
    rows = rows.drop(of_id, of_print)
    at, last, all_names = docs.columns.index(text), len(docs.columns), [*docs.columns, *names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(at)):
                bitmap = batch.column(last).slice(first, end - first).to_pylist()
                kept, lines, dropped = zip(*(kept_lines(data[a:b].tobytes(), k) for a, b, k in zip(offsets[:-1], offsets[1:], bitmap)))
                kept = pa.array([sha256(k).hexdigest() for k in kept]) if digest else pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns[:last], pa.array(lines, pa.int64()),
                                                  pa.array(dropped, pa.int64()), kept], all_names)

    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, t) for n, t in zip(names, (T.LongType(), T.LongType(), T.StringType())))])
    return rows.mapInArrow(run, schema)


def kept_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_kept_lines(docs, digest=True).select("doc_id", "n_lines", "n_dropped", F.col("kept").alias("kept_sha256"))
