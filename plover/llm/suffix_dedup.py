"""Removal of repeated passages with a distributed, sparse suffix array.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else. Only
strings that can repeat are sorted. Every string of that length has an anchor: the position of
its smallest hashed ``GRAM``-byte substring. Equal strings have equal anchors, and consecutive
strings mostly share one, so a document becomes a short list of segments: at most ``STEP``
consecutive start positions with one anchor. All strings of a segment share a core, whose place
beside the anchor is fixed.

1. Segments are sorted by their core, then by their whole text. A segment that stands twice is
   repeated throughout; one whose core stands once holds no repeated string.
2. The start positions of the remaining segments, and of one witness for each repeated text
   with the same core, are sorted as single suffixes.

Both sorts work alike: sampled splitters range-partition the suffixes by their leading tokens,
each bucket sorts locally by multikey quicksort, and neighbours are compared, across bucket
borders too. The document and position are part of the order, so a passage with very many copies
is spread over buckets. Tokens behind the first stand for whole substrings by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import ranges, text_blocks, words_at
from plover.llm.columns import column
from plover.session import save
from plover.sources.tables import read_table

LENGTH = 200
GRAM = 32
STEP = 57
#: A bucket is sorted in memory, so there are more of them the more text there is.
BUCKET_BYTES = 1 << 26
PIECE = 1 << 20
INDEX_BITS = 21
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Fingerprints:
    """Hashes of any substrings (of eight bytes or more) of a piece of text, from one pass over it."""

    def __init__(self, size: int):
        count = max(size, 1)
        self.up = np.cumprod(np.full(count, ODD))
        self.down = np.cumprod(np.full(count, INVERSE))

    def read(self, data: np.ndarray) -> None:
        self.words = words_at(data)
        self.sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(mix(self.words) * self.up[:len(self.words)], out=self.sums[1:])

    def at(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length - 7] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The fingerprints of the substrings of one length at all positions."""
        span = length - 7
        return mix((self.sums[span:] - self.sums[:-span]) * self.down[:len(self.sums) - span])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, offset in it, data, row borders)``; long rows come in overlapping pieces."""
    for first, _, data, offsets in text_blocks(column, PIECE):
        for start in range(0, max(1, len(data) - LENGTH + 1), PIECE) if len(data) > PIECE else [0]:
            part = data[start:start + PIECE + LENGTH - 1] if len(data) > PIECE else data
            yield first, start, part, offsets if len(data) <= PIECE else np.array([0, len(part)])


def segments(prints: Fingerprints, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of start positions with one anchor: row, first position, how many, core and text tokens."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prints.read(data)
    grams = prints.every(GRAM)
    low = np.uint64((1 << INDEX_BITS) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(ranked, LENGTH - GRAM + 1) & low).astype(np.int64)
    step = (anchor - np.arange(len(anchor))) // STEP
    label = anchor * 256 + step
    for border in offsets[1:-1].tolist():
        label[max(0, border - LENGTH + 1):border] = -1
    change = np.flatnonzero(np.diff(label, prepend=-2))
    count = np.diff(change, append=len(label))
    held = label[change] >= 0
    start, count = change[held], count[held]
    row = np.searchsorted(offsets, start, side="right") - 1
    anchor, ahead = anchor[start], step[start] * STEP
    furthest = np.minimum(ahead + STEP - 1, LENGTH - GRAM)
    core = prints.at(anchor - ahead, LENGTH - (furthest - ahead))
    return row, start - offsets[row], count, core, prints.at(start, count - 1 + LENGTH)


def _suffix_batch(ids, texts, at, count, lead, rest) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, texts, pa.array(at.astype(np.int64)), pa.array(count.astype(np.int32)),
         pa.array(np.ascontiguousarray(lead).view(np.int64)), pa.array(np.ascontiguousarray(rest).view(np.int64))],
        ["id_", "text_", "at_", "n_", "lead_", "rest_"])


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints = Fingerprints(PIECE + LENGTH)
    for batch in batches:
        for first, base, data, offsets in pieces(batch.column(2)):
            row, at, count, lead, rest = segments(prints, data, offsets)
            rows = pa.array(row + first)
            yield _suffix_batch(batch.column(0).take(rows), batch.column(1).take(rows), at + base, count, lead, rest)


def _single_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand the listed segments of each document into single start positions."""
    prints = Fingerprints(PIECE + LENGTH)
    for batch in batches:
        lists = batch.column(3)
        borders, packed = lists.offsets.to_numpy(), lists.flatten().to_numpy(zero_copy_only=False)
        borders = borders - borders[0]
        for first, base, data, offsets in pieces(_unpacked(batch)):
            rows = np.arange(first, first + len(offsets) - 1)
            size = borders[rows + 1] - borders[rows]
            listed = packed[borders[rows[0]]:borders[rows[-1] + 1]]
            count = listed & 255
            row = np.repeat(np.repeat(rows, size), count)
            at = ranges(listed >> 8, count)
            inside = (at >= base) & (at < base + PIECE)
            row, at = row[inside], at[inside]
            if len(at):
                prints.read(data)
                start = at - base + offsets[row - first]
                rows = pa.array(row)
                yield _suffix_batch(batch.column(0).take(rows), batch.column(1).take(rows), at, np.ones(len(at)),
                                    prints.words[start].byteswap() ^ np.uint64(1 << 63), prints.at(start, LENGTH))


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Sorted order of token tuples: each further token is compared only where all before are equal."""
    order = np.argsort(tokens[0])
    new = np.ones(len(order), bool)
    new[1:] = tokens[0][order[1:]] != tokens[0][order[:-1]]
    for token in tokens[1:]:
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        run = np.cumsum(new)[tied]
        values = token[order[tied]]
        inner = np.lexsort((values, run))
        order[tied] = order[tied][inner]
        values, run = values[inner], run[inner]
        new[tied[1:]] |= values[1:] != values[:-1]
    return order


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and mark how many leading tokens each suffix shares with a neighbour.

    Suffixes that share none are left out, except the bucket's first and last. A witness is one
    suffix for each distinct text among those that share only their first token with it.
    """
    held = list(batches)
    table = pa.Table.from_batches(held).combine_chunks() if held else None
    if not table or not len(table):
        return
    lead, rest = (table.column(i).to_numpy() for i in (4, 5))
    order = multikey_order([lead, rest])
    same = lead[order[1:]] == lead[order[:-1]]
    shared = np.zeros(len(order) + 1, np.int32)
    shared[1:-1] = same.astype(np.int32) + (same & (rest[order[1:]] == rest[order[:-1]]))
    shared = np.maximum(shared[:-1], shared[1:])
    edge = np.zeros(len(order), np.int32)
    edge[0] = 1
    edge[-1] += 2
    begin = np.flatnonzero(np.append(True, ~same | (rest[order[1:]] != rest[order[:-1]])))
    apart = np.concatenate([[True], same, [True]])
    witness = np.zeros(len(order), bool)
    witness[begin] = apart[begin] | apart[np.append(begin[1:], len(order))]
    keep = (shared > 0) | (edge > 0)
    table = table.take(pa.array(order[keep]))
    for name, values in (("shared_", shared), ("witness_", witness), ("edge_", edge)):
        table = table.append_column(name, pa.array(values[keep]))
    yield from table.to_batches(max_chunksize=1 << 16)


def repeated_suffixes(suffixes: DataFrame, text_bytes: int) -> DataFrame:
    """The suffixes that share their first token with another one, and in ``shared_`` how many tokens (1 or 2)."""
    spark = suffixes.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // BUCKET_BYTES)
    schema = T.StructType([*suffixes.schema.fields, T.StructField("shared_", T.IntegerType()),
                           T.StructField("witness_", T.BooleanType()), T.StructField("edge_", T.IntegerType())])
    found = (suffixes.repartitionByRange(buckets, "lead_", "rest_", "id_", "at_").mapInArrow(_compare_bucket, schema)
             .withColumn("bucket_", F.spark_partition_id()))
    tokens = [F.when(F.col("edge_") > 0, F.col(c)).alias(c) for c in ("lead_", "rest_")]
    found = save(found.select("id_", "text_", "at_", "n_", *tokens, "shared_", "witness_", "edge_", "bucket_"))
    edges = found.where("edge_ > 0").select("bucket_", "edge_", "lead_", "rest_").orderBy("bucket_", "edge_").collect()
    fixes = {}
    for last, first in zip(edges, edges[1:]):
        if last.bucket_ != first.bucket_ and last.lead_ == first.lead_:
            shared = 1 + (last.rest_ == first.rest_)
            for row in (last, first):
                key = (row.bucket_, row.edge_)
                fixes[key] = max(shared, fixes.get(key, 0))
    border = spark.createDataFrame([(*k, v) for k, v in fixes.items()], "bucket_ int, edge_ int, across_ int")
    return (found.join(F.broadcast(border), ["bucket_", "edge_"], "left")
            .withColumn("shared_", F.greatest("shared_", F.coalesce("across_", F.lit(0))))
            .where("shared_ > 0").select("id_", "text_", "at_", "n_", "shared_", "witness_"))


def text_hash(text: str):
    return F.xxhash64(text).alias("text_")


def _packed(docs: DataFrame) -> DataFrame:
    """Compress ``body_`` ahead of a shuffle; an empty text becomes null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            bodies = [codec.compress(b, asbytes=True) if (b := x.as_buffer()) else None for x in batch.column("body_")]
            at = batch.schema.names.index("body_")
            yield batch.set_column(at, "body_", pa.array(bodies, pa.binary()))

    return docs.withColumn("size_", F.coalesce(F.octet_length("body_"), F.lit(0))).mapInArrow(
        run, T.StructType([*docs.schema.fields, T.StructField("size_", T.IntegerType())]))


def _unpacked(batch: pa.RecordBatch) -> pa.Array:
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.decompress(x.as_buffer(), size, asbytes=True) if size else b""
                     for x, size in zip(batch.column("body_"), batch.column("size_").to_pylist())], pa.binary())


def _keyed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Rows with their id, text and a hash of the text that tells rows with one id apart."""
    return docs.select(F.col(id_column).alias("id_"), text_hash(text), F.col(text).cast("binary").alias("body_"))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id_, text_, spans_)`` for rows with repeated strings; ``spans_`` lists (start, count) of their start positions."""
    rows = _keyed(docs, id_column, text)
    schema = (T.StructType([rows.schema["id_"]]).add("text_", "long").add("at_", "long").add("n_", "integer")
              .add("lead_", "long").add("rest_", "long"))
    size = rows.agg(F.sum(F.octet_length("body_"))).first()[0] or 0
    found = repeated_suffixes(rows.mapInArrow(_segment_rows, schema), size)
    unsure = (found.where("shared_ = 1 or witness_").groupBy("id_", "text_")
              .agg(F.collect_set(F.expr("at_ * 256 + n_")).alias("unsure_")))
    on = [F.col("d.id_").eqNullSafe(F.col("u.id_")), F.col("d.text_") == F.col("u.text_")]
    listed = (_packed(rows).alias("d").join(unsure.alias("u"), on)
              .select("d.id_", "d.text_", "d.body_", "u.unsure_", "d.size_"))
    single = repeated_suffixes(listed.mapInArrow(_single_suffixes, schema), size)
    return (found.unionByName(single).where("shared_ = 2").groupBy("id_", "text_")
            .agg(F.collect_set(F.struct("at_", "n_")).alias("spans_")))


def _cut(body: bytes, at: np.ndarray, count: np.ndarray) -> tuple[bytes, int]:
    """The text without the strings that start at the listed positions, and how many runs went."""
    order = np.argsort(at)
    start, stop = at[order], np.maximum.accumulate((at + count)[order] - 1 + LENGTH)
    new = np.append(True, start[1:] > stop[:-1])
    start, stop = start[new], stop[np.append(np.flatnonzero(new)[1:] - 1, len(stop) - 1)]
    kept = b"".join(body[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(body)]))
    return kept, len(start)


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, whole, runs = [], [], []
        for body, listed in zip(_unpacked(batch).to_pylist(), batch.column("spans_")):
            n = 0
            if listed.is_valid:
                values = listed.values
                body, n = _cut(body, values.field(0).to_numpy(), values.field(1).to_numpy().astype(np.int64))
            texts.append(body)
            whole.append(body.decode("utf-8", "ignore"))
            runs.append(n)
        others = [i for i, c in enumerate(batch.schema.names) if c not in ("body_", "size_", "spans_")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(i) for i in others], batch.column("size_").cast(pa.int64()), pa.array(texts, pa.binary()),
             pa.array(whole, pa.string()), pa.array(runs, pa.int64())],
            [*[batch.schema.names[i] for i in others], "n_bytes_", "kept_", "kept_text_", "runs_"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``given_``, a row of ``docs`` but for its text, with ``kept_`` (bytes), ``kept_text_`` (without
    characters cut in half) and ``runs_``, the number of removed runs.

    A null text counts as empty. Texts shorter than ``LENGTH`` bytes never change. Repeated rows
    are copies of each other, so all their long passages go. Different texts under one id are told
    apart by a 64-bit hash. ``n_bytes_`` is the former length.
    """
    spans = repeated_spans(docs, id_column, text)
    given = F.struct(*[column(c) for c in docs.columns if c != text]).alias("given_")
    rows = _packed(docs.select(given, F.col(id_column).alias("id_"), text_hash(text), F.col(text).cast("binary").alias("body_")))
    on = [F.col("d.id_").eqNullSafe(F.col("s.id_")), F.col("d.text_") == F.col("s.text_")]
    joined = rows.alias("d").join(spans.alias("s"), on, "left").select("d.*", "s.spans_").drop("id_", "text_")
    schema = T.StructType([*[f for f in joined.schema.fields if f.name not in ("body_", "size_", "spans_")],
                           T.StructField("n_bytes_", T.LongType()), T.StructField("kept_", T.BinaryType()),
                           T.StructField("kept_text_", T.StringType()), T.StructField("runs_", T.LongType())])
    return joined.mapInArrow(_cut_rows, schema)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text; characters cut in half go whole."""
    kept = without_repeats(docs, id_column, text)
    return kept.select(*[F.col("kept_text_").alias(c) if c == text else F.col("given_").getField(c).alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses to passages that also stand elsewhere."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "given_.doc_id", F.col("n_bytes_").alias("n_bytes"), (F.col("n_bytes_") - F.octet_length("kept_")).alias("n_removed"),
        F.col("runs_").alias("n_spans"), F.sha2("kept_", 256).alias("kept_sha256"))
