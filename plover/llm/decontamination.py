"""Benchmark decontamination by Wu-Manber multi-pattern search.

Test strings are windows of consecutive benchmark words. Documents are read as streams of
lower-case words with one space after each. A shift table over eight-byte blocks tells how
far the search can jump without missing a window; where it cannot jump, the block selects a
bucket of windows by their suffix, and a direct comparison confirms the occurrence. Many
stretches of text advance through the table together, as numpy arrays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import ranges, text_blocks, words_at
from plover.llm.columns import unused
from plover.session import save
from plover.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
PATTERN_BLOCK_BYTES = 16 << 20
TABLE_BITS = 19
LANE_BYTES = 2048
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())])
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                      T.StructField("item", T.StringType())]))


def windows(text: str | None, size: int = WINDOW) -> list[bytes]:
    """The word windows of one benchmark item; an item of fewer words is one window."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return []
    return [b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))]


class PatternTable:
    """Shift table and suffix buckets for patterns whose lengths differ by less than a factor of two."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.lengths = np.array([len(p) for p in patterns], dtype=np.int64)
        self.reach = int(self.lengths.min())
        self.block = min(8, self.reach)
        heads = np.frombuffer(b"".join(p[:self.reach] for p in patterns), np.uint8).reshape(-1, self.reach)
        self.shift = np.full(1 << TABLE_BITS, self.reach - self.block + 1, np.int32)
        for end in range(self.block, self.reach + 1):
            keys = self.keys(self.pack(heads[:, end - self.block:end]))
            np.minimum.at(self.shift, keys, self.reach - end)
        suffixes = self.pack(heads[:, self.reach - self.block:])
        self.order = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.order]

    def pack(self, columns: np.ndarray) -> np.ndarray:
        """Blocks as numbers, their last byte highest, as a little-endian read gives them."""
        value = np.zeros(len(columns), np.uint64)
        for i in range(self.block):
            value |= columns[:, i].astype(np.uint64) << np.uint64(8 * (8 - self.block + i))
        return value

    def keys(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def candidates(self, stream: np.ndarray, eights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and pattern numbers whose suffix block agrees.

        ``stream`` starts with eight spare bytes, so each block can be read as the eight bytes
        that end with it; bytes ahead of a shorter block are masked off.
        """
        mask = np.uint64(0xFFFFFFFFFFFFFFFF ^ ((1 << 8 * (8 - self.block)) - 1))
        borders = np.arange(8, len(stream), LANE_BYTES, dtype=np.int64)
        at = borders + self.reach - 1
        stop = np.minimum(borders + LANE_BYTES + self.reach - 1, len(stream))
        at, stop = at[at < stop], stop[at < stop]
        found, blocks = [], []
        while len(at):
            block = eights[at - 7] & mask
            jump = self.shift[self.keys(block)]
            here = jump == 0
            if here.any():
                found.append(at[here])
                blocks.append(block[here])
            at = at + np.maximum(jump, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, blocks = np.concatenate(found), np.concatenate(blocks)
        low = np.searchsorted(self.suffixes, blocks, side="left")
        count = np.searchsorted(self.suffixes, blocks, side="right") - low
        return np.repeat(ends - self.reach + 1, count), self.order[ranges(low, count)]

    def occurrences(self, stream: np.ndarray, eights: np.ndarray) -> Iterator[tuple[int, int]]:
        starts, which = self.candidates(stream, eights)
        inside = starts + self.lengths[which] <= len(stream)
        inside &= (stream[starts - 1] == 32) | (starts == 8)
        raw = stream.data
        for start, number in zip(starts[inside].tolist(), which[inside].tolist()):
            pattern = self.patterns[number]
            if raw[start:start + len(pattern)] == pattern:
                yield start, number


def pattern_tables(patterns: list[bytes]) -> list[PatternTable]:
    """One table for each doubling of the pattern length, so short patterns don't shorten every jump."""
    by_length = defaultdict(list)
    for pattern in patterns:
        by_length[len(pattern).bit_length()].append(pattern)
    return [PatternTable(group) for _, group in sorted(by_length.items())]


def _normaliser() -> np.ndarray:
    """Maps a byte to its lower-case word byte, or to a space."""
    table = np.full(256, 32, np.uint8)
    for first, last in ((48, 58), (97, 123), (128, 256)):
        table[first:last] = np.arange(first, last)
    table[65:91] = np.arange(97, 123)
    return table


def word_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of all rows, each with one space behind it, after eight spare spaces.

    Also returns how many words each row has.
    """
    plain = _normaliser()[np.insert(data, offsets[1:], 0)]
    keep = plain != 32
    ends = np.zeros(len(keep), bool)
    ends[1:] = keep[:-1] & ~keep[1:]
    rows_end = offsets[1:] + np.arange(1, len(offsets))
    before = np.concatenate([[0], np.cumsum(ends, dtype=np.int64)])[np.concatenate([[0], rows_end])]
    return np.concatenate([np.full(8, 32, np.uint8), plain[keep | ends]]), np.diff(before)


def find_windows(tables: list[PatternTable], items: dict[bytes, list[str]], data: np.ndarray,
                 offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list[dict]]]:
    """Word counts of the rows, and for rows with occurrences their word spans and items."""
    stream, n_words = word_stream(data, offsets)
    eights = words_at(stream)
    spaces = None
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    spans = defaultdict(list)
    for table in tables:
        for start, number in table.occurrences(stream, eights):
            if spaces is None:
                spaces = np.flatnonzero(stream == 32)[8:]
            pattern = table.patterns[number]
            word = int(np.searchsorted(spaces, start))
            row = int(np.searchsorted(first_word, word, side="right")) - 1
            size = pattern.count(b" ")
            if word + size <= first_word[row + 1]:
                begin = word - int(first_word[row])
                spans[row] += [{"start": begin, "end": begin + size, "item": item} for item in items[pattern]]
    return n_words, spans


def _searcher(broadcast, text: str, first: bool, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = broadcast.value
        tables = pattern_tables(list(items))
        for batch in batches:
            counts, hits = [np.zeros(0, np.int64)], []
            for _, _, data, offsets in text_blocks(batch.column(text)):
                n_words, spans = find_windows(tables, items, data, offsets)
                counts.append(n_words)
                hits += [spans.get(row, []) for row in range(len(n_words))]
            if first:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate(counts)), pa.array(hits, pa.list_(SPAN))],
                    [*batch.schema.names, *names])
            else:
                hits = [old + new for old, new in zip(batch.columns[-1].to_pylist(), hits)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(hits, pa.list_(SPAN))], batch.schema.names)

    return search


def _pattern_blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[dict[bytes, list[str]]]:
    """The benchmark's windows with their items, in blocks of bounded size."""
    block, held = defaultdict(list), 0
    for name, content in benchmark.select(F.col(item).cast("string"), F.col(text)).distinct().toLocalIterator():
        for pattern in dict.fromkeys(windows(content, size)):
            block[pattern].append(name)
            held += len(pattern)
        if held > PATTERN_BLOCK_BYTES:
            yield dict(block)
            block, held = defaultdict(list), 0
    if block:
        yield dict(block)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with two more columns: its word count ``n_words_`` and occurrences ``hits_``.

    ``hits_`` lists (start, end, item) in words of the document. A null text has no words, a
    null item id is reported as null, and repeated benchmark rows count once. Where ``docs`` has a
    column of a new name already, the new one gets underscores. The benchmark is read in blocks of
    at most ``PATTERN_BLOCK_BYTES``. Each further block is a pass of its own over the saved result of
    the one before, so a task never holds more than one block.
    """
    spark = docs.sparkSession
    names = [unused(docs, "n_words_"), unused(docs, "hits_")]
    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.LongType()), T.StructField(names[1], SPAN_TYPE)])
    found = None
    for block in _pattern_blocks(benchmark, item, item_text, window):
        search = _searcher(spark.sparkContext.broadcast(block), text, found is None, names)
        found = (docs if found is None else save(found)).mapInArrow(search, schema)
    if found is None:
        found = docs.mapInArrow(_searcher(spark.sparkContext.broadcast({}), text, True, names), schema)
    return found


def covered(hits: str = "hits_"):
    """Column: how many words lie inside any of the spans."""
    return F.expr(f"""aggregate(array_sort(transform({hits}, h -> struct(h.start, h.end))),
        struct(0L as total, 0L as reached),
        (a, h) -> struct(a.total + greatest(h.end - greatest(h.start, a.reached), 0L) as total,
                         greatest(a.reached, h.end) as reached),
        a -> a.total)""")


def contaminated(n_hit, n_words):
    """Column: at least a twentieth of the words, and one at least, stand in benchmark windows."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated rows, columns unchanged."""
    found = benchmark_hits(docs, benchmark, text)
    n_words, hits = found.columns[-2:]
    return found.where(~contaminated(covered(hits), F.col(n_words))).drop(n_words, hits)


def benchmark_contamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Contamination report of every document: words, words inside benchmark windows, items found."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, base, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.col("hits_.item")))
    return found.select("doc_id", F.col("n_words_").alias("n_words"), covered().alias("n_hit"), ids.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
