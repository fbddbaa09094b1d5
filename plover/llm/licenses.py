"""Licence scans by diagonal voting.

Licence templates and documents are compared by their rolling pairs of words. Spark joins every
pair's hash in the documents to the places where templates have it. Each meeting votes for a
diagonal, the document place less the template place. A phrase stands where one diagonal has a
vote of each of its pairs. In longer notices a word more or less moves later votes to the next
diagonal, so neighbouring diagonals are merged before a notice counts as found. Pairs that a
template may hold travel with their words, which confirm each vote, and the stretch of the document
that the votes come from must be about as long as the notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import text_blocks
from plover.llm.decontamination import word_stream
from plover.llm.suffix_dedup import INVERSE, ODD, mix
from plover.session import save
from plover.sources.tables import read_table

#: Phrases that count wherever they stand word for word.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Openings of longer notices. Those without numbers are found with small changes too.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl-notice",
    "this work is licensed under a creative commons attribution": "creative-commons",
}
GAP = 2
ROW = T.StructType().add("at_", "long").add("hash_", "long").add("words_", "string")


class PairHashes:
    """Hashes of all neighbouring words in streams of words that each have one space behind them."""

    def __init__(self):
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self.letters = mix(np.arange(1, 257, dtype=np.uint64) * ODD)

    def read(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each pair, and its hash; the stream begins with eight spare spaces."""
        if len(stream) > len(self.up):
            self.up, self.down = (np.cumprod(np.full(len(stream), x)) for x in (ODD, INVERSE))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.letters[stream] * self.up[:len(stream)])])
        borders = np.flatnonzero(stream == 32)[7:] + 1
        start, end = borders[:-2], borders[2:]
        return start, end, mix((sums[end] - sums[start]) * self.down[start])


def needed_pairs(text: str) -> int:
    """How many of a notice's pairs must be there: all if it has a number, else all but a fifth, or but those of one word."""
    pairs = len(text.split()) - 1
    return pairs if any(c.isdigit() for c in text) else max(min(pairs - 2, -(-pairs * 4 // 5)), 1)


def template_places(templates: list[str]) -> list[tuple]:
    """``(hash, words, template, place)`` of every pair of every template."""
    hashes, rows = PairHashes(), []
    for number, text in enumerate(templates):
        coded = text.encode()
        stream, _ = word_stream(np.frombuffer(coded, np.uint8), np.array([0, len(coded)]))
        words = text.split()
        for place, value in enumerate(hashes.read(stream)[2].view(np.int64).tolist()):
            rows.append((value, " ".join(words[place:place + 2]), number, place))
    return rows


def _pairs(known: np.ndarray):
    """All pairs of each row as (row, place, hash, words), and one with the number of words at hash 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PairHashes()
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), 1 << 20):
                stream, n_words = word_stream(data, offsets)
                start, end, value = hashes.read(stream)
                begin = np.cumsum(n_words) - n_words
                row = np.repeat(np.arange(len(n_words)), n_words)[:len(value)]
                at = np.arange(len(value)) - begin[row]
                inside = at < n_words[row] - 1
                start, end, value, row, at = start[inside], end[inside], value[inside].view(np.int64), row[inside], at[inside]
                words = np.full(len(value), None, object)
                for i in np.flatnonzero(np.isin(value, known)).tolist():
                    words[i] = stream[start[i]:end[i] - 1].tobytes().decode()
                ids = batch.column(0).slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(at), pa.array(value), pa.array(words, pa.string())],
                                                 ["row_", *ROW.names])
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words), pa.array(np.zeros(len(ids), np.int64)), pa.nulls(len(ids), pa.string())],
                                                 ["row_", *ROW.names])
    return run


def license_scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """``(id_, n_words, places, notices, score)`` per document.

    ``notices`` maps texts to labels: lower-case words with single spaces, two at least, up to whole licences.

    ``places`` lists (start, label) of every phrase, ``notices`` the labels of notices found, and
    ``score`` is the largest share of a found template's pairs, 0 without any. A null text has no
    words. Every row is a document of its own, also where ids repeat or are null: rows are numbered,
    and the votes are saved with the numbers.
    """
    spark = docs.sparkSession
    texts = [*PHRASES, *notices]
    places = template_places(texts)
    templates = spark.createDataFrame([(0, None, -1, 0), *places], "hash_ long, its_words string, template int, place long")
    row = F.struct(F.monotonically_increasing_id().alias("n"), F.col(id_column).alias("id"))
    source = docs.select(row.alias("row_"), F.col(text).alias("text_"))
    pairs = source.mapInArrow(_pairs(np.unique([p[0] for p in places])), T.StructType([source.schema["row_"], *ROW.fields]))
    met = save(pairs.join(F.broadcast(templates), "hash_").where(F.col("words_").eqNullSafe(F.col("its_words")))
               .select(F.col("row_.n").alias("row_"), F.col("row_.id").alias("id_"), "template", "at_", "place"))
    # The template places with a vote, as bits of one number for each 64 of them.
    part, bit = F.expr("cast(place div 64 as int)"), F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))")
    votes = (met.groupBy("row_", "id_", "template", (F.col("at_") - F.col("place")).alias("diagonal"), part.alias("part"))
             .agg(bit.alias("found"), F.min("at_").alias("first"), F.max("at_").alias("last")))
    per_template = lambda values: F.get(F.array(*map(F.lit, values)), F.col("template"))
    along = Window.partitionBy("row_", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > GAP, F.lit(True)) | (F.col("template") < len(PHRASES))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy("row_", "id_", "template", "span", "part")
              .agg(F.min("diagonal").alias("start"), F.expr("bit_or(found)").alias("found"), F.min("first").alias("first"), F.max("last").alias("last"))
              .groupBy("row_", "id_", "template", "span")
              .agg(F.min("start").alias("start"), F.sum(F.bit_count("found")).alias("pairs"), (F.max("last") - F.min("first") + 1).alias("length")))
    known = F.col("template") >= 0
    phrase = known & (F.col("template") < len(PHRASES))
    sizes = [len(t.split()) - 1 for t in texts]
    needed = [n if i < len(PHRASES) else needed_pairs(t) for i, (t, n) in enumerate(zip(texts, sizes))]
    longest = [n + GAP + n // 4 for n in sizes]
    counted = (merged.withColumn("share", F.when(known, F.col("pairs") / per_template(sizes)))
               .withColumn("label", per_template([*PHRASES.values(), *notices.values()]))
               .where(~known | ((F.col("pairs") >= per_template(needed)) & (F.col("length") <= per_template(longest)))))
    return counted.groupBy("row_", "id_").agg(
        F.max(F.when(~known, F.col("start"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(phrase, F.struct("start", "label")))).alias("places"),
        F.sort_array(F.collect_set(F.when(known & ~phrase, F.col("label")))).alias("notices"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row_")


def document_licenses_job(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan(read_table(spark, base, "documents"))
    base_labels = F.array_distinct("places.label")
    return found.select(
        F.col("id_").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "notices")), ",").alias("labels"), "score")
