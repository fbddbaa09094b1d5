"""Hard negatives: rows of another label that score close to an anchor's best rows of its own label.

Scores are exact inner products of integer vectors. Several candidates are packed into one wide
integer per component, each in a field of its own that no sum can overflow. One multiplication per
component of the anchor then serves all of them, and their scores are read off the fields.

Anchors and candidates are dealt to pairs of blocks of bounded size. Each task sees one pair and
returns only the best candidates per anchor, so neither side is ever whole in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.blocks import single_groups
from plover.llm.vectors import finite_vectors, matrix
from plover.session import save

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
NEAREST_PERCENT, FARTHEST_PERCENT = 90, 30
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1 << 11, 1 << 16
EXACT_BITS = 53


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows.

    A double holds integers of up to 53 bits exactly, which leaves room for two or more fields of
    usual vectors. Where even one needs more, Python's integers of any width take their place.
    """
    bias = max(int(np.abs(anchors).max(initial=0)), int(np.abs(candidates).max(initial=0)), 1)
    size, rows = anchors.shape[1], len(candidates)
    width = (size * (2 * bias) ** 2).bit_length()
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (8, object)
    filled = np.zeros((-(-rows // fields) * fields, size), np.int64)
    filled[:rows] = candidates + bias
    packed = sum(filled[k::fields].astype(kind) * 2 ** (width * k) for k in range(fields))
    products = (anchors + bias).astype(kind) @ packed.T
    whole = np.int64 if kind is np.float64 else object
    products, scores = products.astype(whole), np.empty((len(anchors), len(filled)), whole)
    for k in range(fields):
        scores[:, k::fields] = products >> width * k & (1 << width) - 1
    sums = anchors.sum(axis=1)[:, None] + candidates.sum(axis=1)
    return (scores[:, :rows] - bias * sums.astype(whole) - size * bias ** 2).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the given places, ties by smaller id."""
    if len(among) > k:
        among = among[scores[among] >= np.partition(scores[among], len(among) - k)[len(among) - k]]
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def matched(pairs: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """``choose(anchors, scores, candidates)`` for each pair of blocks; it yields arrays that match ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in single_groups(batches, 2):
            split = int(np.searchsorted(group["candidate"].to_numpy(zero_copy_only=False), True))
            anchors, candidates = group.slice(0, split), group.slice(split)
            if not len(anchors) or not len(candidates):
                continue
            others = matrix(candidates["x"])
            for first in range(0, len(anchors), 64):
                some = anchors.slice(first, 64)
                found = list(choose(some, packed_scores(matrix(some["x"]), others), candidates))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return (pairs.repartition("block", "part").sortWithinPartitions("block", "part", "candidate").mapInArrow(run, schema))


def ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE,
                   farthest: int = FARTHEST_PERCENT, nearest: int = NEAREST_PERCENT) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows where ``is_anchor`` (of ``id``) holds.

    An anchor's positives are its best other rows of the same label. A positive's negatives are the
    best rows of another label that score between ``farthest`` and ``nearest`` percent of it. Ties go
    to the smaller id. Rows without an id or label or with an unusable vector take no part. Rows that
    share an id are rows of their own: each can be the other's positive.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, id_column, vector, F.col(label).cast("long").alias("label")).where("id is not null and label is not null")
    rows = save(rows.select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "label",
                            F.expr(f"transform(vector, c -> floor({scale}D * c))").alias("x")))
    anchors = rows.where(is_anchor)
    blocks = max(-(-anchors.count() // ANCHOR_BLOCK), 1)
    parts = max(-(-rows.count() // CANDIDATE_BLOCK), spark.sparkContext.defaultParallelism // blocks, 1)
    empty = F.array().cast("array<long>")

    def pairs(chosen: DataFrame) -> DataFrame:
        columns = ["row", "id", "label", "x", "positive_ids", "positive_scores"]
        deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = chosen.select(deal(blocks).alias("block"), every(parts).alias("part"), F.lit(False).alias("candidate"), *columns)
        right = rows.withColumns({"positive_ids": empty, "positive_scores": empty})
        return left.unionByName(right.select(every(blocks).alias("block"), deal(parts).alias("part"), F.lit(True).alias("candidate"), *columns))

    def choose_positives(some: pa.RecordBatch, scores: np.ndarray, candidates: pa.RecordBatch) -> Iterator[tuple]:
        labels, ids, numbers = (candidates[c].to_numpy() for c in ("label", "id", "row"))
        for row, own, line in zip(some["row"].to_numpy(), some["label"].to_numpy(), scores):
            found = best(line, ids, np.flatnonzero((labels == own) & (numbers != row)), positives)
            yield np.full(len(found), row), ids[found], line[found]

    def choose_negatives(some: pa.RecordBatch, scores: np.ndarray, candidates: pa.RecordBatch) -> Iterator[tuple]:
        labels, ids = candidates["label"].to_numpy(), candidates["id"].to_numpy()
        lists = zip(some["positive_ids"].to_pylist(), some["positive_scores"].to_pylist())
        for row, own, line, (of_ids, of_scores) in zip(some["row"].to_numpy(), some["label"].to_numpy(), scores, lists):
            others = np.flatnonzero(labels != own)
            hundredfold = 100 * line[others]
            for place, score in enumerate(of_scores):
                found = best(line, ids, others[(hundredfold >= farthest * score) & (hundredfold <= nearest * score)], negatives)
                yield np.full(len(found), row), np.full(len(found), place), ids[found], line[found]

    none_yet = anchors.withColumns({"positive_ids": empty, "positive_scores": empty})
    first = ranked(matched(pairs(none_yet), choose_positives, "anchor long, id long, score long"), ["anchor"], positives)
    lists = first.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("p"))
    lists = lists.select("anchor", F.col("p.id").alias("positive_ids"), F.col("p.score").alias("positive_scores"))
    chosen = save(anchors.join(lists, F.col("row") == F.col("anchor")).drop("anchor"))
    found = ranked(matched(pairs(chosen), choose_negatives, "anchor long, place long, id long, score long"), ["anchor", "place"], negatives)
    named = chosen.select("row", F.col("id").alias("anchor_id"), "positive_ids", "positive_scores")
    return (found.join(named, F.col("anchor") == F.col("row"))
            .select("anchor_id", F.expr("positive_ids[int(place)]").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    F.expr("positive_scores[int(place)]").alias("positive_score"), F.col("score").alias("negative_score")))
