"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts a few Gaussian projections into cells of equal width. A query visits the cells
around its own in order of estimated success: the sum of its squared distances to the cell's
borders. Vectors and queries meet by table and cell, only they are multiplied, and the candidates
of all tables are ranked by their exact inner product.

Inner products are turned into distances by one more coordinate that brings every vector to the
same length. Cells with many vectors or queries are divided into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import single_groups
from plover.llm.vectors import matrix
from plover.session import save
from plover.sources.tables import read_table

TABLES, PROJECTIONS, WIDTH, PROBES, REACH = 4, 2, 1.2, 5, 2
NEAREST = 20
VECTOR_BLOCK, QUERY_BLOCK = 1 << 15, 1 << 12


class Tables:
    """Hash tables for vectors of one dimension, whose largest length is ``longest``."""

    def __init__(self, dimension: int, longest: float, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.directions = rng.normal(size=(TABLES, dimension + 1, PROJECTIONS))
        self.shifts = rng.uniform(0, 1, (TABLES, 1, PROJECTIONS))

    def places(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Projections in units of cells, by table."""
        return np.column_stack([vectors, extra]) @ self.directions / WIDTH + self.shifts

    def own_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector, by table, with one more axis for the only cell."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
        return cell_numbers(np.floor(self.places(scaled, rest)))[..., None]

    def probed_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The ``PROBES`` cells of each query that most likely hold near vectors, by table."""
        places = self.places(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors)))
        steps = np.array(list(product(range(-REACH, REACH + 1), repeat=PROJECTIONS)))
        cells = np.floor(places)[:, :, None] + steps
        gap = np.maximum(0, np.maximum(cells - places[:, :, None], places[:, :, None] - cells - 1))
        nearest_first = np.argsort((gap ** 2).sum(axis=3), axis=2, kind="stable")[..., :PROBES]
        return np.take_along_axis(cell_numbers(cells), nearest_first, axis=2)


def cell_numbers(cells: np.ndarray) -> np.ndarray:
    """One number for a cell's place on all projections."""
    return ((cells.astype(np.int64) + (1 << 15)) << 16 * np.arange(PROJECTIONS)).sum(axis=-1)


def best_candidates(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple]:
    """``(query rows, rows, ids, scores)`` of each query's ``k`` best; both sides are (rows, ids, vectors).

    A row is no candidate of its own. Of equal vectors only those with the smallest ids can be among
    the best. A matrix product may round equal vectors differently, so it only selects: the scores
    are summed again pair by pair.
    """
    query_rows, _, query_vectors = queries
    rows, ids, vectors = candidates
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((rows, ids, same))
    order = order[np.arange(len(order)) - np.searchsorted(same[order], same[order]) <= k]
    order = order[np.argsort(rows[order])]
    rows, ids, vectors = rows[order], ids[order], vectors[order]
    slack = 1e-12 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(query_vectors, axis=1, keepdims=True)
    for start in range(0, len(query_rows), 256):
        block = slice(start, start + 256)
        scores = query_vectors[block] @ vectors.T
        own = np.minimum(np.searchsorted(rows, query_rows[block]), len(rows) - 1)
        here = np.flatnonzero(rows[own] == query_rows[block])
        scores[here, own[here]] = -np.inf
        border = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k] - slack[block] if len(rows) > k else -np.inf
        query, found = np.nonzero((scores >= border) & (scores > -np.inf))
        exact = (query_vectors[block][query] * vectors[found]).sum(axis=1)
        best = np.lexsort((rows[found], ids[found], -exact, query))
        query, found, exact = query[best], found[best], exact[best]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield query_rows[block][query[keep]], rows[found[keep]], ids[found[keep]], exact[keep]


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``(id, vector)``: rows with an id, finite and not null in every place, and not all zero.

    Of vectors of different dimensions only those of the most common one take part.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = rows.where("id is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
                      "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def dealt(rows: DataFrame, cells_of) -> DataFrame:
    """``rows`` once for each table and cell that ``cells_of`` gives for their vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for table, cells in enumerate(cells_of(matrix(batch["vector"]).astype(float))):
                    for column in cells.T:
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), table, np.int32)), pa.array(column), *batch.columns],
                                                         ["table", "cell", *batch.schema.names])

    return rows.mapInArrow(run, T.StructType([T.StructField("table", T.IntegerType()), T.StructField("cell", T.LongType()), *rows.schema.fields]))


def met(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query, row, id, score)``: each query's best among the vectors that share one of its cells."""
    cell = ["table", "cell"]
    sizes = (vectors.select(*cell, F.lit(1).alias("v"), F.lit(0).alias("q")).unionByName(queries.select(*cell, F.lit(0).alias("v"), F.lit(1).alias("q")))
             .groupBy(*cell).agg(F.ceil(F.sum("v") / VECTOR_BLOCK).cast("int").alias("parts"), F.ceil(F.sum("q") / QUERY_BLOCK).cast("int").alias("blocks"))
             .where("parts > 0 and blocks > 0"))
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["row", "id", "vector"]
    sides = (queries.join(sizes, cell).select(*cell, own("blocks").alias("block"), every("parts").alias("part"), F.lit(False).alias("candidate"), *columns)
             .unionByName(vectors.join(sizes, cell).select(*cell, every("blocks").alias("block"), own("parts").alias("part"), F.lit(True).alias("candidate"), *columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in single_groups(batches, 4):
            split = int(np.searchsorted(group["candidate"].to_numpy(zero_copy_only=False), True))
            if 0 < split < len(group):
                queries, candidates = ((side["row"].to_numpy(), side["id"].to_numpy(), matrix(side["vector"]).astype(float))
                                       for side in (group.slice(0, split), group.slice(split)))
                found = [np.concatenate(x) for x in zip(*best_candidates(queries, candidates, k))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "row", "id", "score"])

    keys = [*cell, "block", "part"]
    return (sides.repartition(*keys).sortWithinPartitions(*keys, "candidate")
            .mapInArrow(run, "query long, row long, id long, score double").distinct())


def nearest(vectors: DataFrame, is_query, id_column: str = "vec_id", vector: str = "embedding", k: int = NEAREST) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best found for each row where ``is_query`` (a column of ``id``) holds.

    A row is no candidate of its own; rows that share its id are. Equal scores rank by id. A query
    whose cells hold fewer than ``2 * k`` vectors has too few to choose from and is compared with all.
    """
    rows = save(usable(vectors, id_column, vector).select(F.monotonically_increasing_id().alias("row"), "id", "vector"))
    size, longest, dimension = rows.agg(F.count("row"), F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))")), F.max(F.size("vector"))).first()
    tables = Tables(dimension or 1, longest or 1.0)
    queries = rows.where(is_query)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * k)
    found = save(ranked(met(dealt(rows, tables.own_cells), dealt(queries, tables.probed_cells), 2 * k)))

    enough = found.groupBy("query").count().where(F.col("count") >= min(2 * k, size - 1)).select(F.col("query").alias("row"))
    short = queries.join(enough, "row", "left_anti")
    if not short.isEmpty():
        one_cell = {"table": F.lit(0), "cell": F.lit(0).cast("long")}
        full = ranked(met(rows.withColumns(one_cell), short.withColumns(one_cell), 2 * k))
        found = found.join(enough, F.col("query") == enough["row"], "left_semi").unionByName(full)
    names = queries.select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return found.where(F.col("rank") <= k).join(names, "query").select("query_id", "rank", "id", "score")


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The nearest vectors of every twentieth one, by inner product."""
    found = nearest(read_table(spark, base, "embeddings"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
