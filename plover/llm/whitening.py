"""Embedding whitening: vectors turned so that their components are uncorrelated and of unit variance.

Vectors are put on an integer grid first, so that equal ones can be grouped exactly. The covariance
is fitted on the distinct vectors, weighted by how often each occurs (or by one), and each distinct
vector is whitened once; the rows get the results by a join. However many copies a vector has, it
costs one row after the first aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.vectors import finite_vectors, matrix
from plover.operators.skew import salted_join
from plover.session import save
from plover.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8


def weighted_products(rows: DataFrame, values: str, size: int, centre: np.ndarray) -> np.ndarray:
    """Sum over all rows of ``weight`` times the outer product of the centred values with themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = matrix(batch.column(1)) - centre
                total += (centred * batch.column(0).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("weight", values).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for cell, value in cells.collect():
        total[cell] = value
    return total.reshape(size, size)


def squared_lengths(steps: np.ndarray) -> pa.Array:
    """The exact sums of squares of integer rows, as decimals where 64 bits may not hold them."""
    if (steps.astype(float) ** 2).sum(axis=1).max(initial=0) < 2 ** 62:
        return pa.array((steps ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(v) for v in (steps.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
             scale: int = SCALE, offset: int = OFFSET, count_copies: bool = True) -> DataFrame:
    """``(id, n, deviation, whitened, explained, identity_error)`` for every row with a usable vector.

    On the grid a component c is floor(scale * c) + offset. ``whitened`` holds the vector's values on
    the ``components`` strongest axes and ``explained`` the axes' shares of the variance; axes without
    variance are left out, and so are vectors whose grid values need over 64 bits. ``n`` is the total weight and ``deviation`` the exact squared length of n
    times the vector less the sum of all. ``identity_error`` is the largest difference between the
    covariance of the whitened values and the identity. An id that occurs twice is listed twice;
    rows without an id take part.
    """
    rows = finite_vectors(vectors, id_column, vector)
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(
        "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")])
    placed = rows.select("id", F.expr(f"transform(vector, c -> try_add(floor({scale}D * c), {offset}L))").alias("x"))
    placed = placed.where("forall(x, c -> c is not null)")
    weight = F.count(F.lit(1)) if count_copies else F.max(F.lit(1).cast("long"))
    distinct = save(placed.groupBy("x").agg(weight.alias("weight")))
    sums = (distinct.select("weight", F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("weight") * F.col("col")).alias("total"), F.sum("weight").alias("n")).orderBy("pos").collect())
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total = sums[0].n, np.array([r.total for r in sums])

    covariance = weighted_products(distinct, "x", len(total), total / n) / n
    strengths, axes = np.linalg.eigh(covariance)
    variance = np.trace(covariance)
    kept = [i for i in np.argsort(-strengths)[:components] if strengths[i] > 1e-12 * variance]
    turn, explained = axes[:, kept] / np.sqrt(strengths[kept]), (strengths[kept] / variance if kept else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                steps = n * matrix(batch.column(3)) - total
                values = (steps / n) @ turn
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(kept), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], squared_lengths(steps), lists], ["one", "two", "weight", "deviation", "whitened"])

    # Two hashes with different seeds stand for the vector where rows and results meet.
    hashes = [F.xxhash64(F.lit(seed), F.col("x")) for seed in (1, 2)]
    done = save(distinct.select(hashes[0].alias("one"), hashes[1].alias("two"), "weight", "x").mapInArrow(
        run, "one long, two long, weight long, deviation decimal(38,0), whitened array<double>"))
    error = weighted_products(done, "whitened", len(kept), np.zeros(len(kept))) / n - np.eye(len(kept))  # their mean is zero
    found = salted_join(placed.select("id", hashes[0].alias("of_one"), hashes[1].alias("of_two")), done.drop("weight"),
                        ["of_one", "of_two"], ["one", "two"], spread_by=["id"])
    return found.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"),
                        F.lit(float(np.abs(error).max(initial=0))).alias("identity_error"))


def whitened_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings on their strongest axes, one row per vector and axis."""
    found = whitened(read_table(spark, base, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return (found.select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", values)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"))
