"""Vector columns: which rows can take part, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, id_column: str, vector: str, *others: str) -> DataFrame:
    """``(id, vector, *others)`` with vectors as doubles, for rows whose vector is finite and not null in every place.

    Of vectors of different dimensions only those of the most common one take part; empty vectors don't.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others)
    rows = rows.where("vector is not null and size(vector) > 0 and "
                      "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
