"""Versioned wide-column cells: newest values, version retention and merges.

A cell is ``(table_name, row_key, family, qualifier)``; each distinct ``ts`` is a
version, and among writes at the same ``ts`` the greatest ``put_seq`` holds the value.
All reductions are aggregates or limited windows, so a cell with very many
versions is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["table_name", "row_key", "family", "qualifier"]


def cell_versions(puts: DataFrame, cell: list[str] = CELL, seq: str = "put_seq") -> DataFrame:
    """One row per cell and ts: the value of the last write at that ts (``seq`` kept)."""
    return (puts.groupBy(*cell, "ts")
            .agg(F.max(F.struct(seq, "value")).alias("w"))
            .select(*cell, "ts", F.col(f"w.{seq}").alias(seq), F.col("w.value").alias("value")))


def retain_versions(versions: DataFrame, n: int, cell: list[str] = CELL) -> DataFrame:
    """Keep the ``n`` greatest ts per cell (a limited window: partial limits run before the shuffle)."""
    newest_first = Window.partitionBy(*cell).orderBy(F.col("ts").desc())
    return (versions.withColumn("_rank", F.row_number().over(newest_first))
            .where(F.col("_rank") <= n).drop("_rank"))


def newest_cells(puts: DataFrame, cell: list[str] = CELL, seq: str = "put_seq") -> DataFrame:
    """One row per cell: greatest ts, then greatest ``seq`` at that ts, as one aggregate."""
    return (puts.groupBy(*cell)
            .agg(F.max(F.struct("ts", seq, "value")).alias("w"))
            .select(*cell, F.col("w.ts").alias("ts"), F.col(f"w.{seq}").alias(seq),
                    F.col("w.value").alias("value")))


def merge_cells(store: DataFrame, batch: DataFrame, n: int, cell: list[str] = CELL,
                seq: str = "put_seq") -> DataFrame:
    """Apply a batch of puts to a store that keeps ``n`` versions per cell.

    The store carries the sequence number of the write behind each version, so a
    batch write at an existing ts replaces it only if it is later. Applying all
    puts at once gives the same store, and applying a batch twice changes nothing.
    """
    cols = [*cell, "ts", seq, "value"]
    merged = store.select(*cols).unionByName(batch.select(*cols))
    return retain_versions(cell_versions(merged, cell, seq), n, cell)
