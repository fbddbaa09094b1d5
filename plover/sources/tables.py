"""Parquet tables laid out as ``<base>/<name>.parquet`` and their catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


#: Rows that take long to work on are worth a shuffle from about so many bytes on.
WORTH_DEALING = 1 << 20


def over_all_cores(table: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt to all cores by ``keys`` where so few tasks read them that most cores would idle.

    Costly work on each row, such as decoding JSON, is then done in parallel. A table large enough for
    all cores stays as it is, and so does a tiny one.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return table.repartition(cores, *keys) if size > WORTH_DEALING and table.rdd.getNumPartitions() < cores else table


def register_catalog(spark: SparkSession, base: str, database: str, names: list[str]) -> None:
    """Expose tables under ``database.name`` so jobs read them by qualified catalog name.

    A table that exists stays as it is, with its own rows. Missing ones are created as external
    tables over the files under ``base`` and own no data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        path = table_path(base, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")


def append_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Append a batch to a Parquet folder, optionally as ``files`` files (a shuffle to that count)."""
    (df.repartition(files) if files else df).write.mode("append").parquet(path)
