"""Tables at a place the caller names, replaced as a whole by each run.

A run writes a folder of its own and enters it in the table's list once it is complete. Readers take
the last one listed: a rerun replaces all rows, a run that broke off is never seen, and a job that is
still reading the rows before keeps them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "place bigint, folder string"


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(f"{path}/versions")


def replace_table(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Make ``rows`` the content of the table at ``path`` and return it as read back."""
    spark = rows.sparkSession
    spark.createDataFrame([], VERSIONS).coalesce(1).write.mode("ignore").parquet(f"{path}/versions")
    folder = uuid.uuid4().hex
    rows.write.format(file_format).save(f"{path}/{folder}")
    place = (_versions(spark, path).agg(F.max("place")).first()[0] or 0) + 1
    spark.createDataFrame([(place, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.schema(rows.schema).format(file_format).load(f"{path}/{folder}")


def read_current(spark: SparkSession, path: str, file_format: str = "parquet", schema: str | None = None) -> DataFrame:
    """The table's rows as last written; formats without a schema of their own need one."""
    folder = _versions(spark, path).agg(F.max_by("folder", "place")).first()[0]
    reader = spark.read.format(file_format)
    return (reader.schema(schema) if schema else reader).load(f"{path}/{folder}")
