"""Plain-text corpora, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``value`` rows, splitting on newline only.

    A carriage return or tab stays inside its line, so words keep it.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_corpus(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as newline-separated text files."""
    lines.select("value").write.option("lineSep", "\n").mode("errorifexists").text(path)
