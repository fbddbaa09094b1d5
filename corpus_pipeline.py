"""Corpus preparation: from raw documents to tokens of clean, unique ones.

Each stage takes the documents that the one before it kept, and all but the last return the
columns of ``documents``. Every stage's result is written as Parquet in the shared checkpoint
folder and read again, so an executor lost later costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import bpe, decontamination, quality, simhash, suffix_dedup
from plover.session import save
from plover.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, base, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return suffix_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their packed token ids and the text read back from them."""
    return bpe.with_tokens(docs, bpe.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, base))
    return docs
