"""Word counting over a text corpus, one row per line.

Lines split on the space character only, the way Java's ``String.split(" ")`` does:
case, punctuation, tabs and carriage returns stay inside words, and the empty word
counts. Counting is a hash aggregation with map-side combining, so a very frequent
word is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.scalars import split_tokens
from plover.sources.tables import read_table
from plover.sources.text import read_corpus

TOP_WORDS = 100


def tokens(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(split_tokens(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Count the words of the text files under ``path``."""
    return word_count(read_corpus(spark, path))


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words (ties by word), ranked 1..k; a bounded top-k, not a full sort."""
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).alias("rank"), "word", "count")


def heavy_hitters(lines: DataFrame, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Words holding about ``share`` of all tokens or more, with estimated counts, in bounded memory.

    One pass with a frequent-items sketch of at most ``tracked`` counters. Its estimates are off by
    a few of the tokens per counter, far less than the gap between ``share`` and the 0.5% and 1%
    that must stay out and in. At most ``1 / share`` words qualify.
    """
    found = tokens(lines).agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {int(1 / share) + 1}, {tracked})").alias("top"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("count_est")))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines").select("value")


def top_words_job(spark: SparkSession, base: str) -> DataFrame:
    return top_words(word_count(_lines(spark, base)))


def top_words_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return heavy_hitters(_lines(spark, base))


# Expected-result SQL (DuckDB dialect): Java-style split on single spaces.

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN value = '' THEN [''::VARCHAR]
                         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
      FROM text_lines) t
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word LIMIT 100
"""
