"""What a profile said and when: versioned cells turned into periods.

The newest value of each column is carried forward in time, and a period begins where one of them
changes. Time is cut into hours: what a row says at the start of an hour comes from one line per row
and hour, the rest from the hour alone. A row with very many versions is so spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.scalars import bytes_to_text
from plover.sources.tables import read_table

HOUR_MS = 3_600_000


def profile_history(puts: DataFrame, table: str = "student", family: str = "cf", qualifiers: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """``(row_key, valid_from, valid_to, *qualifiers)``: the longest periods in which no value changes.

    ``valid_to`` is null for the last period, and a value is null before its cell's first version.
    Of writes to a cell at one time the last one counts.
    """
    mine = puts.where((F.col("table_name") == table) & (F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    writes = mine.groupBy("row_key", "ts").agg(*[F.max(F.when(F.col("qualifier") == q, F.struct("put_seq", "value"))).alias(q) for q in qualifiers])
    versions = writes.select("row_key", "ts", F.floor(F.col("ts") / HOUR_MS).alias("hour"),
                             *[bytes_to_text(F.col(f"{q}.value")).alias(q) for q in qualifiers])

    by_hour = Window.partitionBy("row_key").orderBy("hour")
    last = versions.groupBy("row_key", "hour").agg(*[F.max_by(q, F.when(F.col(q).isNotNull(), F.col("ts"))).alias(q) for q in qualifiers])
    before = last.select("row_key", "hour", *[F.last(q, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{q}_before")
                                              for q in qualifiers])
    in_hour = Window.partitionBy("row_key", "hour").orderBy("ts")
    state = versions.join(before, ["row_key", "hour"]).select(
        "row_key", "hour", "ts", *[F.coalesce(F.last(q, ignorenulls=True).over(in_hour), f"{q}_before").alias(q) for q in qualifiers],
        *[F.coalesce(F.last(q, ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, -1)), f"{q}_before").alias(f"{q}_before")
          for q in qualifiers])
    same = F.lit(True)
    for q in qualifiers:
        same = same & F.col(q).eqNullSafe(F.col(f"{q}_before"))
    changes = state.where(~same)

    later = (changes.groupBy("row_key", "hour").agg(F.min("ts").alias("first"))
             .select("row_key", "hour", F.lead("first").over(by_hour).alias("next_hour")))
    return changes.join(later, ["row_key", "hour"]).select(
        "row_key", F.col("ts").alias("valid_from"), F.coalesce(F.lead("ts").over(in_hour), "next_hour").alias("valid_to"), *qualifiers)


def student_profile_history_job(spark: SparkSession, base: str) -> DataFrame:
    return profile_history(read_table(spark, base, "cell_puts"))
