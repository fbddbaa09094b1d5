"""Scalar column functions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """Split on the space character the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty line
    gives ``[""]`` and a line of only spaces gives ``[]``. Tabs and carriage
    returns are ordinary characters.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def composite_key(uid: Column, ts_ms: Column) -> Column:
    """Post key ``<uid>_<epoch ms>`` (decimal, no padding)."""
    return F.concat(uid, F.lit("_"), ts_ms.cast("string"))


def bytes_to_text(value: Column) -> Column:
    """UTF-8 bytes to text; malformed sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_text(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def text_to_bytes(text: Column) -> Column:
    """Text to UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def greeting(text: Column) -> Column:
    """``'Hello '`` followed by the text; a null prints as ``null`` as string concatenation in Java does."""
    return F.concat(F.lit("Hello "), F.coalesce(text, F.lit("null")))


GREETING_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION greeting(s STRING) RETURNS STRING "
    "RETURN concat('Hello ', coalesce(s, 'null'))"
)


def register_greeting(spark: SparkSession) -> None:
    """Make ``greeting(s)`` callable from SQL; it is inlined as a built-in expression."""
    spark.sql(GREETING_FUNCTION_SQL)


def format_record(row_key: Column, name: Column, age: Column) -> Column:
    """The labelled line ``Row key:<k> Name:<n> Age:<a>``, nulls printed as ``null``."""
    def show(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))
    return F.concat(F.lit("Row key:"), show(row_key), F.lit(" Name:"), show(name),
                    F.lit(" Age:"), show(age))


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(F.timestamp_millis(ms))


def wall_clock_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC wall-clock time (no session time zone involved)."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
