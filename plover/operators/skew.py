"""Joins where a few keys hold a large share of one side.

``hot_keys`` finds the key values holding more than ``share`` of the rows in one
aggregation pass with a frequent-items sketch (``approx_top_k``) over a 64-bit hash of
the key columns, merged map-side; at most ``1 / share`` keys qualify, so the list has a
proven size bound. ``salted_join`` spreads each hot key's rows on the large side over
``salts`` buckets (by a hash of other columns) and copies the matching rows of the
small side into every bucket; all other keys join as usual. A key with a third of all
rows then lands in ``salts`` tasks instead of one. The hot list only steers placement:
the join result is the same whichever keys it names, hash collisions included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def _as_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_hash(keys: str | list[str]) -> Column:
    return F.xxhash64(*[F.col(k) for k in _as_list(keys)])


def hot_keys(df: DataFrame, keys: str | list[str], share: float = HOT_SHARE) -> list[int]:
    """Hashes of the key values holding more than ``share`` of the rows (at most ``1 / share``)."""
    k = math.ceil(1 / share) + 1
    tracked = max(10 * k, 1000)
    row = (df.select(key_hash(keys).alias("_h"))
           .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(_h, {k}, {tracked})").alias("top")).first())
    if not row or not row["n"]:
        return []
    return [r["item"] for r in row["top"] if r["count"] > share * row["n"]]


def salted_join(large: DataFrame, small: DataFrame, large_keys: str | list[str], small_keys: str | list[str],
                spread_by: list[str], condition: Column | None = None,
                share: float = HOT_SHARE, salts: int = SALTS, hot: list[int] | None = None) -> DataFrame:
    """Inner join on ``large_keys == small_keys`` (and ``condition``), salting hot keys.

    ``spread_by`` are columns of ``large`` whose hash picks a hot row's bucket; ``hot``
    may pass a known list from ``hot_keys``. The condition may refer to columns of
    either side by name; the result holds the columns of both sides.
    """
    lk, sk = _as_list(large_keys), _as_list(small_keys)
    mismatched = [a for a, b in zip(lk, sk) if large.schema[a].dataType != small.schema[b].dataType]
    if mismatched:
        raise TypeError(f"salted_join needs keys of one type on both sides; cast {mismatched} first "
                        "(the hot-key hashes of equal values differ across types)")
    hot = hot_keys(large, lk, share) if hot is None else hot
    cond = F.lit(True)
    if not hot:
        for a, b in zip(lk, sk):
            cond = cond & (large[a] == small[b])
        return large.join(small, cond if condition is None else cond & condition)
    big = large.withColumn("_salt", F.when(key_hash(lk).isin(hot), F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
                           .otherwise(F.lit(0)).cast("int"))
    copies = small.withColumn("_salt", F.explode(
        F.when(key_hash(sk).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    for a, b in zip(lk, sk):
        cond = cond & (big[a] == copies[b])
    cond = cond & (big["_salt"] == copies["_salt"])
    if condition is not None:
        cond = cond & condition
    return big.join(copies, cond).drop(big["_salt"]).drop(copies["_salt"])
