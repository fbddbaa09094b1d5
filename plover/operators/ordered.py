"""Order-dependent operators: per-group top-k and counts of earlier events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    ``row_number() <= k`` is planned as a limited window: every map task keeps at
    most ``k`` rows per group before the shuffle, so a hot group costs ``k`` rows
    per task rather than its whole size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


BUCKET_MS = 3_600_000


def _buckets_before(marks: DataFrame, group: list[str]) -> DataFrame:
    """Per group and bucket, the number of events in the group's earlier buckets.

    ``marks`` holds one row per event (``_n`` = 1) or per bucket that needs an answer
    (``_n`` = 0); it is reduced map-side to one row per group and bucket first.
    """
    per_bucket = marks.groupBy(*group, "_b").agg(F.sum("_n").alias("_n"))
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*group, "_b", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))


def count_earlier(events: DataFrame, probes: DataFrame, group: list[str], event_time: str,
                  probe_time: str, out: str = "earlier", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For each probe row, the number of events of its group strictly before its time.

    An as-of count, without pairing every probe with every event of its group. Time is
    cut into buckets of ``bucket_ms``: events in earlier buckets come from a running
    sum over per-bucket counts (one row per group and bucket), and events earlier in
    the probe's own bucket from a window over that bucket alone. No task ever holds a
    whole group, so a group with a large share of all events is spread over its buckets.
    """
    probe_cols = probes.columns
    width = F.lit(bucket_ms)
    ev = events.select(*group, F.col(event_time).alias("_t"), F.floor(F.col(event_time) / width).alias("_b"))
    pr = probes.select("*", F.col(probe_time).alias("_t"), F.floor(F.col(probe_time) / width).alias("_b"))
    before = _buckets_before(ev.select(*group, "_b", F.lit(1).alias("_n"))
                             .unionByName(pr.select(*group, "_b", F.lit(0).alias("_n"))), group)

    fill = [F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c not in group]
    both = (ev.select(*group, "_t", "_b", F.lit(1).alias("_is_event"), *fill)
            .unionByName(pr.select(*group, "_t", "_b", F.lit(0).alias("_is_event"),
                                   *[F.col(c) for c in probe_cols if c not in group])))
    inside = (Window.partitionBy(*group, "_b").orderBy("_t", "_is_event")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (both.withColumn("_inside", F.sum("_is_event").over(inside))
             .where(F.col("_is_event") == 0))
    return (local.join(before, [*group, "_b"])
            .select(*probe_cols, (F.col("_before") + F.col("_inside")).cast("bigint").alias(out)))


def rank_in_time(rows: DataFrame, group: list[str], time: str, out: str = "idx",
                 bucket_ms: int = BUCKET_MS) -> DataFrame:
    """1-based position of each row in its group's time order (times unique within a group).

    The rows of earlier buckets plus the row's position inside its own bucket, so no
    window ever spans a whole group.
    """
    cols = rows.columns
    bucketed = rows.withColumn("_b", F.floor(F.col(time) / F.lit(bucket_ms)))
    before = _buckets_before(bucketed.select(*group, "_b", F.lit(1).alias("_n")), group)
    inside = F.row_number().over(Window.partitionBy(*group, "_b").orderBy(time))
    return (bucketed.withColumn("_inside", inside).join(before, [*group, "_b"])
            .select(*cols, (F.col("_before") + F.col("_inside")).cast("bigint").alias(out)))


def latest_until(events: DataFrame, probes: DataFrame, group: list[str], event_time: str,
                 probe_time: str, out: str = "latest") -> DataFrame:
    """Each probe row with the newest event of its group at or before its time, as a struct.

    The struct holds ``event_time`` and then the other event columns, which also break ties (the
    greatest wins, null lowest); it is null where there is no such event. As in ``count_earlier``,
    earlier days come from one row per group and day, so a large group is spread over its days.
    """
    others = [c for c in events.columns if c not in (*group, event_time)]
    marks = events.select(*group, F.col(event_time).alias("_t"), F.struct(event_time, *others).alias("_event"),
                          F.lit(True).alias("_is_event"))
    asked = probes.select("*", F.col(probe_time).alias("_t"), F.lit(False).alias("_is_event"))
    both = asked.unionByName(marks, allowMissingColumns=True).withColumn("_day", F.to_date("_t"))

    per_day = both.groupBy(*group, "_day").agg(F.max("_event").alias("_event"))
    running = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(*group, "_day", F.max("_event").over(running).alias("_before"))
    same_day = (Window.partitionBy(*group, "_day").orderBy("_t")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_inside", F.max("_event").over(same_day)).where(~F.col("_is_event"))
    return (found.join(before, [*group, "_day"])
            .select(*probes.columns, F.coalesce("_inside", "_before").alias(out)))
