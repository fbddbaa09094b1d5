"""How visitors use the site: their ways from page to page, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.plans.access import (ACCESS_ACCEPTED_SQL, LAST_MS, SESSION_PAUSE_MS, distinct_records, integer_time, message_log, timed_visits,
                                 visit_starts)
from plover.session import save


def page_paths(recs: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """``(from_page, to_page, moves, visitors)`` over neighbouring records of each visit; null stands outside the visit.

    Records without a page are skipped. Moves within a slot of time are found slot by slot, and those
    between slots from each slot's first and last page, so a busy visitor's records never meet in one task.
    One pass over the slots finds both: a slot's last record also carries what is known of the whole slot.
    """
    in_slot = Window.partitionBy("openid", "slot").orderBy("ms", "partition", "offset")
    so_far, before = (in_slot.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    steps = save(timed_visits(recs, pause_ms).select(
        "openid", "slot", "page", F.last("page", ignorenulls=True).over(before).alias("from_page"),
        F.first("ms").over(so_far).alias("low"), F.col("ms").alias("high"), F.first("page", ignorenulls=True).over(so_far).alias("first"),
        F.lead("ms").over(in_slot).isNull().alias("closes")))
    inside = steps.where("from_page is not null and page is not null").select("openid", "from_page", F.col("page").alias("to_page"))

    slots = steps.where("closes").select("openid", "slot", "low", "high", "first", F.coalesce("page", "from_page").alias("last"))
    in_time = Window.partitionBy("openid").orderBy("slot")
    continues, goes_on = (F.coalesce(near("start_ms").over(in_time) == F.col("start_ms"), F.lit(False)) for near in (F.lag, F.lead))
    chained = (visit_starts(slots, pause_ms).where("first is not null")
               .select("openid", "first", "last", F.when(continues, F.lag("last").over(in_time)).alias("earlier"), (~goes_on).alias("ends")))
    between = chained.select("openid", F.col("earlier").alias("from_page"), F.col("first").alias("to_page"))
    ends = chained.where("ends").select("openid", F.col("last").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    per_visitor = inside.unionByName(between).unionByName(ends).groupBy("from_page", "to_page", "openid").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visitors"))


def visitor_retention(recs: DataFrame) -> DataFrame:
    """``(cohort_week, week, visitors, cohort_size)``: how many of a week's new visitors have a record so many weeks later.

    Weeks begin on Monday, UTC. Records without a visitor or a time from 1970 to 9999 are left out.
    """
    timed = recs.withColumn("ms", integer_time()).where(F.col("openid").isNotNull() & F.col("ms").between(0, LAST_MS))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ms") / 86_400_000).cast("int"))
    weeks = timed.select("openid", F.trunc(day, "week").alias("monday")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("monday").over(Window.partitionBy("openid")))
    counted = (cohorts.groupBy("cohort_week", (F.date_diff("monday", "cohort_week") / 7).cast("int").alias("week"))
               .agg(F.count(F.lit(1)).alias("visitors")))
    return counted.withColumn("cohort_size", F.max(F.when(F.col("week") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week")))


def access_page_paths_job(spark: SparkSession, base: str) -> DataFrame:
    return page_paths(distinct_records(message_log(spark, base), "openid", "page", "time", pause_ms=SESSION_PAUSE_MS))


def access_visitor_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return visitor_retention(distinct_records(message_log(spark, base), "openid", "time"))


_TIMED = f"""(SELECT *, CAST(time AS BIGINT) AS ms FROM {ACCESS_ACCEPTED_SQL}
             WHERE regexp_full_match(time, '[+-]?[0-9]+') AND openid IS NOT NULL) t"""

ACCESS_PAGE_PATHS_SQL = f"""
WITH steps AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY openid ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS opens FROM {_TIMED}),
visits AS (SELECT *, sum(opens) OVER (PARTITION BY openid ORDER BY ms) AS visit FROM steps),
moves AS (SELECT openid, lag(page) OVER w AS from_page, page AS to_page, lead(page) OVER w IS NULL AS leaves FROM visits WHERE page IS NOT NULL
          WINDOW w AS (PARTITION BY openid, visit ORDER BY ms, "partition", "offset"))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT openid) AS visitors
FROM (SELECT openid, from_page, to_page FROM moves UNION ALL SELECT openid, to_page, NULL FROM moves WHERE leaves) m GROUP BY ALL
"""

ACCESS_VISITOR_RETENTION_SQL = f"""
WITH weeks AS (SELECT DISTINCT openid, CAST(date_trunc('week', make_timestamp(ms * 1000)) AS DATE) AS monday
               FROM {_TIMED} WHERE ms BETWEEN 0 AND 253402300799999),
cohorts AS (SELECT openid, monday, min(monday) OVER (PARTITION BY openid) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week, count(*) AS visitors,
       (SELECT count(DISTINCT openid) FROM cohorts s WHERE s.cohort_week = c.cohort_week) AS cohort_size
FROM cohorts c GROUP BY 1, 2
"""
