"""Access-log events carried as JSON in a message topic.

A message of topic ``access`` is decoded to the six-field access record
(``time, longitude, latitude, openid, page, evnet_type`` - the last name is the wire
spelling) or rejected. A ``(partition, offset)`` seen twice is one message.
The same transforms serve the batch jobs here and the streaming jobs in
``plover.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.scalars import wall_clock_millis
from plover.functions.json_fields import double_field, int_field, kind, parse_object, text_field
from plover.session import save, scratch_path
from plover.sources.messages import publish
from plover.sources.tables import over_all_cores, read_table

ACCESS_TOPIC = "access"
RECORD_FIELDS = ["time", "longitude", "latitude", "openid", "page", "evnet_type"]
LATE_AFTER_MS = 600_000
SESSION_PAUSE_MS = 1_800_000
#: Event times outside the years 1 to 9999 are no calendar times.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def access_messages(messages: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Messages of ``topic``, one per ``(partition, offset)``.

    Repeats of a message are exact copies, so a hash-based distinct over the
    envelope removes them without sorting.
    """
    return messages.where(F.col("topic") == topic).distinct()


def distinct_records(messages: DataFrame, *fields: str, topic: str = ACCESS_TOPIC, pause_ms: int | None = None,
                     order: tuple[str, ...] = ("ms", "partition", "offset")) -> DataFrame:
    """Accepted records with only ``fields``, one per ``(partition, offset)``.

    Messages are decoded where they are read, so repeats are removed from a few narrow columns
    and no message text is shuffled.

    With ``pause_ms`` these are ``timed_visits``, shuffled by visitor and slot and there sorted by ``order``.
    That serves both the removal of repeats and later steps that work slot by slot.
    """
    decoded = decode(messages.where(F.col("topic") == topic)).where("accepted").select("partition", "offset", *fields)
    if pause_ms is None:
        return decoded.distinct()
    timed = timed_visits(decoded, pause_ms).drop("ms").repartition("openid", "slot").withColumn("ms", integer_time())
    first = ["openid", "slot", *order]
    same = Window.partitionBy(*first, *[c for c in timed.columns if c not in first]).orderBy("ms")
    return timed.withColumn("copy", F.row_number().over(same)).where("copy = 1").drop("copy")


def _decoded_struct(obj: Column) -> Column:
    fields = {"time": text_field, "longitude": double_field, "latitude": double_field, "openid": text_field, "page": text_field,
              "evnet_type": int_field}
    bound = {name: bind(obj, name, F.col(f"_kinds.{name}")) for name, bind in fields.items()}
    ok = obj.isNotNull()
    for _, acceptable in bound.values():
        ok = ok & acceptable
    return F.struct(*[value.alias(name) for name, (value, _) in bound.items()], F.coalesce(ok, F.lit(False)).alias("accepted"))


def decode(messages: DataFrame) -> DataFrame:
    """Envelope columns plus the decoded fields and ``accepted``.

    The JSON is parsed once per message, and each field's type is read once, into columns produced
    by ``inline``. Field extraction and later filters on ``accepted`` read those columns, and a
    filter cannot be pushed beneath the generators to repeat the work.
    """
    cols = messages.columns
    parsed = messages.select(*cols, F.inline(F.array(F.struct(parse_object(F.col("value")).alias("_obj")))))
    kinds = F.struct(*[kind(F.col("_obj"), name).alias(name) for name in RECORD_FIELDS])
    typed = parsed.select(*cols, "_obj", F.inline(F.array(F.struct(kinds.alias("_kinds")))))
    return typed.select(*cols, _decoded_struct(F.col("_obj")).alias("_d")).select(*cols, "_d.*")


def records(decoded: DataFrame) -> DataFrame:
    return decoded.where("accepted").select("partition", "offset", *RECORD_FIELDS)


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("accepted")).select("partition", "offset", "key", "value")


def encode(recs: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Records back to keyed JSON messages; null fields are left out of the object."""
    return recs.select("partition", "offset", F.lit(topic).alias("topic"), F.col("openid").alias("key"),
                       F.to_json(F.struct(*RECORD_FIELDS)).alias("value"))


def integer_time() -> Column:
    """The record's time where it is the decimal text of a 64-bit integer, else null."""
    return F.when(F.col("time").rlike(r"^[+-]?[0-9]+\z"), F.col("time").try_cast("bigint"))


def event_millis(recs: DataFrame) -> DataFrame:
    """Records whose time is the decimal text of an integer within the calendar, with it as ``event_ms``."""
    return recs.withColumn("event_ms", integer_time()).where(F.col("event_ms").between(FIRST_MS, LAST_MS))


def page_counts(recs: DataFrame) -> DataFrame:
    return recs.groupBy("page", "evnet_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("openid").alias("visitors"))


def daily_visitors(recs: DataFrame) -> DataFrame:
    timed = event_millis(recs).withColumn("day", F.to_date(F.timestamp_millis("event_ms")))
    return timed.groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                    F.countDistinct("openid").alias("visitors"))


def visitor_sketches(recs: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of visitors per page (at most 2^lg_k registers each).

    Small sets stay in the sketch's exact list mode; large ones have a relative
    standard error near 1.04 / sqrt(2^lg_k). Sketches from separate batches or days
    combine with ``hll_union_agg``.
    """
    return (recs.where(F.col("page").isNotNull()).groupBy("page")
            .agg(F.hll_sketch_agg("openid", lg_k).alias("sketch")))


def distinct_visitors_approx(recs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per page, in fixed memory per group."""
    return visitor_sketches(recs, lg_k).select(
        "page", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_est"))


def late_events(recs: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Broker time minus event time per record, summarised per partition.

    Every time that is integer text counts, also one that is no calendar time. A largest delay that
    64 bits can't hold is null.
    """
    timed = recs.withColumn("event_ms", integer_time()).where("event_ms is not null")
    delay = wall_clock_millis(F.col("timestamp")).cast("decimal(20,0)") - F.col("event_ms").cast("decimal(20,0)")
    return (timed.select("partition", delay.alias("delay"))
            .groupBy("partition").agg(F.count(F.lit(1)).alias("records"),
                                      F.count(F.when(F.col("delay") > late_after_ms, 1)).alias("late"),
                                      F.max("delay").try_cast("bigint").alias("max_delay_ms")))


def events_per_minute(recs: DataFrame) -> DataFrame:
    timed = event_millis(recs).withColumn("event_time", F.timestamp_millis("event_ms"))
    return (timed.groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "page")
            .agg(F.count(F.lit(1)).alias("events")))


def timed_visits(recs: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """The records of visitors with an integer time, which is ``ms``, and its ``slot`` of ``pause_ms``.

    Events of a visitor in one slot always share a visit. Records that have both already stay as they are.
    """
    if {"ms", "slot"} <= set(recs.columns):
        return recs
    slot = F.expr(f"ms div {pause_ms}") - F.when(F.col("ms") % F.lit(pause_ms) < 0, 1).otherwise(0)
    return recs.withColumn("ms", integer_time()).where("openid IS NOT NULL AND ms IS NOT NULL").withColumn("slot", slot)


def visit_starts(slots: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """The slots with ``start_ms``, the start of the visit that each belongs to, from their first and last events."""
    in_time = Window.partitionBy("openid").orderBy("slot")
    pause = F.col("low").cast("decimal(20,0)") - F.lag("high").over(in_time).cast("decimal(20,0)")
    opened = slots.withColumn("opens", F.when(F.coalesce(pause > pause_ms, F.lit(True)), F.col("low")))
    return opened.withColumn("start_ms", F.last("opens", ignorenulls=True).over(in_time)).drop("opens")


def sessions(recs: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """Visits: each visitor's events with no pause longer than ``pause_ms``.

    Events are reduced to one row per visitor, slot and page before the slots are chained; a slot's last row
    also carries what is known of the whole slot. However busy a visitor is, its window holds one row per slot of time.
    A visit within one slot is then complete. Only longer ones need their slots' pages again, to count each once.
    Records without a visitor or an integer time are left out.
    """
    in_slot = Window.partitionBy("openid", "slot").orderBy("page", "ms")
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = timed_visits(recs, pause_ms).withColumns({
        "new": F.col("page").isNotNull() & ~F.col("page").eqNullSafe(F.lag("page").over(in_slot)), "closes": F.lead("ms").over(in_slot).isNull()})
    visited = save(marked.select(
        "openid", "slot", "page", "new", "closes", F.min("ms").over(so_far).alias("low"), F.max("ms").over(so_far).alias("high"),
        F.count(F.lit(1)).over(so_far).alias("events"), F.count(F.when(F.col("new"), 1)).over(so_far).alias("pages")).where("new or closes").drop("new"))

    in_time = Window.partitionBy("openid").orderBy("slot")
    goes_on = F.coalesce(F.lead("start_ms").over(in_time) == F.col("start_ms"), F.lit(False))
    slots = save(visit_starts(visited.where("closes").drop("page", "closes"), pause_ms)
                 .withColumn("alone", (F.col("low") == F.col("start_ms")) & ~goes_on))
    short = slots.where("alone").select("openid", "start_ms", F.col("high").alias("end_ms"), "events", "pages")
    longer = (visited.join(slots.where("not alone").select("openid", "slot", "start_ms"), ["openid", "slot"]).groupBy("openid", "start_ms")
              .agg(F.max("high").alias("end_ms"), F.sum(F.when(F.col("closes"), F.col("events"))).alias("events"),
                   F.countDistinct("page").alias("pages")))
    return short.unionByName(longer)


def message_log(spark: SparkSession, base: str) -> DataFrame:
    return over_all_cores(read_table(spark, base, "topic_messages"), "partition", "offset")


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode(access_messages(message_log(spark, base)))


def _records(spark: SparkSession, base: str, *fields: str, **by_slot) -> DataFrame:
    return distinct_records(message_log(spark, base), *fields, **by_slot)


def access_reject_quarantine_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the rejected messages to a table of their own, at ``target`` if given, and return it as read back."""
    return save(rejects(_decoded(spark, base)), target)


def access_event_publish_job(spark: SparkSession, base: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Encode every accepted record and publish it; offline, to a Parquet folder that is read back."""
    encoded = encode(records(_decoded(spark, base)))
    if bootstrap_servers:
        publish(encoded, bootstrap_servers=bootstrap_servers)
        return encoded
    path = scratch_path(spark, "published_access")
    publish(encoded, path=path)
    return spark.read.parquet(path)


def access_page_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return page_counts(_records(spark, base, "page", "evnet_type", "openid"))


def access_daily_visitors_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_visitors(_records(spark, base, "time", "openid"))


def access_distinct_visitors_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_visitors_approx(_records(spark, base, "page", "openid"))


def access_late_events_job(spark: SparkSession, base: str) -> DataFrame:
    return late_events(_records(spark, base, "timestamp", "time"))


def access_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return sessions(_records(spark, base, "openid", "page", "time", pause_ms=SESSION_PAUSE_MS, order=("page", "ms")))


# Expected-result SQL (DuckDB dialect).

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"

ACCESS_DECODED_SQL = f"""
SELECT "partition", "offset", key, value, "timestamp",
  CASE WHEN json_type(j, '$.time') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(j, '$.time') END AS time,
  CASE WHEN json_type(j, '$.longitude') IS NULL OR json_type(j, '$.longitude') = 'NULL' THEN 0.0
       WHEN json_type(j, '$.longitude') IN {_NUM} THEN CAST(json_extract(j, '$.longitude') AS DOUBLE)
       WHEN json_type(j, '$.longitude') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(j, '$.latitude') IS NULL OR json_type(j, '$.latitude') = 'NULL' THEN 0.0
       WHEN json_type(j, '$.latitude') IN {_NUM} THEN CAST(json_extract(j, '$.latitude') AS DOUBLE)
       WHEN json_type(j, '$.latitude') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.openid') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(j, '$.openid') END AS openid,
  CASE WHEN json_type(j, '$.page') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(j, '$.page') END AS page,
  CAST(CASE WHEN json_type(j, '$.evnet_type') IS NULL OR json_type(j, '$.evnet_type') = 'NULL' THEN 0
            WHEN json_type(j, '$.evnet_type') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.evnet_type') AS INTEGER)
            WHEN json_type(j, '$.evnet_type') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.evnet_type'), '\\s*[+-]?[0-9]+\\s*')
                 THEN TRY_CAST(trim(json_extract_string(j, '$.evnet_type')) AS INTEGER) END AS INTEGER) AS evnet_type,
  j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.time'), 'NULL') IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.openid'), 'NULL') IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(j, '$.page'), 'NULL') IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') AS shape_ok
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j
      FROM (SELECT DISTINCT ON ("partition", "offset") * FROM topic_messages WHERE topic = 'access') m) x
"""

ACCESS_ACCEPTED_SQL = f"""
(SELECT * FROM ({ACCESS_DECODED_SQL}) d
 WHERE shape_ok AND longitude IS NOT NULL AND latitude IS NOT NULL AND evnet_type IS NOT NULL) acc
"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT "partition", "offset", time, longitude, latitude, openid, page, evnet_type FROM {ACCESS_ACCEPTED_SQL}
"""

ACCESS_REJECT_QUARANTINE_SQL = f"""
SELECT "partition", "offset", key, value FROM ({ACCESS_DECODED_SQL}) d
WHERE NOT (shape_ok AND longitude IS NOT NULL AND latitude IS NOT NULL AND evnet_type IS NOT NULL)
"""

ACCESS_PAGE_COUNTS_SQL = f"""
SELECT page, evnet_type, count(*) AS events, count(DISTINCT openid) AS visitors FROM {ACCESS_ACCEPTED_SQL}
GROUP BY page, evnet_type
"""

_TIMED = f"""(SELECT *, CAST(time AS BIGINT) AS event_ms FROM {ACCESS_ACCEPTED_SQL}
             WHERE regexp_full_match(time, '[+-]?[0-9]+')) t"""

ACCESS_DAILY_VISITORS_SQL = f"""
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS events, count(DISTINCT openid) AS visitors
FROM {_TIMED} GROUP BY 1
"""

ACCESS_LATE_EVENTS_SQL = f"""
SELECT "partition", count(*) AS records,
       count(*) FILTER (WHERE epoch_ms("timestamp") - event_ms > 600000) AS late,
       max(epoch_ms("timestamp") - event_ms) AS max_delay_ms
FROM {_TIMED} GROUP BY 1
"""

ACCESS_EVENTS_PER_MINUTE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(event_ms * 1000)) AS window_start, page, count(*) AS events
FROM {_TIMED} GROUP BY 1, 2
"""

ACCESS_DISTINCT_VISITORS_EXACT_SQL = f"""
SELECT page, CAST(count(DISTINCT openid) AS DOUBLE) AS visitors_est FROM {ACCESS_ACCEPTED_SQL}
WHERE page IS NOT NULL GROUP BY page
"""

ACCESS_SESSIONS_SQL = f"""
SELECT openid, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events, count(DISTINCT page) AS pages
FROM (SELECT *, sum(opens) OVER (PARTITION BY openid ORDER BY event_ms) AS visit
      FROM (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY openid ORDER BY event_ms) <= 1800000
                           THEN 0 ELSE 1 END AS opens
            FROM {_TIMED} WHERE openid IS NOT NULL) o) v
GROUP BY openid, visit
"""
