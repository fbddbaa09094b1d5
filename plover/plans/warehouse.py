"""Poverty-relief warehouse reports.

Three reports join the town dimension to a child table, optionally count groups,
number the rows gap-free (``id``) and export each to a SQL table:

* aid by town: aid records per town name and kind of aid;
* household profile: households per town name, type, cause of poverty and exit status;
* town and village: each village's stored counts beside its town's.

Grouping is by town *name*, so towns that share a name merge. Large fact tables are
pre-aggregated on ``town_code`` before the join, so a town holding a large share of
the rows shrinks to one row per group before any shuffle, and the join input is
bounded by the dimension times the group domain rather than by the fact table.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.scalars import register_greeting
from plover.operators.row_id import dense_row_id
from plover.session import save
from plover.sources import jdbc
from plover.sources.tables import read_table, register_catalog

WAREHOUSE_DB = "dw_helping_poor"
WAREHOUSE_TABLES = ["towns", "villages", "households", "aid_records"]

AID_BY_TOWN_TABLE = "town_title_analy"
HOUSEHOLD_PROFILE_TABLE = "town_details_analy"
TOWN_VILLAGE_TABLE = "town_village_analy"


def _asc(name: str):
    return F.col(name).asc_nulls_first()


def aid_by_town(towns: DataFrame, aid: DataFrame) -> DataFrame:
    """``(name, title, count, id)``: aid records per town name and kind of aid, largest first."""
    per_code = aid.groupBy("town_code", "title").agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(towns.select("town_code", "name"), "town_code")
    groups = joined.groupBy("name", "title").agg(F.sum("n").cast("bigint").alias("count"))
    return dense_row_id(groups, [F.col("count").desc(), _asc("name"), _asc("title")])


def household_profile(towns: DataFrame, households: DataFrame) -> DataFrame:
    """``(name, type, zhipin, tuopin_status, count, id)``: households per town name and profile."""
    keys = ["type", "zhipin", "tuopin_status"]
    per_code = households.groupBy("town_code", *keys).agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(towns.select("town_code", "name"), "town_code")
    groups = joined.groupBy("name", *keys).agg(F.sum("n").cast("bigint").alias("count"))
    return dense_row_id(groups, [F.col("count").desc(), _asc("name")] + [_asc(k) for k in keys])


def town_village(towns: DataFrame, villages: DataFrame) -> DataFrame:
    """Each village's stored counts beside its town's, numbered in the order of all six columns."""
    t = towns.select("town_code", F.col("name").alias("town_name"),
                     F.col("poor_house_num").alias("town_poor_house_num"),
                     F.col("poor_person_num").alias("town_poor_person_num"))
    v = villages.select("town_code", F.col("name").alias("village_name"),
                        F.col("poor_house_num").alias("village_poor_house_num"),
                        F.col("poor_person_num").alias("village_poor_person_num"))
    cols = ["town_name", "village_name", "town_poor_house_num", "town_poor_person_num",
            "village_poor_house_num", "village_poor_person_num"]
    rows = t.join(v, "town_code").select(*cols)
    return dense_row_id(rows, [_asc(c) for c in cols])


def kept(report: DataFrame) -> DataFrame:
    """Keep a built report (memory, spilling to disk) for its count and its export; release it after both."""
    return report.persist(StorageLevel.MEMORY_AND_DISK)


def export_report(report: DataFrame, url: str, table: str, properties: dict | None = None) -> int:
    """Count the report (the figure printed before export), then replace the SQL table's rows."""
    rows = report.count()
    print(f"{table}: {rows} rows")
    jdbc.overwrite_table(report, url, table, properties, batch_size=10000)
    return rows


def _warehouse(spark: SparkSession, base: str, database: str | None = None) -> dict[str, DataFrame]:
    """The warehouse tables of ``database``; by default of a database of its own for each ``base``."""
    database = database or f"{WAREHOUSE_DB}_{hashlib.sha256(base.encode()).hexdigest()[:12]}"
    register_catalog(spark, base, database, WAREHOUSE_TABLES)
    return {name: spark.table(f"`{database}`.`{name}`") for name in WAREHOUSE_TABLES}


def report_aid_by_town_job(spark: SparkSession, base: str, url: str | None = None,
                           properties: dict | None = None, database: str | None = None) -> DataFrame:
    tables = _warehouse(spark, base, database)
    report = save(aid_by_town(tables["towns"], tables["aid_records"]))
    export_report(report, url or jdbc.embedded_url(), AID_BY_TOWN_TABLE, properties)
    return report


def report_household_profile_job(spark: SparkSession, base: str, url: str | None = None,
                                 properties: dict | None = None, database: str | None = None) -> DataFrame:
    tables = _warehouse(spark, base, database)
    report = save(household_profile(tables["towns"], tables["households"]))
    export_report(report, url or jdbc.embedded_url(), HOUSEHOLD_PROFILE_TABLE, properties)
    return report


def report_town_village_job(spark: SparkSession, base: str, url: str | None = None,
                            properties: dict | None = None, database: str | None = None) -> DataFrame:
    tables = _warehouse(spark, base, database)
    report = save(town_village(tables["towns"], tables["villages"]))
    export_report(report, url or jdbc.embedded_url(), TOWN_VILLAGE_TABLE, properties)
    return report


def _reports(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """The SQL table and the rows of each of the three reports."""
    return [
        (AID_BY_TOWN_TABLE, aid_by_town(tables["towns"], tables["aid_records"])),
        (HOUSEHOLD_PROFILE_TABLE, household_profile(tables["towns"], tables["households"])),
        (TOWN_VILLAGE_TABLE, town_village(tables["towns"], tables["villages"])),
    ]


def warehouse_report_export_job(spark: SparkSession, base: str, url: str | None = None,
                                properties: dict | None = None, database: str | None = None) -> DataFrame:
    """Build and export the three reports in turn; one row per exported table with its row count."""
    url = url or jdbc.embedded_url()
    counts = []
    for table, report in _reports(_warehouse(spark, base, database)):
        report = kept(report)
        counts.append((table, export_report(report, url, table, properties)))
        report.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def unmatched_rows(built: DataFrame, stored: DataFrame) -> tuple[int, int]:
    """Rows of ``built`` without a partner in ``stored``, and the reverse; each row pairs at most once."""
    same_types = stored.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in built.schema])
    return built.exceptAll(same_types).count(), same_types.exceptAll(built).count()


def report_exports_roundtrip_job(spark: SparkSession, base: str, url: str | None = None,
                                 properties: dict | None = None, database: str | None = None) -> DataFrame:
    """Export the three reports, read the SQL tables back and count the rows that differ."""
    url = url or jdbc.embedded_url()
    checked = []
    for table, report in _reports(_warehouse(spark, base, database)):
        report = kept(report)
        rows = export_report(report, url, table, properties)
        stored = jdbc.read_jdbc(spark, url, table, properties)
        checked.append((table, rows, stored.count(), *unmatched_rows(report, stored)))
        report.unpersist()
    return spark.createDataFrame(checked, "report string, built_rows bigint, stored_rows bigint, "
                                          "missing_rows bigint, extra_rows bigint")


def report_preview(report: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows in id order; ids are gap-free, so this is a filter, not a sort."""
    return report.where(F.col("id") < rows)


def report_preview_job(spark: SparkSession, base: str) -> DataFrame:
    tables = _warehouse(spark, base)
    preview = report_preview(save(aid_by_town(tables["towns"], tables["aid_records"])))
    preview.orderBy("id").show(20, truncate=False)
    return preview


def aid_row_ids(aid: DataFrame) -> DataFrame:
    """``(aid_id, id)``: every distinct aid record numbered 0..n-1 in aid_id order."""
    return dense_row_id(aid.select("aid_id").distinct(), [F.col("aid_id").asc()])


def aid_row_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return aid_row_ids(read_table(spark, base, "aid_records"))


def town_village_consistency(towns: DataFrame, villages: DataFrame) -> DataFrame:
    """Stored town household totals against the sums over their villages."""
    town = towns.select("town_code", F.col("poor_house_num").alias("town_poor_house_num")) \
        .dropDuplicates(["town_code"])
    per_town = villages.where(F.col("town_code").isNotNull()).groupBy("town_code").agg(
        F.count(F.lit(1)).alias("village_count"),
        F.sum("poor_house_num").cast("bigint").alias("village_poor_house_sum"))
    return (town.join(per_town, "town_code", "left")
            .select("town_code", "town_poor_house_num",
                    F.coalesce("village_count", F.lit(0)).cast("bigint").alias("village_count"),
                    "village_poor_house_sum",
                    (F.col("town_poor_house_num") - F.col("village_poor_house_sum")).alias("diff")))


def town_village_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    return town_village_consistency(read_table(spark, base, "towns"), read_table(spark, base, "villages"))


HOUSEHOLD_COLUMNS = ["house_id", "town_code", "village_code", "type", "zhipin",
                     "tuopin_status", "members", "updated_at"]


def household_latest_status(households: DataFrame) -> DataFrame:
    """One row per household: its latest version (a tie on time goes to the greater status)."""
    rest = [c for c in HOUSEHOLD_COLUMNS if c not in ("house_id", "updated_at", "tuopin_status")]
    latest = households.groupBy("house_id").agg(
        F.max(F.struct("updated_at", "tuopin_status", *rest)).alias("r"))
    return latest.select("house_id", *[F.col(f"r.{c}").alias(c) for c in HOUSEHOLD_COLUMNS[1:]])


def household_latest_status_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the reduced registry as a new snapshot, at ``target`` if given, and return it as read back."""
    return save(household_latest_status(read_table(spark, base, "households")), target)


def aid_per_household(aid: DataFrame, households: DataFrame) -> DataFrame:
    """Distinct aid records and their total amount per household, beside its latest status.

    Amounts are summed as exact decimals, so the total does not depend on partitioning.
    Both steps combine map-side, so a household with very many records is reduced in
    every task before it is shuffled.
    """
    per_record = (aid.where(F.col("house_id").isNotNull())
                  .groupBy("house_id", "aid_id").agg(F.max("amount").alias("amount")))
    per_house = per_record.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("aid_count"),
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("double").alias("aid_amount"))
    status = household_latest_status(households).select("house_id", "tuopin_status")
    return per_house.join(status, "house_id", "left").select(
        "house_id", "aid_count", "aid_amount", "tuopin_status")


def aid_per_household_job(spark: SparkSession, base: str) -> DataFrame:
    return aid_per_household(read_table(spark, base, "aid_records"), read_table(spark, base, "households"))


def aid_amount_by_town(towns: DataFrame, aid: DataFrame) -> DataFrame:
    """Per town code: distinct aid records, distinct households helped and the total amount.

    Aid records are taken once per aid_id and towns once per code (their repeats are
    copies), so no figure is inflated by duplicates; unknown or null codes drop out.
    Amounts are summed as exact decimals.
    """
    records = aid.select("aid_id", "town_code", "house_id", "amount").distinct()
    per_code = records.groupBy("town_code").agg(
        F.count(F.lit(1)).alias("aid_records"),
        F.countDistinct("house_id").alias("households"),
        F.sum(F.col("amount").cast("decimal(38,6)")).cast("double").alias("amount"))
    town = towns.select("town_code", "name").dropDuplicates(["town_code"])
    return per_code.join(town, "town_code").select("town_code", "name", "aid_records", "households", "amount")


def aid_amount_by_town_job(spark: SparkSession, base: str) -> DataFrame:
    return aid_amount_by_town(read_table(spark, base, "towns"), read_table(spark, base, "aid_records"))


def village_household_consistency(villages: DataFrame, households: DataFrame) -> DataFrame:
    """Each village's stored poor-household count against the households registered there now.

    A household counts for the village of its latest row; ``diff`` is stored minus
    registered (null when the stored figure is null).
    """
    registered = (household_latest_status(households).groupBy("village_code")
                  .agg(F.count(F.lit(1)).alias("registered")))
    return (villages.select("village_code", "town_code", F.col("poor_house_num").alias("stored"))
            .join(registered, "village_code", "left")
            .select("village_code", "town_code", "stored",
                    F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"),
                    (F.col("stored") - F.coalesce("registered", F.lit(0))).cast("bigint").alias("diff")))


def village_household_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    return village_household_consistency(read_table(spark, base, "villages"), read_table(spark, base, "households"))


def greeting_udf_job(spark: SparkSession, base: str) -> DataFrame:
    """Greet every town through the SQL-registered function."""
    register_greeting(spark)
    towns = read_table(spark, base, "towns")
    return towns.select("town_code", "name", F.expr("greeting(name)").alias("greeting"))


# Expected-result SQL (DuckDB dialect, tables as views under their names) used by the tests.

AID_BY_TOWN_SQL = """
SELECT name, title, n AS count,
       CAST(row_number() OVER (ORDER BY n DESC, name ASC NULLS FIRST, title ASC NULLS FIRST) - 1 AS BIGINT) AS id
FROM (SELECT t.name, a.title, count(*) AS n
      FROM aid_records a JOIN towns t ON a.town_code = t.town_code
      GROUP BY t.name, a.title) g
"""

HOUSEHOLD_PROFILE_SQL = """
SELECT name, type, zhipin, tuopin_status, n AS count,
       CAST(row_number() OVER (ORDER BY n DESC, name ASC NULLS FIRST, type ASC NULLS FIRST,
            zhipin ASC NULLS FIRST, tuopin_status ASC NULLS FIRST) - 1 AS BIGINT) AS id
FROM (SELECT t.name, h.type, h.zhipin, h.tuopin_status, count(*) AS n
      FROM households h JOIN towns t ON h.town_code = t.town_code
      GROUP BY t.name, h.type, h.zhipin, h.tuopin_status) g
"""

TOWN_VILLAGE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY town_name ASC NULLS FIRST, village_name ASC NULLS FIRST,
            town_poor_house_num ASC NULLS FIRST, town_poor_person_num ASC NULLS FIRST,
            village_poor_house_num ASC NULLS FIRST, village_poor_person_num ASC NULLS FIRST) - 1 AS BIGINT) AS id
FROM (SELECT t.name AS town_name, v.name AS village_name,
             t.poor_house_num AS town_poor_house_num, t.poor_person_num AS town_poor_person_num,
             v.poor_house_num AS village_poor_house_num, v.poor_person_num AS village_poor_person_num
      FROM towns t JOIN villages v ON t.town_code = v.town_code) j
"""

REPORT_PREVIEW_SQL = f"SELECT * FROM ({AID_BY_TOWN_SQL}) r WHERE id < 20"

WAREHOUSE_EXPORT_COUNTS_SQL = f"""
SELECT 'town_title_analy' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({AID_BY_TOWN_SQL}) a
UNION ALL
SELECT 'town_details_analy', CAST(count(*) AS BIGINT) FROM ({HOUSEHOLD_PROFILE_SQL}) b
UNION ALL
SELECT 'town_village_analy', CAST(count(*) AS BIGINT) FROM ({TOWN_VILLAGE_SQL}) c
"""

REPORT_EXPORTS_ROUNDTRIP_SQL = f"""
SELECT report, row_count AS built_rows, row_count AS stored_rows, CAST(0 AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS extra_rows
FROM ({WAREHOUSE_EXPORT_COUNTS_SQL}) c
"""

AID_ROW_IDS_SQL = """
SELECT aid_id, CAST(row_number() OVER (ORDER BY aid_id) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT aid_id FROM aid_records) a
"""

TOWN_VILLAGE_CONSISTENCY_SQL = """
SELECT t.town_code, t.town_poor_house_num,
       CAST(coalesce(v.village_count, 0) AS BIGINT) AS village_count,
       CAST(v.village_poor_house_sum AS BIGINT) AS village_poor_house_sum,
       CAST(t.town_poor_house_num - v.village_poor_house_sum AS BIGINT) AS diff
FROM (SELECT DISTINCT town_code, poor_house_num AS town_poor_house_num FROM towns) t
LEFT JOIN (SELECT town_code, count(*) AS village_count, sum(poor_house_num) AS village_poor_house_sum
           FROM villages WHERE town_code IS NOT NULL GROUP BY town_code) v
  ON t.town_code = v.town_code
"""

HOUSEHOLD_LATEST_STATUS_SQL = """
SELECT house_id, town_code, village_code, type, zhipin, tuopin_status, members, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY house_id
             ORDER BY updated_at DESC, tuopin_status DESC NULLS LAST, town_code DESC NULLS LAST,
                      village_code DESC NULLS LAST, type DESC NULLS LAST, zhipin DESC NULLS LAST,
                      members DESC NULLS LAST) AS rn
      FROM households) h
WHERE rn = 1
"""

AID_PER_HOUSEHOLD_SQL = f"""
SELECT a.house_id, a.aid_count, a.aid_amount, s.tuopin_status
FROM (SELECT house_id, CAST(count(*) AS BIGINT) AS aid_count,
             CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS aid_amount
      FROM (SELECT DISTINCT aid_id, house_id, amount FROM aid_records WHERE house_id IS NOT NULL) d
      GROUP BY house_id) a
LEFT JOIN ({HOUSEHOLD_LATEST_STATUS_SQL}) s ON a.house_id = s.house_id
"""

GREETING_SQL = """
SELECT town_code, name, 'Hello ' || coalesce(name, 'null') AS greeting FROM towns
"""

AID_AMOUNT_BY_TOWN_SQL = """
SELECT r.town_code, t.name, r.aid_records, r.households, r.amount
FROM (SELECT town_code, count(*) AS aid_records, count(DISTINCT house_id) AS households,
             CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS amount
      FROM (SELECT DISTINCT aid_id, town_code, house_id, amount FROM aid_records) a
      GROUP BY town_code) r
JOIN (SELECT DISTINCT town_code, name FROM towns) t ON r.town_code = t.town_code
"""

VILLAGE_HOUSEHOLD_CONSISTENCY_SQL = f"""
SELECT v.village_code, v.town_code, v.poor_house_num AS stored,
       CAST(coalesce(h.registered, 0) AS BIGINT) AS registered,
       CAST(v.poor_house_num - coalesce(h.registered, 0) AS BIGINT) AS diff
FROM villages v
LEFT JOIN (SELECT village_code, count(*) AS registered FROM ({HOUSEHOLD_LATEST_STATUS_SQL}) l GROUP BY village_code) h
  ON v.village_code = h.village_code
"""
