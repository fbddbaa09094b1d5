import pytest

from plover.plans import warehouse as wh
from tests.oracle import assert_matches

CASES = [
    (wh.report_aid_by_town_job, wh.AID_BY_TOWN_SQL),
    (wh.report_household_profile_job, wh.HOUSEHOLD_PROFILE_SQL),
    (wh.report_town_village_job, wh.TOWN_VILLAGE_SQL),
    (wh.report_preview_job, wh.REPORT_PREVIEW_SQL),
    (wh.warehouse_report_export_job, wh.WAREHOUSE_EXPORT_COUNTS_SQL),
    (wh.aid_row_ids_job, wh.AID_ROW_IDS_SQL),
    (wh.town_village_consistency_job, wh.TOWN_VILLAGE_CONSISTENCY_SQL),
    (wh.household_latest_status_job, wh.HOUSEHOLD_LATEST_STATUS_SQL),
    (wh.aid_per_household_job, wh.AID_PER_HOUSEHOLD_SQL),
    (wh.greeting_udf_job, wh.GREETING_SQL),
    (wh.aid_amount_by_town_job, wh.AID_AMOUNT_BY_TOWN_SQL),
    (wh.village_household_consistency_job, wh.VILLAGE_HOUSEHOLD_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_aid_by_town_edge_cases(spark):
    towns = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B")], "town_code string, name string")
    aid = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "x"), ("3", None), ("9", "x"), (None, "x")],
                                "town_code string, title string")
    got = sorted(wh.aid_by_town(towns, aid).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in got] == [("A", "x", 2, 0), ("B", None, 1, 1), ("B", "x", 1, 2)]


def test_town_village_no_village_gives_no_row(spark):
    towns = spark.createDataFrame([("1", "A", 1, 2), ("2", "B", 3, 4)],
                                  "town_code string, name string, poor_house_num bigint, poor_person_num bigint")
    villages = spark.createDataFrame([("v1", "1", "V", 5, 6)],
                                     "village_code string, town_code string, name string, poor_house_num bigint, poor_person_num bigint")
    rows = wh.town_village(towns, villages).collect()
    assert [tuple(r) for r in rows] == [("A", "V", 1, 2, 5, 6, 0)]


def test_greeting_null_and_sql(spark):
    from plover.functions.scalars import register_greeting
    register_greeting(spark)
    got = spark.sql("SELECT greeting('zhangsan') AS a, greeting(CAST(NULL AS STRING)) AS b").first()
    assert (got.a, got.b) == ("Hello zhangsan", "Hello null")


def test_append_parquet_adds_files(spark, tmp_path):
    from plover.sources.tables import append_parquet
    path = str(tmp_path / "log")
    df = spark.range(10)
    append_parquet(df, path, files=1)
    append_parquet(df, path)
    assert spark.read.parquet(path).count() == 20


def test_existing_tables_keep_their_place_and_rows(spark, sf0001, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS own_warehouse")
    own = spark.createDataFrame([("000000001", "Only town", 1, 2)], "town_code string, name string, poor_house_num long, poor_person_num long")
    own.write.parquet(f"{tmp_path}/own")
    spark.sql(f"CREATE TABLE own_warehouse.towns USING parquet LOCATION '{tmp_path}/own'")
    before = spark.sql("DESCRIBE EXTENDED own_warehouse.towns").where("col_name = 'Location'").first().data_type
    assert wh.report_aid_by_town_job(spark, sf0001, database="own_warehouse").count() == 0
    assert spark.table("own_warehouse.towns").count() == 1
    assert spark.sql("DESCRIBE EXTENDED own_warehouse.towns").where("col_name = 'Location'").first().data_type == before
