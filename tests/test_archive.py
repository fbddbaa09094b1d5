from pyspark.sql import functions as F

from plover.plans.access import ACCESS_LOG_INGEST_SQL, ACCESS_REJECT_QUARANTINE_SQL
from plover.plans.archive import AccessArchive
from tests.oracle import assert_matches, rows_of


def test_reloaded_days_replace_themselves_only(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    archive = AccessArchive(spark, str(tmp_path / "archive"), str(tmp_path / "quarantine"))
    assert archive.accepted().count() == archive.rejected().count() == 0
    last = log.agg(F.max(F.to_date("timestamp"))).first()[0]
    on_last = F.to_date("timestamp") == F.lit(last)
    archive.load(log.where(~on_last))
    before = rows_of(archive.accepted())
    archive.load(log.where(on_last).withColumn("value", F.lit("broken")))
    assert archive.accepted().where(F.col("day") == last).count() == 0 and rows_of(archive.accepted()) == before
    archive.load(log.where(on_last))
    assert_matches(archive.accepted().drop("day"), sf0001, ACCESS_LOG_INGEST_SQL)
    assert_matches(archive.rejected().drop("day"), sf0001, ACCESS_REJECT_QUARANTINE_SQL)
    assert all(r.messages == r.accepted + r.rejected for r in archive.account(log).collect())


def test_a_load_that_broke_off_is_not_seen(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/topic_messages.parquet").limit(500)
    archive = AccessArchive(spark, str(tmp_path / "archive"), str(tmp_path / "quarantine"))
    archive.load(log)
    before = rows_of(archive.accepted())
    (archive.accepted().withColumn("load", F.lit("unlisted")).write.partitionBy("day", "load").mode("append").parquet(archive.archive))
    assert rows_of(archive.accepted()) == before
