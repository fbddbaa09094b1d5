from plover.plans import access
from plover.sources.snapshots import read_current, replace_table


def test_a_rerun_replaces_all_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    before = replace_table(spark.range(5), path)
    assert replace_table(spark.range(3), path).count() == read_current(spark, path).count() == 3
    assert before.count() == 5  # a job that still reads the rows before keeps them


def test_an_unlisted_folder_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(5), path)
    spark.range(9).write.parquet(f"{path}/broken_off")
    assert read_current(spark, path).count() == 5


def test_times_outside_the_calendar_are_late_events(spark):
    rows = [(0, "2026-01-01 00:00:10", t) for t in ("1767225600000", "-9223372036854775808", "9223372036854775807", "99999999999999999", "x", None)]
    recs = spark.createDataFrame(rows, "partition int, timestamp string, time string").selectExpr("partition", "cast(timestamp as timestamp_ntz) timestamp", "time")
    assert [tuple(r) for r in access.late_events(recs).collect()] == [(0, 4, 1, None)]
