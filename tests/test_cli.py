from plover.__main__ import main


def test_cli_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "follower_counts")
    main(["plans.feed:follower_counts_job", sf0001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["uid", "followees", "fans"]
    assert written.count() > 0
