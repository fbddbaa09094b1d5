import datetime
import random

from pyspark.sql import functions as F

from plover.plans import exit_model as m


def _split(df):
    bucket = F.abs(F.xxhash64("house_id")) % 5
    return df.where(bucket != 0), df.where(bucket == 0)


def test_learns_a_planted_signal(spark):
    # made-up registry: households with aid of 3+ kinds have exited, others have not
    rng = random.Random(7)
    t = datetime.datetime(2026, 1, 5)
    houses, aid = [], []
    aid_id = 0
    for h in range(600):
        kinds = rng.randint(0, 5)
        status = m.EXITED if kinds >= 3 else m.STILL_POOR[h % 2]
        houses.append((h, "t", "v", "一般贫困户", "因病", status, rng.randint(1, 6), t))
        for k in range(kinds):
            aid.append((aid_id, "t", h, f"kind{k}", 100.0 * (k + 1), t, None))
            aid_id += 1
    hh = spark.createDataFrame(houses, "house_id bigint, town_code string, village_code string, type string, "
                                       "zhipin string, tuopin_status string, members int, updated_at timestamp")
    ar = spark.createDataFrame(aid, "aid_id bigint, town_code string, house_id bigint, title string, amount double, "
                                    "granted_at timestamp, note string")
    train, test = _split(m.labelled(m.household_features(hh, ar)))
    pred = m.train(train).transform(test)
    accuracy = pred.where(F.col("prediction") == F.col("label")).count() / pred.count()
    assert accuracy >= 0.9


def test_held_out_not_worse_than_majority(spark, sf001):
    hh = spark.read.parquet(f"{sf001}/households.parquet")
    ar = spark.read.parquet(f"{sf001}/aid_records.parquet")
    train, test = _split(m.labelled(m.household_features(hh, ar)))
    pred = m.train(train).transform(test)
    accuracy = pred.where(F.col("prediction") == F.col("label")).count() / pred.count()
    rate = test.agg(F.avg("label")).first()[0]
    assert accuracy >= max(rate, 1 - rate) - 0.05


def test_scores_only_households_still_poor(spark, sf001):
    out = m.household_exit_classifier_job(spark, sf001)
    rows = out.collect()
    assert rows and all(r.tuopin_status in m.STILL_POOR for r in rows)
    assert all(0.0 <= r.exit_probability <= 1.0 for r in rows)
    assert len({r.house_id for r in rows}) == len(rows)
