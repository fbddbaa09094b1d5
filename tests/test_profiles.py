import random

from plover.plans.cells import profile_columns
from plover.plans.profiles import HOUR_MS, profile_history, student_profile_history_job
from tests.oracle import rows_of

PUT = "put_seq bigint, table_name string, row_key string, family string, qualifier string, ts bigint, value binary"


def plain(puts):
    """By replaying each row's writes in order."""
    rows = []
    for key in {p[2] for p in puts}:
        values, periods = {}, []
        mine = sorted((p[5], p[0], p[4], p[6]) for p in puts if p[2] == key)
        for ts in sorted({m[0] for m in mine}):
            values |= {q: v.decode("utf-8", "replace") for t, _, q, v in mine if t == ts}
            now = (values.get("name"), values.get("age"))
            if not periods or periods[-1][1] != now:
                periods.append((ts, now))
        ends = [ts for ts, _ in periods[1:]] + [None]
        rows += [(key, start, end, *now) for (start, now), end in zip(periods, ends)]
    return sorted(rows, key=lambda r: r[:2])


def test_agrees_with_replaying_all_writes(spark):
    rng = random.Random(8)
    puts = [(n, "student", rng.choice(["stu1", "Stu1", "busy", "busy"]), "cf", rng.choice(["name", "age"]),
             rng.randrange(-3, 40) * HOUR_MS // 4, rng.choice([b"a", b"b", b"\xff"])) for n in range(400)]
    others = [(500, "staff", "stu1", "cf", "name", 5, b"x"), (501, "student", "stu1", "ext", "name", 5, b"x"), (502, "student", "stu1", "cf", "tag", 5, b"x")]
    found = profile_history(spark.createDataFrame(puts + others, PUT)).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == plain(puts)


def test_the_last_period_is_the_current_profile(spark, sf0001):
    last = student_profile_history_job(spark, sf0001).where("valid_to is null").select("row_key", "name", "age")
    now = profile_columns(spark.read.parquet(f"{sf0001}/cell_puts.parquet")).where("name is not null or age is not null")
    assert rows_of(last) == rows_of(now)
