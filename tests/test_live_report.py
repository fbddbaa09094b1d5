import random

from plover.plans.live_report import AidReport
from plover.plans.warehouse import aid_by_town
from tests.oracle import rows_of

TOWN, AID = "town_code string, name string", "town_code string, title string"


def test_every_step_equals_a_full_count(spark):
    """Made-up towns and aid; some steps rename towns, one of them to a name in use and one to none."""
    rng = random.Random(6)
    names = {"1": "A", "2": "B", "3": "A", "4": None, "5": "C"}
    listed = [*names, "2"]  # a town listed twice
    keeper = AidReport(spark.createDataFrame([(c, names[c]) for c in listed], TOWN))
    aid, before = [], {}
    for renames in ({}, {"1": "B"}, {"2": "D", "4": "A", "9": "unknown"}, {}, {"5": None, "1": "B"}):
        names |= {c: n for c, n in renames.items() if c in names}
        new = [(rng.choice([*names, "7", None]), rng.choice(["food", "seed", None])) for _ in range(rng.randrange(30))]
        aid += new
        changes = keeper.advance(spark.createDataFrame(new, AID), spark.createDataFrame(list(renames.items()), TOWN)).collect()
        wanted = aid_by_town(spark.createDataFrame([(c, names[c]) for c in listed], TOWN), spark.createDataFrame(aid, AID))
        assert rows_of(keeper.report) == rows_of(wanted.drop("id"))
        after = {(r["name"], r["title"]): r["count"] for r in keeper.report.collect()}
        assert {(r.name, r.title): (r.old_count, r.new_count) for r in changes} == {
            g: (before.get(g, 0), after.get(g, 0)) for g in {*before, *after} if before.get(g, 0) != after.get(g, 0)}
        before = after


def test_old_records_are_not_read_again(spark, tmp_path):
    towns = spark.createDataFrame([("1", "A")], TOWN)
    keeper = AidReport(towns)
    for month in ("first", "second"):
        spark.createDataFrame([("1", "food")], AID).write.parquet(str(tmp_path / month))
        keeper.advance(spark.read.parquet(str(tmp_path / month)), towns.where("false"))
    read = {f for table in (keeper.report, keeper.counts, keeper.names) for f in table.inputFiles()}
    assert read and not any(str(tmp_path) in f for f in read)
