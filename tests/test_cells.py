import pytest
from pyspark.sql import functions as F

from plover.plans import cells
from plover.operators.versions import merge_cells, cell_versions, retain_versions
from tests.oracle import assert_matches

CASES = [
    (cells.cell_upsert_job, cells.CELL_UPSERT_SQL),
    (cells.cell_version_retention_job, cells.CELL_VERSION_RETENTION_SQL),
    (cells.cell_order_job, cells.CELL_ORDER_SQL),
    (cells.key_range_scan_job, cells.KEY_RANGE_SCAN_SQL),
    (cells.key_substring_filter_job, cells.KEY_SUBSTRING_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def _brute_newest(rows):
    best = {}
    for r in rows:
        cell = (r.table_name, r.row_key, r.family, r.qualifier)
        if cell not in best or (r.ts, r.put_seq) > (best[cell].ts, best[cell].put_seq):
            best[cell] = r
    return best


def _text(b):
    return bytes(b).decode("utf-8", errors="replace")


def test_decoded_jobs_match_brute_force(spark, sf001):
    puts = spark.read.parquet(f"{sf001}/cell_puts.parquet")
    rows = puts.collect()
    newest = _brute_newest(rows)
    flat = {(r.table_name, r.row_key, r.family, r.qualifier): (r.ts, r.value)
            for r in cells.flatten_cells(puts).collect()}
    assert flat == {k: (v.ts, _text(v.value)) for k, v in newest.items()}
    wide = {(r.table_name, r.row_key): r.cells for r in cells.wide_rows(puts).collect()}
    expect = {}
    for (t, k, f, q), v in newest.items():
        expect.setdefault((t, k), {}).setdefault(f, {})[q] = _text(v.value)
    assert wide == expect
    prof = {r.row_key: (r.name, r.age) for r in cells.profile_columns(puts).collect()}
    students = {k for (t, k, f, q) in newest if t == "student"}
    assert set(prof) == students
    for k in students:
        name = newest.get(("student", k, "cf", "name"))
        age = newest.get(("student", k, "cf", "age"))
        assert prof[k] == (name and _text(name.value), age and _text(age.value))


def test_value_decode_flags_bad_bytes(spark):
    df = spark.createDataFrame([(1, bytearray(b"ok")), (2, bytearray(b"a\xffb")), (3, bytearray(" 17 ".encode()))],
                               "put_seq bigint, value binary")
    out = {r.put_seq: r for r in cells.value_decode(df).collect()}
    assert out[1].valid and bytes(out[1].roundtrip) == b"ok"
    assert not out[2].valid and "�" in out[2].text and bytes(out[2].roundtrip) != b"a\xffb"
    assert out[3].text == " 17 "


def test_upsert_same_ts_later_write_wins_and_is_idempotent(spark):
    schema = "table_name string, row_key string, family string, qualifier string, ts bigint, put_seq bigint, value binary"
    store_puts = spark.createDataFrame([("t", "r", "cf", "q", 5, 1, bytearray(b"old"))], schema)
    batch = spark.createDataFrame([("t", "r", "cf", "q", 5, 2, bytearray(b"new")),
                                   ("t", "r", "cf", "q", 6, 3, bytearray(b"six"))], schema)
    store = retain_versions(cell_versions(store_puts), 3)
    once = merge_cells(store, batch, 3)
    twice = merge_cells(once, batch, 3)
    as_set = lambda df: sorted((r.ts, bytes(r.value)) for r in df.collect())
    assert as_set(once) == [(5, b"new"), (6, b"six")] == as_set(twice)


def test_profile_missing_age_is_null(spark):
    schema = "table_name string, row_key string, family string, qualifier string, ts bigint, put_seq bigint, value binary"
    puts = spark.createDataFrame([("student", "s1", "cf", "name", 1, 1, bytearray(b"n")),
                                  ("student", "s2", "ext", "tag", 1, 2, bytearray(b"x"))], schema)
    got = {r.row_key: (r.name, r.age) for r in cells.profile_columns(puts).collect()}
    assert got == {"s1": ("n", None), "s2": (None, None)}
    line = cells.record_lines(cells.profile_columns(puts)).where(F.col("row_key") == "s1").first().line
    assert line == "Row key:s1 Name:n Age:null"


def test_range_and_substring_edges(spark):
    schema = "table_name string, row_key string, family string, qualifier string, ts bigint, put_seq bigint, value binary"
    keys = ["1001_5", "1001a_5", "10012_5", "21001_5", "AB_5"]
    puts = spark.createDataFrame([("t", k, "cf", "q", 1, i, bytearray(b"v")) for i, k in enumerate(keys)], schema)
    assert sorted(r.row_key for r in cells.key_range(puts, "1001_", "1001|").collect()) == ["1001_5", "1001a_5"]
    assert sorted(r.row_key for r in cells.key_substring(puts, "1001_").collect()) == ["1001_5", "21001_5"]
    assert [r.row_key for r in cells.key_substring(puts, "ab_").collect()] == ["AB_5"]


def test_row_gets_agree_with_plain_python(spark):
    """Random writes to few cells, so that versions, ties and missing rows occur."""
    import random
    rng = random.Random(4)
    puts = [(n, "student", rng.choice("abc"), rng.choice(["cf", "ext"]), rng.choice("xy"), rng.randrange(6), str(n)) for n in range(120)]
    frame = spark.createDataFrame(puts, "put_seq long, table_name string, row_key string, family string, qualifier string, ts long, value string")
    frame = frame.withColumn("value", F.col("value").cast("binary"))
    keys = spark.createDataFrame([("a",), ("b",), ("missing",), ("a",)], "row_key string")
    versions = {}
    for seq, _, row, family, qualifier, ts, value in puts:
        if row in "ab":
            versions.setdefault((row, family, qualifier), {})[ts] = value
    newest = {(row, q, str(v[max(v)])) for (row, family, q), v in versions.items() if family == "cf"}
    assert {(r.row_key, r.qualifier, r.value) for r in cells.row_get(frame, "student", keys, "cf").collect()} == newest
    kept = sorted((row, family, q, ts, v[ts]) for (row, family, q), v in versions.items() for ts in sorted(v)[-2:])
    assert sorted(tuple(r) for r in cells.row_get_versions(frame, "student", keys, 2).collect()) == kept
