import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plover.llm.line_dedup import kept_lines_job, later_occurrences, with_kept_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, shortest=20, documents=3):
    """``(lines, dropped, kept)`` per document, by looking every key up in a dictionary."""
    holders = defaultdict(set)
    lines = {doc: (text or "").split("\n") for doc, text in docs.items()}
    key = lambda line: line.strip(WHITE).translate(LOWER)
    for doc, rows in lines.items():
        for line in rows:
            holders[key(line)].add(doc)
    result = {}
    for doc, rows in lines.items():
        kept = [r for r in rows if len(key(r)) < shortest or len(holders[key(r)]) < documents or max(holders[key(r)]) == doc]
        result[doc] = len(rows), len(rows) - len(kept), "\n".join(kept)
    return result


def documents():
    rng = random.Random(3)
    pool = [f"  Shared line number {i} of the site\t" for i in range(12)] + ["Ä" * 19, "ä" * 20, "Ä" * 20, "short", "", " \r", "x" * 5000]
    docs = {i: "\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for i in range(60)}
    docs |= {i: "THE very common notice of all pages\nown text" for i in range(60, 300)}
    return docs | {300: None, 301: "", 302: "\n\n", 303: "the very common notice of all pages\n" * 500}


@pytest.mark.parametrize("partitions", [1, 40])
def test_agrees_with_a_dictionary(spark, partitions):
    docs = documents()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = spark.createDataFrame([(i, t, i) for i, t in docs.items()], "doc_id long, text string, keep long")
        found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in with_kept_lines(rows.repartition(7)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert found == plain(docs)


def test_any_cut_of_the_sorted_rows_gives_the_same_answer():
    rng = random.Random(1)
    names = ["high", "low", "id", "print", "line"]
    for _ in range(300):
        rows = sorted({(rng.randrange(4), 0, -rng.randrange(6), 0, rng.randrange(3)) for _ in range(rng.randrange(1, 30))})
        rows = [(h, l, -d, p, n) for h, l, d, p, n in rows]
        cuts = sorted(rng.sample(range(len(rows) + 1), min(3, len(rows)))) + [len(rows)]
        table = pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.int32() if n == "line" else pa.int64()) for n in names]))
        batches = [table.slice(a, b - a) for a, b in zip([0, *cuts], cuts)]
        found = [tuple(r.values()) for b in later_occurrences(iter(batches), 3) for r in b.to_pylist()]
        gone = {r[:5] for r in found if r[5] is None}
        for high in {r[0] for r in found if r[5] is not None}:
            mine = [r for r in found if r[0] == high and r[5] is not None]
            if sum(r[5] for r in mine) >= 3:
                gone |= {r[:5] for r in mine if r[4] is not None and r[2] != max(m[2] for m in mine)}
        holders = {r[0]: {s[2] for s in rows if s[0] == r[0]} for r in rows}
        assert gone == {r for r in rows if len(holders[r[0]]) >= 3 and r[2] != max(holders[r[0]])}


def test_repeated_and_null_ids(spark):
    shared = "a line that is shared by all of them"
    rows = [(None, shared), (None, shared + "\nx"), (5, shared), (5, shared), (5, shared + "\ny")]
    found = with_kept_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5
    kept = {(r.doc_id, r.text) for r in found if not r.n_dropped}
    assert len(kept) == 1 and next(iter(kept))[0] == 5


def test_job_on_given_and_empty_tables(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    wanted = plain({r.doc_id: r.text for r in docs.collect()})
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in kept_lines_job(spark, sf0001).collect()}
    assert found == {i: (n, d, sha256(k.encode()).hexdigest()) for i, (n, d, k) in wanted.items()}
    docs.where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    assert kept_lines_job(spark, str(tmp_path)).count() == 0
