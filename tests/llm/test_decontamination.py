import hashlib
import random

import pytest

from plover.llm import decontamination
from plover.llm.decontamination import WORD, benchmark_contamination_job, benchmark_hits, drop_contaminated, windows


def brute_force(texts, items):
    """Word by word comparison of every window with every document."""
    out = []
    for text in texts:
        words = WORD.findall((text or "").encode().lower())
        hit, found = set(), set()
        for name, content in items:
            for window in windows(content):
                size = window.count(b" ")
                for i in range(len(words) - size + 1):
                    if b" ".join(words[i:i + size]) + b" " == window:
                        hit |= set(range(i, i + size))
                        found.add(str(name))
        out.append((len(words), len(hit), sorted(found)))
    return out


def made_up_rows():
    """Invented texts: few distinct words, so windows overlap, repeat and break off."""
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "gämma", "a", "b2", "delta", "日本"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 5, 13, 14, 30])))) for i in range(12)]
    items += [(3, items[3][1]), (99, None), (100, ""), (101, "...")]
    texts = [None, "", "?!", "a" * 5000]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25)))]
        parts += [rng.choice(items)[1] or "" for _ in range(rng.randrange(3))]
        texts.append(rng.choice([" ", "\n-- ", "."]).join(parts).replace(" ", rng.choice([" ", ", "])))
    return texts, items


@pytest.mark.parametrize("pattern_bytes", [1 << 20, 50])
def test_every_window_is_found_whatever_the_block_size(spark, tmp_path, monkeypatch, pattern_bytes):
    monkeypatch.setattr(decontamination, "PATTERN_BLOCK_BYTES", pattern_bytes)
    texts, items = made_up_rows()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in benchmark_contamination_job(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, (n_words, n_hit, found) in enumerate(brute_force(texts, items)):
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items) == (n_words, n_hit, len(found))
        assert rows[i].items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert rows[i].contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_filter_keeps_clean_rows_and_all_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, f"Here: {passage.upper()}!", 7, None), (2, "one two three", 8, "x"), (3, None, 9, "y")],
                                 "doc_id long, text string, item_id int, `n words` string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema
    assert {tuple(r) for r in kept.collect()} == {(2, "one two three", 8, "x"), (3, None, 9, "y")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert benchmark_hits(docs, benchmark.limit(0)).first().hits_ == []
