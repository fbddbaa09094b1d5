import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from plover.llm import suffix_dedup
from plover.llm.suffix_dedup import LENGTH, drop_repeated_passages, multikey_order, repeated_passages_job, sliding_min


def brute_force(texts):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in bodies for i in range(len(b) - LENGTH + 1))
    for body in bodies:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - LENGTH + 1):
            if seen[body[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = bytes(b for b, g in zip(body, gone) if not g)
        yield len(body), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def made_up_texts():
    """Random words with shared passages of lengths around the limit, edits, copies and periodic runs."""
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choices("abcdé \n漢", k=n))

    shared = [prose(n) for n in (120, 180, 199, 200, 201, 230, 400, 900)]
    texts = [None, "", "short", "x" * 199, "x" * 200, "y" * 450, "ab" * 300]
    for _ in range(70):
        parts = [prose(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            if rng.random() < 0.4:
                cut = rng.randrange(len(part))
                part = part[:cut] + "Q" * rng.randrange(2) + part[cut + 1:]
            parts += [part, prose(rng.randrange(150))]
        texts.append("".join(parts))
    return texts + texts[20:24] + ["".join(shared) * 2]


@pytest.mark.parametrize("piece", [1 << 20, 300])
def test_agrees_with_counting_every_string(spark, tmp_path, monkeypatch, piece):
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)
    texts = made_up_texts()
    ids = [*range(len(texts) - 3), None, 5, 5]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter(tuple(r) for r in repeated_passages_job(spark, str(tmp_path)).collect())
    assert found == Counter((i, *row) for i, row in zip(ids, brute_force(texts)))


def test_text_column_keeps_whole_characters(spark):
    passage = "".join(random.Random(3).choices("éü漢字", k=300))
    rows = [(1, "é" + passage + "one", 7), (2, "ü" + passage + "two", 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "éone", 7), (2, "ütwo", 8), (3, "", 9)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_texts_under_one_id_keep_their_own_positions(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh", k=250))
    texts = [f"{i} " + "".join(rng.choices("abcdefgh", k=300)) + passage * (i % 2) for i in range(1500)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    kept = [r.text for r in drop_repeated_passages(docs).collect()]
    assert len(kept) == len(texts) and set(texts[::2]) <= set(kept)
    assert not any(passage[:LENGTH] in t for t in kept)


def test_sorting_and_minima_agree_with_plain_versions():
    rng = np.random.default_rng(1)
    tokens = [rng.integers(0, 9, 500) for _ in range(3)]
    order = multikey_order(tokens)
    assert [tuple(t[i] for t in tokens) for i in order] == sorted(zip(*tokens))
    values = rng.integers(0, 99, 60)
    for width in range(1, 40):
        assert sliding_min(values, width).tolist() == [values[i:i + width].min() for i in range(61 - width)]
