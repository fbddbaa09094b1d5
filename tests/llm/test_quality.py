import os
import random

import numpy as np

from plover.llm.quality import FILTERS, PERIODS, STRIDE, WIDTH, Network, chunk_rows, document_quality_job, keep_good, learn, with_score
from plover.sources.tables import read_table


def plain_score(network, text):
    """The network one chunk at a time."""
    parts = network.parts
    pooled = np.zeros(FILTERS)
    for start in range(0, len(text), STRIDE):
        chunk = text[start:start + WIDTH].ljust(WIDTH, b"\0")
        found = sum(parts["filters"][place][byte] for place, byte in enumerate(chunk)) + parts["bias"]
        there = text[start:start + 16]
        if len(there) == 16 and any(start >= p and text[start - p:start - p + 16] == there for p in PERIODS):
            found = found + parts["echo"]
        pooled = np.maximum(pooled, found)
    return 1 / (1 + np.exp(-(pooled @ parts["weights"] + parts["offset"][0])))


def test_score_agrees_with_plain_version_on_whole_texts():
    network = Network()
    texts = [random.Random(i).randbytes(n) for i, n in enumerate([0, 1, 3, 4, 5, 8, 9, 1000, 0])] + [b"the same " * 20, b"x" * 90]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    scores = network.score(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert np.allclose(scores, [plain_score(network, t) for t in texts], atol=1e-5)
    long = np.frombuffer(random.Random(1).randbytes((1 << 20) * 2 + 77), np.uint8)
    whole = network.combine(network.pool(*chunk_rows(long, np.array([0, len(long)]))))
    assert np.allclose(network.score(long, np.array([0, len(long)])), whole)


def test_a_cut_in_a_long_text_is_not_its_end():
    """Filters made up to respond most where a text ends after an a, and a text that ends otherwise."""
    network = Network()
    network.parts["filters"][:] = 0
    network.parts["filters"][0, ord("a")] = 3
    network.parts["filters"][STRIDE:, 0] = 1
    network.parts["weights"][:] = 1 / 32
    for size in ((1 << 20) + 3, 3 << 20):
        text = np.frombuffer(b"a" * size + b"b" * 100, np.uint8)
        borders = np.array([0, len(text)])
        assert np.allclose(network.score(text, borders), network.combine(network.pool(*chunk_rows(text, borders))))


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality_job(spark, base).where("held_out")
    rows = scored.join(read_table(spark, base, "labels"), "doc_id").select("quality", "predicted").collect()
    for label in (0, 1):
        hits = [r.predicted == label for r in rows if r.quality == label]
        assert len(hits) > 50 and np.mean(hits) > 0.9


def test_nulls_empty_tables_and_one_class(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "text", "c")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        kept = keep_good(docs, known)
        assert kept.schema == docs.schema and kept.count() == 3
    assert with_score(docs.limit(0), learn(docs, labels)).count() == 0


def test_long_documents_are_learned_from(spark):
    """Made-up texts, all long; one class alone says nothing about any document."""
    rows = [(i, ("good words here " if i % 2 else "#!%& 0 1 2 ;; ") * 2000 + str(i)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    scores = {r.doc_id: r.score_ for r in with_score(docs, learn(docs, labels)).collect()}
    assert min(scores[i] for i in range(1, 120, 2)) > 0.5 > max(scores[i] for i in range(0, 120, 2))
    assert keep_good(docs, labels.where("quality = 0")).count() == 120
