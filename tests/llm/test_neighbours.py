import math
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plover.llm.neighbours import best_candidates, nearest, nearest_vectors_job
from tests.oracle import rows_of


def test_recall_against_brute_force(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = pq.read_table(f"{base}/embeddings.parquet")
    ids, vectors = np.array(table["vec_id"]), np.array(table["embedding"].to_pylist(), float)
    found = {}
    for r in nearest_vectors_job(spark, base).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    place, shares = dict(zip(ids.tolist(), range(len(ids)))), []
    for query, rows in found.items():
        scores = vectors @ vectors[place[query]]
        best = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:20]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21))
        assert np.allclose([s for _, _, s in rows], [scores[place[i]] for _, i, _ in rows], atol=1e-12)
        shares.append(len(set(best) & {i for _, i, _ in rows}) / 20)
    assert np.mean(shares) >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, -1.0]), (3, [9.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (None, [1.0, 1.0]), (9, [1.0]), (10, []), (3, [9.0, 0.0]), (20, [0.0, 2.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = [tuple(r) for r in nearest(vectors, F.col("id") == 0, k=4).orderBy("rank").collect()]
    assert found == [(0, 1, 3, 9.0), (0, 2, 3, 9.0), (0, 3, 1, 0.5), (0, 4, 2, 0.5)]
    assert nearest(vectors, F.col("id") == 4).count() == 0
    assert nearest(vectors.limit(0), F.col("id") == 0).count() == 0


def test_rows_with_the_query_id_are_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (0, [2.0, 0.0]), (0, [2.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in nearest(vectors, F.col("id") == 0).collect())
    first, other = [(0, 1, 0, 2.0), (0, 2, 0, 2.0), (0, 3, 1, 1.0)], [(0, 1, 0, 4.0), (0, 2, 0, 2.0), (0, 3, 1, 2.0)]
    assert found == sorted(first + 2 * other)


def test_the_result_does_not_depend_on_partitions(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    once, often = (rows_of(nearest(vectors.repartition(n), F.col("id") % 20 == 0)) for n in (1, 40))
    assert once == often and len(once) == 500


def test_equal_vectors_score_alike_wherever_they_stand():
    vectors = np.random.default_rng(5).normal(size=(501, 64))
    ids, both = np.arange(1002), np.vstack([vectors, vectors])
    queries = (ids[:100] + 10_000, ids[:100], vectors[:100])
    for query, _, found, scores in best_candidates(queries, (ids, ids, both), 1000):
        pairs = found.reshape(-1, 2)
        assert len(query) == 100_000 and (pairs[:, 1] - pairs[:, 0] == 501).all()
        assert (scores[::2] == scores[1::2]).all()
