import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm.whitening import squared_lengths, whitened, whitened_vectors_job


def grid(values):
    return np.floor(1024 * np.asarray(values, float)).astype(np.int64) + 100_000


def test_agrees_with_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 40, axis=0)])  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0]), (503, [float("nan")] * 5), (504, [float("inf")] * 5), (505, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.id: r for r in whitened(table.repartition(5), components=3).collect()}
    assert sorted(found) == list(range(100))
    x = grid(vectors)
    strengths, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for i, r in found.items():
        assert r.n == 100 and int(r.deviation) == int(((100 * x[i] - x.sum(axis=0)) ** 2).sum())
        assert np.allclose(r.explained, strengths[::-1][:3] / strengths.sum(), rtol=1e-9) and r.identity_error < 1e-9
    got = np.array([found[i].whitened for i in range(100)])
    wanted = ((x - x.mean(axis=0)) @ axes / np.sqrt(strengths))[:, ::-1][:, :3]
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-8)
    assert np.allclose(got.T @ got / 100, np.eye(3), atol=1e-9)


def test_copies_can_count_once(spark):
    rows = [(i, [float(i % 3), float(i % 3 == 1)]) for i in range(9)] + [(None, [0.0, 0.0])]
    found = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), count_copies=False).collect()
    assert len(found) == 10 and {r.n for r in found} == {3}


def test_no_variance_and_no_rows(spark, tmp_path):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.id, r.n, r.deviation, r.whitened) for r in whitened(same).collect()] == [(1, 2, 0, [])] * 2
    same.where(F.lit(False)).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_vectors_job(spark, str(tmp_path)).count() == 0


def test_long_sums_of_squares_are_exact():
    steps = np.array([[2 ** 40 + 1, 3], [5, -7]])
    assert [int(v) for v in squared_lengths(steps).to_pylist()] == [(2 ** 40 + 1) ** 2 + 9, 74]


@pytest.mark.parametrize("size", [8])
def test_job_lists_every_vector_and_axis(spark, sf0001, size):
    found = whitened_vectors_job(spark, sf0001).collect()
    ids = [r.vec_id for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in ids for c in range(1, size + 1))
    assert max(r.identity_error for r in found) < 1e-8
