import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm.negatives import hard_negatives, packed_scores


@pytest.mark.parametrize("size", [1, 100, 40_000, 3_000_000, 1_000_000_000])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, candidates = rng.integers(-size, size + 1, (3, 6)), rng.integers(-size, size + 1, (11, 6))
    assert (packed_scores(anchors, candidates) == anchors @ candidates.T).all()


def plain(rows, is_anchor):
    """By comparing each anchor with every row."""
    rows = [(n, i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), l) for n, (i, v, l) in enumerate(rows)
            if i is not None and l is not None and v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for n, i, v, l in rows:
        if not is_anchor(i):
            continue
        scored = [(-int(v @ w), j, m) for k, j, w, m in rows if k != n]
        for score, positive, _ in sorted(s for s in scored if s[2] == l)[:5]:
            near = sorted(s for s in scored if s[2] != l and 30 * -score <= 100 * -s[0] <= 90 * -score)[:10]
            found += [(i, positive, rank, other, -score, -s) for rank, (s, other, _) in enumerate(near, 1)]
    return sorted(found)


def made_rows():
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=4).round(1).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(60)]  # a large group of equal vectors
    return rows + [(10, rows[10][1], rows[10][2]), (10, [1.0, 1.0, 0.0, 0.0], 1), (20, None, 1), (30, [1.0] * 4, None), (None, [1.0] * 4, 1),
                   (40, [1.0, None, 1.0, 1.0], 1), (50, [float("nan")] * 4, 1), (60, [float("inf")] * 4, 1), (70, [1.0], 1), (80, [0.0] * 4, 9)]


def test_agrees_with_comparing_all(spark):
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for parts in (1, 9):
        found = hard_negatives(table.repartition(parts), F.col("id") % 10 == 0).collect()
        assert sorted(tuple(r) for r in found) == plain(rows, lambda i: i % 10 == 0)
    assert hard_negatives(table.where("vec_id < 0"), F.col("id") % 10 == 0).count() == 0
