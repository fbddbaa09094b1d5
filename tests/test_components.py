import random

import pytest

from plover.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


CHAIN = [(i, i + 1) for i in range(700)]
STAR = [(5, i) for i in range(6, 300)]


@pytest.mark.parametrize("edges", [
    random.Random(1).sample(CHAIN, len(CHAIN)), STAR + [(4, 299), (1000, 1000)],
    [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(230)]])
def test_components_agree_with_union_find(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == union_find(edges)
    assert len(found) == len(union_find(edges))


def test_text_nodes_nulls_and_no_edges(spark):
    edges = spark.createDataFrame([("b", "a"), ("b", None), (None, None), ("b", "c")], "a string, b string")
    assert {tuple(r) for r in connected_components(edges).collect()} == {("a", "a"), ("b", "a"), ("c", "a")}
    assert connected_components(edges.limit(0)).count() == 0
