from pyspark.sql import functions as F

from plover.functions.scalars import split_tokens
from plover.plans import graph, text
from tests.oracle import assert_matches, duck


def test_java_split_cases(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), (" a",), ("x\ty\r",)], "value string")
    got = [r.t for r in df.select(split_tokens(F.col("value")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x\ty\r"]]


def test_word_count_matches_sql(spark, sf001):
    counts = text.word_count(spark.read.parquet(f"{sf001}/text_lines.parquet").select("value"))
    assert_matches(counts, sf001, text.WORD_COUNT_SQL)


def test_top_words_matches_sql(spark, sf001):
    assert_matches(text.top_words_job(spark, sf001), sf001, text.TOP_WORDS_SQL)


def test_text_files_keep_carriage_returns(spark, tmp_path):
    from plover.sources.text import write_corpus
    lines = spark.createDataFrame([("a b\r",), ("",), ("a",)], "value string")
    path = str(tmp_path / "corpus")
    write_corpus(lines, path)
    got = {r.word: r["count"] for r in text.word_count_files(spark, path).collect()}
    assert got == {"a": 2, "b\r": 1, "": 1}


def test_heavy_hitters_rules(spark, sf001):
    _, exact = duck(sf001, text.WORD_COUNT_SQL)
    total = sum(c for _, c in exact)
    got = {r.word: r.count_est for r in text.top_words_approx_job(spark, sf001).collect()}
    assert got
    for word, c in exact:
        if c >= 0.01 * total:
            assert word in got
        if c < 0.005 * total:
            assert word not in got
        if word in got:
            assert abs(got[word] - c) <= 0.001 * total


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, sf001):
    edges = graph._edges(spark, sf001)
    pairs = [(r.follower, r.followee) for r in edges.collect()]
    nodes = {x for p in pairs for x in p}
    got = {r.uid: r.component for r in graph.follow_components(edges).collect()}
    assert got == _brute_components(pairs, nodes)


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges = graph._edges(spark, sf0001)
    pairs = [(r.follower, r.followee) for r in edges.collect()]
    nodes = sorted({x for p in pairs for x in p})
    links = [(a, b) for a, b in pairs if a != b]
    out = {n: 0 for n in nodes}
    for a, _ in links:
        out[a] += 1
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b in links:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    got = {r.uid: r.rank for r in graph.pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-3 * rank[v]


def test_pagerank_broadcasts_no_ranks(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("d", "d", 1)],
                                  "follower string, followee string, since_ms bigint")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = {r.uid: r.rank for r in graph.pagerank(edges).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert set(got) == {"a", "b", "c", "d"}
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_self_follow_only_user_is_own_component(spark):
    edges = spark.createDataFrame([("a", "a", 1), ("b", "c", 2)], "follower string, followee string, since_ms bigint")
    got = {r.uid: r.component for r in graph.follow_components(edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b"}
