import random

import numpy as np
import xxhash

from plover.llm.simhash import (allocate, drop_near_duplicates, finer_masks, forest, links, near_duplicate_groups,
                                near_duplicates_job, signed, simhash)
from tests.test_components import union_find


def plain_simhash(text):
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 50):
        text = "\n ".join(rng.choices(["Ab", "c", "é", "x\x1cy"], k=n))
        assert simhash(text.encode()) == plain_simhash(text)


def clustered(seed, n):
    """Made-up fingerprints, many of them a few bit flips from another."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1, 1 << 63]
    while len(values) < n:
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randrange(5)):
            value ^= 1 << bit
        values.append(value)
    return sorted(set(values))


def test_links_connect_what_close_pairs_connect(spark):
    values = clustered(3, 600)
    close = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 3]
    prints = spark.createDataFrame([(signed(v),) for v in values], "fp long").checkpoint()
    for most in (1 << 15, 4):  # as usual, and with nearly every group divided by further bits
        found = [tuple(v % (1 << 64) for v in r) for r in links(prints, most=most).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in found)
        assert union_find(found) == union_find(close) and len(close) > 300


def test_links_grow_with_the_members_of_a_group():
    group = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 3000).astype(np.uint64))
    found = [(int(a), int(b)) for starts, ends in forest(group, 3) for a, b in zip(starts, ends)]
    assert len(found) == len(group) - 1 and len(set(union_find(found).values())) == 1


def test_divided_groups_keep_every_close_pair():
    rng = random.Random(5)
    mask = (1 << 31) - 1
    finer = finer_masks(mask, 3)
    assert all(f & mask == mask and 64 - f.bit_count() <= 15 for f in finer)
    for _ in range(500):
        differing = sum(1 << bit for bit in rng.sample(range(31, 64), 3))
        assert any(differing & f == 0 for f in finer)


def test_thresholds_take_the_cheapest_split():
    assert allocate([[0, 1, 5, 50, 99], [0, 9, 30, 60, 99]], 3) == (35, [1, 1])
    assert allocate([[0, 1, 2, 3, 4], [0, 9, 30, 60, 99]], 3) == (4, [3, -1])


def documents(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=300)) for _ in range(5)]
    rows = [(i, base[i % 5] + (" tail" if i % 3 else "")) for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n"), (None, base[0]), (7, base[2] + " tail")]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")


def test_groups_agree_with_brute_force(spark, tmp_path):
    rows, docs = documents(spark)
    prints = [plain_simhash(t or "") for _, t in rows]
    root = union_find([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])
    least = {r: min(i for (i, _), p in zip(rows, prints) if root[p] == r and i is not None) for r in set(root.values())}
    wanted = sorted((str(i), least[root[p]]) for (i, _), p in zip(rows, prints))
    found = near_duplicate_groups(docs).collect()
    assert sorted((str(r.id), r.component) for r in found) == wanted
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert near_duplicates_job(spark, str(tmp_path)).count() == 0


def test_columns_named_like_working_ones_stay(spark):
    docs = spark.createDataFrame([(2, "one two three four", 7, 8), (1, "one two three four", 5, 6)], "doc_id long, text string, place long, extra_row long")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "one two three four", 5, 6)]
