import numpy as np
import pytest
import xxhash

from plover.llm.sharding import SLOTS, claim_slots, with_shard

NAMES = [f"s{i}" for i in range(40)]


def test_slots_are_shared_evenly_and_few_move():
    owner = claim_slots(NAMES)
    counts = np.bincount(owner, minlength=40)
    assert len(owner) == SLOTS and counts.max() - counts.min() <= 1
    fewer = claim_slots(NAMES[:-1])
    stayed = owner < 39
    assert np.mean(owner[stayed] == fewer[stayed]) > 0.95
    with pytest.raises(ValueError):
        claim_slots([])


def test_each_row_gets_one_shard(spark):
    rows = spark.createDataFrame([(i % 500, "x") for i in range(1000)] + [(None, None)] * 2, "doc_id long, shard string")
    placed = with_shard(rows, "doc_id", NAMES)
    found = placed.collect()
    assert len(found) == 1002 and placed.columns == ["doc_id", "shard", "slot_", "shard_"]
    assert len({(r.doc_id, r.shard_) for r in found}) == 501
    assert all(r.shard_ == NAMES[claim_slots(NAMES)[r.slot_]] for r in found[:3])
    assert with_shard(rows.limit(0), "doc_id", NAMES).count() == 0


def plain_table(shards, slots):
    """Each shard's whole order of preference is written out; in turn, each takes its first free slot."""
    orders = []
    for name in shards:
        start, step = xxhash.xxh64_intdigest(name, 1) % slots, xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1
        orders.append([(start + i * step) % slots for i in range(slots)])
    owner = {}
    while len(owner) < slots:
        for shard, order in enumerate(orders):
            if len(owner) < slots:
                owner[next(slot for slot in order if slot not in owner)] = shard
    return [owner[slot] for slot in range(slots)]


@pytest.mark.parametrize("count, slots", [(1, 7), (3, 7), (7, 7), (10, 101), (40, 211)])
def test_table_agrees_with_written_out_preferences(count, slots):
    assert claim_slots(NAMES[:count], slots).tolist() == plain_table(NAMES[:count], slots)
