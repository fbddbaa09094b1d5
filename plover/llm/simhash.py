"""Near-duplicate documents: SimHash fingerprints linked by a generalised pigeonhole search.

The 64 fingerprint bits are split into groups, correlated bits together. Two fingerprints that
differ in at most ``distance`` bits must, for any thresholds whose sum of (threshold + 1) is
``distance + 1``, agree up to the threshold in one group at least. Dynamic programming picks the
thresholds that cost least by the estimated numbers of probes and candidates; a group may get
none. Each fingerprint is probed under its group's bits with every choice of ``threshold`` bits
blanked, and fingerprints that meet under a probe are compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import text_blocks, whole_groups
from plover.llm.columns import unused
from plover.operators.components import connected_components
from plover.operators.skew import salted_join
from plover.session import checkpoint_dir, save
from plover.sources.tables import read_table

SHINGLE = 3
SEED = 42
DISTANCE = 3
GROUPINGS = (2, 3)
#: So many bits may differ within a part of a large group, which therefore holds 32,768 fingerprints at most.
OPEN_BITS = 15


def signed(bits: int) -> int:
    """The signed 64-bit number with the same bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def simhash(text: bytes, size: int = SHINGLE) -> int:
    """Majority of the bits of all word shingles' hashes, as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    total, votes = 0, np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)]
        votes += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes())


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = SHINGLE) -> DataFrame:
    """``(id, fp)`` per row; ``fp`` holds the unsigned fingerprint's bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(data[a:b].tobytes(), size) for _, _, data, offsets in text_blocks(batch.column(1))
                      for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, T.StructType([T.StructField("id", source.schema[0].dataType), T.StructField("fp", T.LongType())]))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bit i and bit j, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64), np.int64)
        rows = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            bits = ((values[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            rows += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097)), pa.array(np.append(total.ravel(), rows))], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(4097, np.int64)
    for row in cells:
        counts[row.cell] = row.n
    return int(counts[-1]), counts[:-1].reshape(64, 64)


def correlated_groups(rows: int, joint: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in groups of nearly equal size, each grown by the bit most correlated with it."""
    share = np.diag(joint) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(joint / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, result = list(range(64)), []
    for k in range(groups):
        size = (64 - sum(map(len, result))) // (groups - k)
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: related[b, group].sum())
            group.append(best)
            left.remove(best)
        result.append(sorted(group))
    return result


def group_cost(rows: int, share: np.ndarray, group: list[int], threshold: int) -> float:
    """Estimated probes and candidates when a group's bits may differ in up to ``threshold`` places."""
    if threshold < 0:
        return 0.0
    chance = np.zeros(threshold + 1)
    chance[0] = 1.0
    for bit in group:
        same = share[bit] ** 2 + (1 - share[bit]) ** 2
        chance[1:] = chance[1:] * same + chance[:-1] * (1 - same)
        chance[0] *= same
    repeats = [comb(len(group) - d, threshold - d) for d in range(threshold + 1)]
    return rows * comb(len(group), threshold) + rows * rows / 2 * float(chance @ repeats)


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: group unused) with the least total cost; ``costs[g][t + 1]`` is group g's at t."""
    best = {0: (0.0, [])}
    for options in costs:
        step = {}
        for used, (cost, chosen) in best.items():
            for extra in range(distance + 2 - used):
                total = cost + options[extra]
                if used + extra not in step or total < step[used + extra][0]:
                    step[used + extra] = (total, [*chosen, extra - 1])
        best = step
    return best[distance + 1]


def probe_masks(rows: int, joint: np.ndarray, distance: int) -> list[int]:
    """The bits that each probe compares, for the cheapest grouping and thresholds."""
    share = np.diag(joint) / max(rows, 1)
    plans = []
    for count in GROUPINGS:
        groups = correlated_groups(rows, joint, count)
        costs = [[group_cost(rows, share, g, t) for t in range(-1, distance + 1)] for g in groups]
        cost, thresholds = allocate(costs, distance)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda plan: plan[0])
    return [sum(1 << bit for bit in group if bit not in blank)
            for group, threshold in zip(groups, thresholds) if threshold >= 0
            for blank in combinations(group, threshold)]


def finer_masks(mask: int, distance: int) -> list[int]:
    """Masks that leave at most ``OPEN_BITS`` bits open, one of which any close pair that agrees on ``mask`` agrees on.

    The open bits are cut into small parts. A pair differs in ``distance`` of them at most, whichever these are.
    """
    open_bits = [bit for bit in range(64) if not mask >> bit & 1]
    size = max(OPEN_BITS // max(distance, 1), 1)
    parts = [sum(1 << bit for bit in open_bits[i:i + size]) for i in range(0, len(open_bits), size)]
    return [mask | sum(parts) - sum(left) for left in combinations(parts, min(distance, len(parts)))]


def forest(group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a group's fingerprints just as all its close pairs would, one per member at most."""
    rest = group
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            start = reached.pop()
            near = np.bitwise_count(rest ^ start) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), start), found
                reached.extend(found)


def group_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """The links of every group of rows ``(probe, mask, key, fp)`` that are equal in all but ``fp``."""
    for batch in whole_groups(batches, 3):
        probe, mask, key, fp = (c.to_numpy() for c in batch.columns)
        fp = fp.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (probe[1:] != probe[:-1]) | (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        sizes = np.diff(np.r_[starts, len(fp)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= distance]
        found = [(fp[pairs], fp[pairs + 1])]
        for first, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.extend(forest(fp[first:first + size], distance))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])


def links(distinct: DataFrame, distance: int = DISTANCE, most: int = 1 << OPEN_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that differ in at most ``distance`` bits and connect all that such pairs connect.

    Each probe's groups are compared inside one task and return at most one link per member, so the
    links grow with the rows and not with the square of a group of near copies. A group of over
    ``most`` members is divided by further bits first: a part can't hold more fingerprints than its
    open bits allow.
    """
    rows, joint = bit_statistics(distinct)
    masks = probe_masks(rows, joint, distance)
    probes = distinct.select("fp", F.posexplode(F.array(*[F.lit(signed(m)) for m in masks]).cast("array<long>")).alias("probe", "mask"))
    probes = probes.select("fp", "probe", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
    shared = probes.groupBy("probe", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finer = distinct.sparkSession.createDataFrame(
        [(i, signed(f)) for i, m in enumerate(masks) for f in finer_masks(m, distance)], "large int, mask long")
    members = probes.join(shared, ["probe", "key"]).join(
        F.broadcast(finer), (F.col("probe") == F.col("large")) & (F.col("n") > most), "left")
    dealt = members.select("probe", F.coalesce("mask", F.lit(0)).alias("mask"),
                           F.coalesce(F.col("fp").bitwiseAND(F.col("mask")), "key").alias("key"), "fp")
    return (dealt.repartition("probe", "mask", "key").sortWithinPartitions("probe", "mask", "key", "fp")
            .mapInArrow(lambda batches: group_links(batches, distance), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``(id, fp, component)`` per row; the component is the smallest id reachable over links.

    Equal fingerprints are one node of the link graph, so copies are never paired. A null text
    has no words and fingerprint 0, which links like any other. Rows with a null id take part
    and get their component; an id that occurs twice is listed twice.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_column, text, size).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(links(nodes, distance)).checkpoint()
    linked = nodes.join(roots, nodes["fp"] == roots["node"]).select("fp", "least", F.col("component").alias("root"))
    named = linked.groupBy("root").agg(F.min("least").alias("component"))
    linked = linked.join(named, "root").select("fp", "component")
    names = (nodes.join(linked, "fp", "left")
             .select(F.col("fp").alias("node"), F.coalesce("component", "least").alias("component")))
    return salted_join(prints, names, "fp", "node", spread_by=["id"]).select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row per near-duplicate group, the one with the smallest id.

    Repeated rows are copies like any other. A row without an id is kept only if its whole group
    has none. Rows are numbered and saved first, so that each can be told from its copies.
    """
    place, extra_row = unused(docs, "place"), unused(docs, "extra_row")
    rows = save(docs.withColumn(place, F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                                                F.monotonically_increasing_id().alias("row"))))
    groups = near_duplicate_groups(rows, place, text)
    extra = groups.where("id.row <> component.row").select(F.col("id.row").alias(extra_row))
    return rows.join(extra, F.col(f"{place}.row") == F.col(extra_row), "left_anti").drop(place)


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
