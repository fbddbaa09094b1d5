"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters read overlapping chunks of ``WIDTH`` bytes that together cover the whole
document; beside its bytes, a chunk shows whether the text there repeats itself. Each filter keeps its strongest response anywhere in the text, and a logistic unit
combines these into the probability that the document is good. Scoring runs where the documents
are; only the small network travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import text_blocks
from plover.llm.columns import unused
from plover.session import save
from plover.sources.tables import read_table

WIDTH, STRIDE, FILTERS = 8, 4, 16
#: A text repeats itself where 16 bytes equal those that start this many bytes before.
PERIODS = range(2, 33)
#: Longer texts are read in pieces of this many bytes, each with so many more of the text around it.
PIECE, AROUND = 1 << 20, 64
#: Learning reads at most this many labelled rows, and no more once they have this many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 4000, 1 << 26
EPOCHS, BATCH, RATE = 6, 50, 0.02
ACCEPTED = 0.3


def chunk_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as rows of ``STRIDE`` bytes, zero-filled; a chunk is a row and the next one.

    Also returns each text's first row and its number of chunks (0 for an empty text).
    """
    size = np.diff(offsets)
    chunks = -(-size // STRIDE)
    first = np.concatenate([[0], np.cumsum(chunks + 1)])
    rows = np.zeros(max(int(first[-1]), PERIODS.stop) * STRIDE, np.uint8)
    shift = np.repeat(first[:-1] * STRIDE - offsets[:-1], size)
    rows[np.arange(len(data)) + shift] = data
    return rows.reshape(-1, STRIDE), first[:-1], chunks


def repeating(rows: np.ndarray) -> np.ndarray:
    """For each row, whether the 16 bytes from its start on also stand a few bytes before."""
    found = np.zeros(len(rows), bool)
    flat, same = rows.reshape(-1), np.zeros(rows.size, bool)
    for period in PERIODS:
        same[:period] = False
        np.equal(flat[period:], flat[:-period], out=same[period:])
        whole = same.view(np.uint32) == 0x01010101
        whole = whole[:-1] & whole[1:]
        found[:-3] |= whole[:-2] & whole[2:]
    return found


def views(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``chunk_rows`` of texts, and which rows repeat; a single long text comes piece by piece.

    Every chunk of a long text is in one piece only, and is seen with the text before and behind it.
    """
    if len(offsets) > 2 or len(data) <= PIECE:
        rows, first, chunks = chunk_rows(data, offsets)
        yield rows, first, chunks, repeating(rows)
        return
    for at in range(0, len(data), PIECE):
        ahead = min(at, AROUND)
        part = data[at - ahead:at + PIECE + AROUND]
        rows, first, chunks = chunk_rows(part, np.array([0, len(part)]))
        skipped = ahead // STRIDE
        chunks = np.minimum(chunks - skipped, PIECE // STRIDE)
        own = slice(skipped, skipped + int(chunks[0]) + 1)
        yield rows[own], first, chunks, repeating(rows)[own]


def responses(filters: np.ndarray, echo: np.ndarray, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Each filter's response to each chunk: a learned number per byte and place, and one for repetition."""
    ahead, behind = filters[0][rows[:, 0]], filters[STRIDE][rows[:, 0]]
    for place in range(1, STRIDE):
        ahead += filters[place][rows[:, place]]
        behind += filters[STRIDE + place][rows[:, place]]
    ahead[:-1] += behind[1:]
    ahead[repeats] += echo
    return ahead


class Network:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.parts = {"filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      "echo": np.full(FILTERS, 0.1, np.float32), "bias": np.full(FILTERS, 0.1, np.float32),
                      "weights": rng.normal(0, 0.3, FILTERS).astype(np.float32), "offset": np.zeros(1, np.float32)}

    def pool(self, rows, first, chunks, repeats=None) -> np.ndarray:
        """Strongest response of each filter in each text, 0 at least."""
        pooled = np.zeros((len(first), FILTERS), np.float32)
        held = np.flatnonzero(chunks)
        if len(held):
            found = responses(self.parts["filters"], self.parts["echo"], rows, repeating(rows) if repeats is None else repeats)
            found[(first + chunks)] = -np.inf
            pooled[held] = np.maximum.reduceat(found, first[held], axis=0) + self.parts["bias"]
        return np.maximum(pooled, 0)

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        total = pooled.astype(np.float64) @ self.parts["weights"] + self.parts["offset"]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of the texts; a long text is pooled piece by piece."""
        return self.combine(np.maximum.reduce([self.pool(*view) for view in views(data, offsets)]))

    def peaks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each filter's strongest response in each text, the bytes of its chunk, and whether they repeat."""
        best = None
        for rows, first, chunks, repeats in views(data, offsets):
            found = responses(self.parts["filters"], self.parts["echo"], rows, repeats)
            at = np.array([a + found[a:a + n].argmax(axis=0) if n else np.full(FILTERS, a) for a, n in zip(first, chunks)])
            here = (np.where(chunks[:, None] > 0, found[at, np.arange(FILTERS)], -np.inf),
                    np.concatenate([rows[at], rows[np.minimum(at + 1, len(rows) - 1)]], axis=2), repeats[at])
            if best:
                more = here[0] > best[0]
                here = tuple(np.where(more[..., None] if x.ndim == 3 else more, x, y) for x, y in zip(here, best))
            best = here
        return best

    def gradients(self, texts: list[bytes], wanted: np.ndarray, times: np.ndarray) -> dict[str, np.ndarray]:
        """Only the chunk with a filter's strongest response passes a gradient to the filter; ``times`` weighs the texts."""
        found = [self.peaks(data, offsets) for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_binary()), PIECE)]
        strongest, chunk, repeats = map(np.concatenate, zip(*found))
        pooled = strongest + self.parts["bias"]
        active = pooled > 0
        pooled = np.where(active, pooled, 0)
        error = (self.combine(pooled) - wanted) * times / times.sum()
        back = np.where(active, error[:, None] * self.parts["weights"], 0)
        change = np.zeros_like(self.parts["filters"])
        lanes = np.broadcast_to(np.arange(FILTERS), back.shape)
        for place in range(WIDTH):
            np.add.at(change[place], (chunk[..., place], lanes), back)
        return {"filters": change, "echo": (back * repeats).sum(axis=0), "bias": back.sum(axis=0), "weights": pooled.T @ error, "offset": error.sum(keepdims=True)}

    def fit(self, texts: list[bytes], wanted: np.ndarray, epochs: int = EPOCHS) -> Network:
        """Adam over small batches, both classes weighing the same. Without both, every text scores 0.5."""
        rng = np.random.default_rng(3)
        state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        classes = [np.flatnonzero(wanted == c) for c in (0, 1)]
        if not all(map(len, classes)):
            self.parts["weights"][:] = 0
            return self
        for step in range(1, 1 + epochs * max(1, len(texts) // BATCH)):
            chosen, times = np.unique(np.concatenate([rng.choice(c, BATCH // 2) for c in classes]), return_counts=True)
            for name, slope in self.gradients([texts[i] for i in chosen], wanted[chosen], times).items():
                mean, square = state[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                self.parts[name] -= (RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def held_out(id_column: str):
    """Column: the fifth of the ids whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """Fit the network to a bounded sample of labelled rows outside the held-out fifth.

    The sample is the ``SAMPLE_ROWS`` labelled ids that come first by hash, so it is the same in
    every run. Each class is read in that order, whatever the texts' lengths, until it has half of
    ``SAMPLE_BYTES``. Null labels and texts are skipped. With one class or none nothing can be
    told apart: every document scores 0.5, which is accepted.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(id_column))
              .select(F.col(id_column).alias("id_"), F.col(label).cast("int").alias("label_"))
              .orderBy(F.xxhash64("id_"), "label_").limit(SAMPLE_ROWS))
    found = save(docs.select(F.col(id_column).alias("id_"), F.col(text).cast("binary").alias("text_")).where("text_ is not null")
                 .join(F.broadcast(chosen), "id_").withColumn("row_", F.monotonically_increasing_id()))
    sizes = (found.select("row_", "label_", F.octet_length("text_").alias("size"))
             .orderBy(F.xxhash64("id_"), F.xxhash64("text_"), "label_").limit(SAMPLE_ROWS).collect())
    read, sample = {}, []
    for row in sizes:
        if read.get(row.label_, 0) < SAMPLE_BYTES // 2:
            read[row.label_] = read.get(row.label_, 0) + row.size
            sample.append((row.row_,))
    rows = found.join(F.broadcast(docs.sparkSession.createDataFrame(sample, "row_ long")), "row_", "left_semi").collect()
    rows.sort(key=lambda r: (r.id_, r.label_, bytes(r.text_)))
    return Network().fit([bytes(r.text_) for r in rows], np.array([r.label_ for r in rows], np.float64))


def with_score(docs: DataFrame, network: Network, text: str = "text", score: str = "score_") -> DataFrame:
    """``docs`` with one more column, the probability of being good; a null text scores as an empty one.

    If ``docs`` has a column named ``score`` already, the new one gets underscores.
    """
    score = unused(docs, score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data, offsets) for _, _, data, offsets in text_blocks(batch.column(text), 1 << 18)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score below ``ACCEPTED``."""
    scored = with_score(docs, learn(docs, labels))
    return scored.where(F.col(scored.columns[-1]) >= ACCEPTED).drop(scored.columns[-1])


def document_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    network = learn(docs, read_table(spark, base, "labels"))
    return with_score(docs, network).select("doc_id", held_out("doc_id").alias("held_out"), F.col("score_").alias("score"),
                                            (F.col("score_") >= ACCEPTED).cast("int").alias("predicted"))
