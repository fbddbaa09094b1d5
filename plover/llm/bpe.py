"""BPE encoding and decoding with a lexicon of frequent words.

The corpus's most frequent words are encoded once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the numbers on a word's path add up to its
place in a table of token ids. Tasks map the compiled bytes into memory. Words outside the
lexicon are merged exactly by the tokenizer's ranks, many at a time.

Characters that Unicode assigned only in its latest versions may be split differently from the
tokenizer's own library, where the two know different versions.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.blocks import ranges
from plover.llm.columns import unused
from plover.session import save
from plover.sources.tables import read_table

LEXICON_WORDS = 100_000
COUNTED_WORDS = 400_000
REMEMBERED_WORDS = 1_000_000
NO_PAIR = 1 << 40
SPACES = regex.compile(r"\s+")
#: Python's own split takes these for white space, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordTokenizer:
    """Rules of a word-level BPE tokenizer file: lower case, white space dropped, an end-of-word mark."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.vocabulary = model["vocab"]
        ending = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([self.vocabulary[a] << 32 | self.vocabulary[b] for a, b in merges] + [1 << 62], np.int64)
        self.pairs, self.ranks = np.unique(pairs, return_index=True)
        self.joined = np.array([self.vocabulary[a + b] for a, b in merges] + [0])
        letters = byte_letters()
        self.inner = np.array([self.vocabulary[x] for x in letters])
        self.final = np.array([self.vocabulary[x + ending] for x in letters])
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(next(
            p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.names = {number: text for text, number in [*self.vocabulary.items(), *self.special.items()]}

    def parts(self, text: str) -> list[str]:
        """Normalised text and special tokens in turn; special tokens are at the odd places."""
        parts = self.split_special.split(text) if self.split_special and "<" in text else [text]
        return [self.normalise(p) if i % 2 == 0 else p for i, p in enumerate(parts)]

    @staticmethod
    def normalise(text: str) -> str:
        return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()

    def rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at the given places; ``NO_PAIR`` where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] << 32 | symbols[after]
        place = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[place] == wanted) & (word[at] == word[after]) & (after > at), self.ranks[place], NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: join its pair of lowest rank, everywhere in it, until no pair has a rank."""
        coded = [w.encode() for w in words]
        size = np.array([len(w) for w in coded], np.int64)
        letters = np.frombuffer(b"".join(coded), np.uint8)
        symbols = self.inner[letters]
        symbols[np.cumsum(size) - 1] = self.final[letters[np.cumsum(size) - 1]]
        word = np.repeat(np.arange(len(words)), size)
        rank = self.rank(symbols, word, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            more = best < NO_PAIR
            if not more.all():
                finished.append((word[~more], symbols[~more]))
                symbols, word, rank, best = symbols[more], word[more], rank[more], best[more]
            at = np.flatnonzero(rank == best)
            run = np.flatnonzero(np.diff(at, prepend=-9) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self.rank(symbols, word, changed)
        if not finished:
            return []
        word, symbols = (np.concatenate(x) for x in zip(*finished))
        packed = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


def chunks(text: str) -> list[str]:
    """Pieces between white space; words never reach beyond one."""
    return SPACES.split(text) if SEPARATORS.search(text) else text.split()


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """The minimal acyclic transducer of the words, and their ids, as consecutive int32 arrays."""
    known: dict[tuple, int] = {}
    below: list[int] = []

    def finish(node: list) -> int:
        """The number of the node's state, shared with any equal one; counts the words from it on."""
        final, arcs = node
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(known)
            below.append(final + sum(below[target] for _, target in arcs))
        return known[key]

    words = sorted(entries)
    path: list[list] = [[0, []]]
    last = b""

    def fold(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(node)))

    for word in words:
        fold(len(os.path.commonprefix([last, word])))
        path += [[0, []] for _ in range(len(word) - len(path) + 1)]
        path[-1][0] = 1
        last = word
    fold(0)
    root = finish(path[0])
    keys, targets, outputs = [], [], []
    for (final, arcs), state in known.items():
        passed = final
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
    order = np.argsort(keys)
    final = [key[0] for key in known]
    sizes = np.cumsum([0, *(len(entries[w]) // 4 for w in words)])
    arrays = [np.array(keys)[order] if keys else [], np.array(targets)[order] if keys else [],
              np.array(outputs)[order] if keys else [], final, sizes, np.frombuffer(b"".join(entries[w] for w in words), "<u4")]
    head = [root, *map(len, arrays)]
    return b"".join(np.asarray(x, dtype="<i4").tobytes() for x in [head, *arrays])


class Lexicon:
    """A compiled lexicon, read from mapped memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self.memory = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = np.frombuffer(self.memory, "<i4")
        self.root, *sizes = numbers[:7].tolist()
        self.keys, self.targets, self.outputs, self.final, self.starts, self.ids = np.split(numbers[7:], np.cumsum(sizes)[:-1])

    def find(self, words: list[bytes]) -> Iterator[bytes | None]:
        """The ids of each word as packed numbers, or None; all words advance through the automaton together."""
        size = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(size) - size
        state, place = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        active = np.flatnonzero(size > 0) if len(self.keys) else np.zeros(0, np.int64)
        alive = np.zeros(len(words), bool)
        step = 0
        while len(active):
            wanted = state[active] << 8 | letters[begin[active] + step]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            active, arc = active[(hit := self.keys[arc] == wanted)], arc[hit]
            place[active] += self.outputs[arc]
            state[active] = self.targets[arc]
            step += 1
            done = size[active] == step
            alive[active[done]] = self.final[state[active[done]]] == 1
            active = active[~done]
        for found, at in zip(alive.tolist(), place.tolist()):
            yield self.ids[self.starts[at]:self.starts[at + 1]].tobytes() if found else None


class Codec:
    """Encodes and decodes texts in one task, remembering a bounded number of words."""

    def __init__(self, tokenizer: WordTokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon, self.known = tokenizer, lexicon, {}
        names = tokenizer.names
        texts = [f"{names.get(i, '')} ".encode() for i in range(max(names) + 1)]
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.begin = np.cumsum([0, *map(len, texts)])

    def learn(self, pieces: set[str]) -> None:
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = pieces
        mixed = [p for p in new if not p.isalpha()]
        words = list(map(self.tokenizer.pattern.findall, mixed))
        single = list(new.difference(mixed).union(chain.from_iterable(words)).difference(self.known))
        self.known.update(zip(single, self.lexicon.find([w.encode() for w in single])))
        unseen = [w for w in single if self.known[w] is None]
        self.known.update(zip(unseen, self.tokenizer.merge(unseen)))
        self.known.update(zip(mixed, [b"".join(map(self.known.__getitem__, w)) for w in words]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [[chunks(p) if i % 2 == 0 else p for i, p in enumerate(self.tokenizer.parts(text))] for text in texts]
        self.learn(set(chain.from_iterable(chain.from_iterable(p[::2] for p in parts))))
        special = {name: number.to_bytes(4, "little") for name, number in self.tokenizer.special.items()}
        return [b"".join(special[p] if i % 2 else b"".join(map(self.known.__getitem__, p)) for i, p in enumerate(text)) for text in parts]

    def decode(self, ids: bytes) -> bytes:
        """Token texts as UTF-8, end-of-word marks included, with a space between."""
        out, numbers = [], np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), 1 << 20):
            part = numbers[start:start + (1 << 20)]
            out.append(self.texts[ranges(self.begin[part], self.begin[part + 1] - self.begin[part])].tobytes())
        return b"".join(out)[:-1]


def count_words(docs: DataFrame, tokenizer: WordTokenizer, text: str) -> DataFrame:
    """How often each word occurs in all texts."""
    def emit(pieces: Counter) -> pa.RecordBatch:
        counts: Counter = Counter()
        for piece, n in pieces.items():
            for word in tokenizer.pattern.findall(piece):
                counts[word] += n
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in tokenizer.parts(value.as_py() or "")[::2]:
                    pieces.update(chunks(part))
                if len(pieces) > COUNTED_WORDS:
                    yield emit(pieces)
                    pieces.clear()
        yield emit(pieces)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", size: int = LEXICON_WORDS) -> bytes:
    """Compile the most frequent words of all texts.

    Words are taken by classes of similar frequency, as many whole classes as ``size`` words allow.
    """
    counts = save(count_words(docs, tokenizer, text).withColumn("class", F.floor(F.log2("n") * 8)))
    room, lowest = size, None
    for row in counts.groupBy("class").count().orderBy(F.desc("class")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["class"]
    words = [] if lowest is None else [r.word for r in counts.where(F.col("class") >= lowest).select("word").collect()]
    return compile_lexicon(dict(zip([w.encode() for w in words], tokenizer.merge(words))))


def with_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids_`` (packed little-endian 32-bit ids) and ``decoded_``, the text read back from them.

    ``definition`` is the content of a tokenizer file. A null text counts as empty. Strings of
    special tokens inside a text become those tokens. Where ``docs`` has a column of a new name
    already, the new one gets underscores, so texts can be encoded by several tokenizers.
    """
    names = [unused(docs, "ids_"), unused(docs, "decoded_")]
    tokenizer = WordTokenizer(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, build_lexicon(docs, tokenizer, text)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, compiled = shared.value
        codec = Codec(WordTokenizer(rules), Lexicon(compiled))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = codec.encode([value.as_py() or "" for value in part.column(text)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary()).cast(pa.string())],
                    [*part.schema.names, *names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(names[0], T.BinaryType()), T.StructField(names[1], T.StringType())]))


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the word-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    tokens = with_tokens(read_table(spark, base, "documents").select("doc_id", "text"), tokenizer_file())
    return tokens.select("doc_id", (F.octet_length("ids_") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids_", 256).alias("ids_sha256"), F.sha2(F.col("decoded_").cast("binary"), 256).alias("decoded_sha256"))
