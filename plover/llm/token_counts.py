"""Edit-aware token counts.

A document's token count is the root of a segment tree. Its leaves are stretches of text that end
where the tokenizer always splits, such as after a word, so their counts add up exactly. An edit
re-encodes the leaves that it touches, and neighbours only where the edit spoils the border between
them, and then updates the sums above. The leaves' sizes are returned with the edited text; given
back with later edits, they spare all encoding but that of what changes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import accumulate, repeat

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plover.llm.columns import unused

LEAF_CHARS = 256
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: No pre-token goes on after a letter with anything but a letter, likewise with digits, and a single
#: space belongs to what follows it.
BORDER = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?= \S)", regex.DOTALL)


def splits_before(before: str, after: str) -> bool:
    """Whether a pre-token always ends between two neighbouring texts."""
    return before != "" and BORDER.match(before[-1] + after[:2], 1) is not None


def leaves(text: str) -> list[str]:
    """The text in stretches of ``LEAF_CHARS`` or a little more, each ending where a pre-token does."""
    out, start = [], 0
    while border := BORDER.search(text, start + LEAF_CHARS):
        out.append(text[start:border.start()])
        start = border.start()
    return [*out, text[start:]]


class TokenTree:
    """Texts at the leaves; above them the sums of characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], known: list[tuple[int, int]] | None = None):
        """``known`` lists the characters and tokens of each leaf, as ``sizes`` gave them; else the text is encoded."""
        self.count = count
        if known and sum(chars for chars, _ in known) != len(text):
            known = None
        ends = list(accumulate(chars for chars, _ in known or []))
        self.texts = [text[a:b] for a, b in zip([0, *ends], ends)] or leaves(text)
        self.width = 1 << (len(self.texts) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.texts, self.width):
            self.chars[i], self.tokens[i] = len(leaf), known[i - self.width][1] if known else count(leaf)
        for i in range(self.width - 1, 0, -1):
            self.sum_up(i)

    def sum_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def sizes(self) -> list[tuple[int, int]]:
        """Characters and tokens of each leaf that holds any."""
        pairs = zip(self.chars[self.width:], self.tokens[self.width:])
        return [(chars, tokens) for chars, tokens in pairs if chars]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def locate(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it; the end is in the last leaf."""
        node = 1
        place = min(place, self.chars[1])
        while node < self.width:
            node *= 2
            if place >= self.chars[node] and (self.chars[node + 1] or place > self.chars[node]):
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def put(self, leaf: int, text: str) -> None:
        self.texts[leaf] = text
        i = leaf + self.width
        self.chars[i], self.tokens[i] = len(text), self.count(text) if text else 0
        while i > 1:
            i //= 2
            self.sum_up(i)

    def edit(self, start: int, removed: int, added: str) -> int:
        """Replace ``removed`` characters from ``start`` on; returns how many characters were encoded again.

        Places beyond the text count as its end.
        """
        start = min(max(start, 0), self.chars[1])
        first, ahead = self.locate(start)
        last, behind = self.locate(min(start + max(removed, 0), self.chars[1]))
        text = self.texts[first][:ahead] + added + self.texts[last][behind:]
        while any(self.texts[:first]) and not splits_before(next(t for t in reversed(self.texts[:first]) if t), text):
            first -= 1
            text = self.texts[first] + text
        while any(self.texts[last + 1:]) and not splits_before(text, next(t for t in self.texts[last + 1:] if t)):
            last += 1
            text += self.texts[last]
        self.put(first, text)
        for leaf in range(first + 1, last + 1):
            self.put(leaf, "")
        return len(text)


def byte_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def rank_file(folder: str | None = None) -> bytes:
    """Content of the byte-level rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def with_token_counts(docs: DataFrame, ranks: bytes, text: str = "text", edits: str = "edits", leaves: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens_``, and with ``n_edited_``, ``n_encoded_``, ``edited_`` and ``leaves_`` after the edits.

    ``edits`` is an array of (start, removed, added) structs, applied in order; a null array, a
    null edit and null fields change nothing, and a null text is empty. ``n_encoded_`` is the number
    of characters that the edits made it encode again. ``edited_`` is the new text and ``leaves_`` the
    sizes of its tree's leaves. A later call that gets both, the sizes in the column named by
    ``leaves``, encodes only what its own edits touch; sizes that don't fit the text are ignored. Where ``docs`` has a column of a new name
    already, the new one gets underscores.
    """
    names = [unused(docs, c) for c in ("n_tokens_", "n_edited_", "n_encoded_", "edited_", "leaves_")]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_tokenizer(shared.value)
        for batch in batches:
            found = []
            for value, changes, sizes in zip(batch.column(text), batch.column(edits), batch.column(leaves) if leaves else repeat(None)):
                known = [(leaf["chars"], leaf["tokens"]) for leaf in sizes.as_py() or []] if leaves else None
                tree = TokenTree(value.as_py() or "", lambda leaf: len(encoding.encode_ordinary(leaf)), known)
                before = tree.total
                encoded = sum(tree.edit(e["start"] or 0, e["removed"] or 0, e["added"] or "") for e in changes.as_py() or [] if e)
                found.append((before, tree.total, encoded, "".join(tree.texts), [dict(zip(("chars", "tokens"), s)) for s in tree.sizes()]))
            kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("chars", pa.int64()), ("tokens", pa.int64())]))]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, kinds)], [*batch.schema.names, *names])

    kinds = ["long", "long", "long", "string", "array<struct<chars:long,tokens:long>>"]
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))])
    return docs.mapInArrow(run, schema)
