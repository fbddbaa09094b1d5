"""Views of Arrow text columns as byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of rows holding at most ``limit`` bytes.

    ``data`` is the runs' UTF-8 text without gaps and ``offsets`` the row borders in it. A row
    longer than ``limit`` makes a run of its own; a null reads as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, rows)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_at(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Every run of eight bytes of ``data`` as one little-endian number, without copying."""
    return np.ndarray((max(0, len(data) - width + 1),), dtype="<u8", buffer=data, strides=(1,))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ...`` for ``counts[i]`` values, for all i, one after another."""
    counts = counts.astype(np.int64)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - (ends - counts), counts)


def changes(columns: list[pa.Array]) -> np.ndarray:
    """For every row but the first, whether any of the columns differs from the row before; nulls are equal."""
    found = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for column in columns:
        differ = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False)
        if column.null_count:
            differ = pc.or_(differ, pc.not_equal(pc.is_null(column[1:]), pc.is_null(column[:-1])))
        found |= differ.to_numpy(zero_copy_only=False)
    return found


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows again, cut only between groups: rows equal in the first ``keys`` columns stay in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        whole = pa.concat_batches([held[-1].slice(len(held[-1]) - 1), batch]) if held else batch
        borders = np.flatnonzero(changes(whole.columns[:keys])) + (0 if held else 1)
        if len(borders):
            yield pa.concat_batches([*held, batch.slice(0, borders[-1])])
            held = [batch.slice(borders[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def single_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """One batch per group of sorted rows that are equal in the first ``keys`` columns."""
    for batch in whole_groups(batches, keys):
        borders = np.r_[0, np.flatnonzero(changes(batch.columns[:keys])) + 1, len(batch)]
        for first, last in zip(borders[:-1], borders[1:]):
            yield batch.slice(first, last - first)
