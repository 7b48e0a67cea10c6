"""Helpers for numpy work on Arrow text columns: bounded slices, and word and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000
SMALL_SLICE_BYTES = 500_000  # for work that makes arrays many times as large as the text
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def schema_with(df: DataFrame, fields: str) -> StructType:
    """The schema of df with more fields after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start, done = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2^64, `size` or more of them; a task keeps the longest."""
    global _powers
    if len(_powers[0]) < size:
        up, down = (np.full(1 << int(size).bit_length(), x, np.uint64) for x in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)))
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64, out=up), np.cumprod(down, dtype=np.uint64, out=down)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which range_hashes() derives the hash of any stretch of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = _BYTE_VALUES[data]
    sums[1:] *= powers(len(data) + 1)[0][: len(data)]
    return np.cumsum(sums, out=sums)


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64, before mixing) of the byte ranges [start, end)."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without space, tab or line break) and, for each row, the index of its
    first word, with the number of all words last."""
    inside = ~_SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text column, A-Z lower-cased, and the index of each row's first word."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return mix(range_hashes(prefix_hashes(data), starts, ends)), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words, and each run's row. A row with fewer words has one run: all of them."""
    counts = np.diff(first)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_MULTIPLIER) + words[i : i + len(joined)]
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    within = np.arange(len(rows)) - np.repeat(np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0), np.maximum(counts - size + 1, 0))
    full = mix(joined[first[rows] + within]) if len(rows) else joined[:0]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = counts[short] > i
        whole[more] = whole[more] * np.uint64(_MULTIPLIER) + words[first[short[more]] + i]
    whole = mix(whole + counts[short].astype(np.uint64))
    return np.concatenate([full, whole]), np.concatenate([rows, short])


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of a flat array, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
