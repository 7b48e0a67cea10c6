"""Stretches of text in which the same words come round again and again, found by recursive frequency splitting.

Every word of a run occurs at least LEAST_TURNS times in it. So a word that its segment holds less often cannot be part of
any run there and splits the segment; this repeats until no segment loses a word, which leaves little of ordinary prose.
What is left is scanned for equal words at fixed lags. Lags are taken in octaves: of the lags from s to 2s - 1, a run's
smallest one is the first at which the 2s words from any multiple of s in it recur, so each octave costs one comparison a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clipmart.llm.arrowtext import gather, mix, prefix_hashes, range_hashes, schema_with, slices, text_bytes, word_spans

LEAST_TURNS = 4  # a run holds its period so many times
LEAST_WORDS = 6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def split_by_frequency(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that no rare word of their segment rules out, and the number of each one's final segment.

    `words` are small whole numbers; `segment` numbers the segments, which lie one after the other.
    """
    at, count = np.arange(len(words)), int(words.max(initial=-1)) + 1
    while len(at):
        _, which, often = np.unique(segment * count + words[at], return_inverse=True, return_counts=True)
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        keep = (often[which] >= LEAST_TURNS) & long
        if keep.all():
            break
        apart = np.flatnonzero(~keep)
        # positions on either side of a lost one are in different segments
        segment = (segment + np.searchsorted(apart, np.arange(len(at))))[keep]
        at = at[keep]
        segment = np.cumsum(np.diff(segment, prepend=segment[:1]) != 0)
    return at, segment


def _edge(words: np.ndarray, first: np.ndarray, lag: np.ndarray, reach: int, step: int) -> np.ndarray:
    """How many of the `reach` words from `first` on, in the direction of `step`, equal the one a lag later in a row."""
    i = first[:, None] + step * np.arange(reach)
    j = i + lag[:, None]
    inside = (i >= 0) & (j < len(words))
    same = inside & (words[np.where(inside, i, 0)] == words[np.where(inside, j, 0)])
    return np.where(same.all(1), reach, (~same).argmax(1))


def scan_lags(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, as rows in order of start and period.

    Words are whole numbers from 0 on. Runs lie within one segment; starts count the words of all segments.
    """
    sizes = np.bincount(segment, minlength=1)
    ends = np.cumsum(sizes)
    # one word of its own after each segment keeps runs apart
    flat = np.full(len(words) + len(sizes), -1, np.int64)
    flat[np.arange(len(words)) + segment] = words
    marks = ends + np.arange(len(sizes))
    flat[marks] = -1 - np.arange(len(sizes))
    origin = np.arange(len(flat)) - np.repeat(np.arange(len(sizes)), sizes + 1)
    room = np.repeat(sizes, sizes + 1)
    blocks, found, s = mix(flat.view(np.uint64) * _ODD + _ODD), [np.zeros((0, 3), np.int64)], 1
    while True:
        keep = room >= max(LEAST_WORDS, LEAST_TURNS * s)
        if not keep.any():
            break
        if not keep.all():
            flat, origin, room, blocks = flat[keep], origin[keep], room[keep], blocks[keep]
        # hashes of the 2s words from each position on; those that run over the end equal no other
        after = np.arange(len(blocks), dtype=np.uint64)
        after[: len(blocks) - s] = blocks[s:]
        blocks = mix(blocks * _ODD + after)
        rows = -(-len(blocks) // s)
        grid = np.concatenate([blocks, np.zeros(rows * s - len(blocks), np.uint64)]).reshape(rows, s)
        same = grid[1:] == grid[:-1, :1]
        hit = np.flatnonzero(same.any(1))
        lag = s + same[hit].argmax(1)
        opens = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(lag, prepend=0) != 0))
        if len(opens):
            closes = np.append(opens[1:], len(hit)) - 1
            lag, start, end = lag[opens], hit[opens] * s, hit[closes] * s + 2 * s
            start = start - _edge(flat, start - 1, lag, s, -1)
            length = end + _edge(flat, end, lag, s, 1) + lag - start
            good = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * lag)
            found.append(np.stack([origin[start[good]], length[good], lag[good]], 1))
        s *= 2
    runs = np.concatenate(found)
    # a stretch that repeats with a period also does with its multiples
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of texts whose words are given as hashes; starts count the words of all texts."""
    _, words = np.unique(words, return_inverse=True)
    at, segment = split_by_frequency(words, np.repeat(np.arange(len(first) - 1), np.diff(first)))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    runs = scan_lags(words[at], segment)
    runs[:, 0] = at[runs[:, 0]]
    return runs


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `runs` and `collapsed` to every row.

    Words are runs without white space (space, tab and line breaks); case counts. A run is a stretch of words that equal
    those `period` words further on, holds its smallest period LEAST_TURNS times or more and LEAST_WORDS words or more,
    and can't be extended to either side. `runs` lists `start` (word number from 0), `length` and `period` by start and
    period; runs of different periods may overlap. `collapsed` is the text with only the first turn of each run, its words
    joined by single spaces. A null text counts as an empty one, with no runs and nothing left. Other columns pass
    unchanged; columns of the two new names are replaced. Words are compared by 64-bit hashes.
    """
    kept = docs.drop("runs", "collapsed")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data, offsets = text_bytes(batch.column(text))
            starts, ends, first = word_spans(data, offsets)
            found = runs_of(mix(range_hashes(prefix_hashes(data), starts, ends)), first)
            row = np.searchsorted(first, found[:, 0], side="right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(first))).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(x) for x in (found[:, 0] - first[row], found[:, 1], found[:, 2])], ["start", "length", "period"]),
            )
            again = np.zeros(len(starts) + 1, np.int64)
            np.add.at(again, found[:, 0] + found[:, 2], 1)
            np.add.at(again, found[:, 0] + found[:, 1], -1)
            stay = np.flatnonzero(np.cumsum(again)[:-1] == 0)
            owner = np.searchsorted(first, stay, side="right") - 1
            # each word with the space after it, but for the last of its row
            sizes = ends[stay] - starts[stay] + (np.diff(owner, append=-1) == 0)
            letters = np.where((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), np.uint8(0x20), data)
            left = np.bincount(owner, sizes, len(first) - 1).astype(np.int64)
            pieces = pa.LargeStringArray.from_buffers(len(left), pa.py_buffer(np.concatenate([[0], np.cumsum(left)])), pa.py_buffer(gather(letters, starts[stay], sizes)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pieces.cast(pa.string())], names=[*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(run, schema_with(kept, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))
