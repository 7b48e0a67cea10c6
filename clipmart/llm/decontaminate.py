"""Benchmark items that leaked into documents, found by greedy string tiling.

Runs of words that an item and a document share are the seeds. For each such pair the longest common stretch of unmarked
words is found by Karp-Rabin hashes and marked, again and again; the share of the item's words that end up marked is
its coverage, which stays high when the passages of an item were put in another order. An item shorter than a seed is one
seed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.llm.arrowtext import SMALL_SLICE_BYTES, mix, powers, schema_with, shingle_hashes, slices, word_hashes

SEED_WORDS = 5
LEAST_WORDS = 2  # of an item; any text may hold a single word
LEAST_COVERAGE = 0.75
BLOCK_BYTES = 16_000_000  # of benchmark text that is sent to the tasks at once
FILTER_BITS = 22


@dataclass(frozen=True)
class Items:
    """Words and seeds of a bounded block of benchmark items."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray  # sorted
    owners: np.ndarray  # item of each seed
    possible: np.ndarray  # whether a seed with these low bits exists
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: hashes of items that are shorter than a seed, sorted, and these items

    @classmethod
    def read(cls, ids: list, texts: list[str | None]) -> Items:
        words, first = word_hashes(pa.array(texts, pa.string()))
        seeds, owners = shingle_hashes(words, first, SEED_WORDS)
        counts = np.diff(first)
        long = counts[owners] >= SEED_WORDS
        pairs = np.unique(np.stack([seeds[long], owners[long].astype(np.uint64)], 1), axis=0)
        possible = np.zeros(1 << FILTER_BITS, bool)
        possible[pairs[:, 0] & np.uint64(len(possible) - 1)] = True
        short = {}
        for n in range(LEAST_WORDS, SEED_WORDS):
            if (counts == n).any():
                hashes, owners = shingle_hashes(words, first, n)
                hashes, owners = hashes[counts[owners] == n], owners[counts[owners] == n]
                order = np.argsort(hashes, kind="stable")
                short[n] = hashes[order], owners[order]
        return cls(ids, words, first, pairs[:, 0].copy(), pairs[:, 1].astype(np.int64), possible, short)


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> tuple[int, int]:
    """Words of `item` covered by greedy tiles shared with `text`, and the number of tiles.

    Both hold word hashes. Longest common stretches go first, ties by their place in the item, then in the text; no
    word is in two tiles, and tiles have `least` words at least.
    """
    up, down = powers(max(len(item), len(text)) + 1)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * up[: len(x)], dtype=np.uint64)]) for x in (item, text)]
    free = [np.ones(len(item), bool), np.ones(len(text), bool)]

    def windows(side: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free[side])])
        at = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
        return at, mix((sums[side][at + size] - sums[side][at]) * down[at])

    covered, tiles, most = 0, 0, min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:  # a common stretch contains shorter ones, so the longest is found by halving
            middle = (low + high + 1) // 2
            if np.isin(windows(0, middle)[1], windows(1, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        most = low
        if most < least:
            break
        (starts, hashes), (places, others) = windows(0, most), windows(1, most)
        open_ = {}
        for place, value in zip(places.tolist(), others.tolist()):
            open_.setdefault(value, []).append(place)
        for start, value in zip(starts.tolist(), hashes.tolist()):
            if not free[0][start : start + most].all():
                continue
            for place in open_.get(value, ()):
                if free[1][place : place + most].all():
                    free[0][start : start + most] = free[1][place : place + most] = False
                    covered, tiles = covered + most, tiles + 1
                    break
    return covered, tiles


def _whole_items(words: np.ndarray, first: np.ndarray, items: Items) -> list[list[dict]]:
    """For each row the items shorter than a seed that it holds as they are."""
    found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    for n, (hashes, owners) in items.short.items():
        runs, rows = shingle_hashes(words, first, n)
        held = (np.diff(first)[rows] >= n) & np.isin(runs, hashes)
        for row, run in sorted(set(zip(rows[held].tolist(), runs[held].tolist()))):
            low, high = (np.searchsorted(hashes, np.uint64(run), side) for side in ("left", "right"))
            found[row] += [{"item_id": items.ids[i], "coverage": 1.0, "tiles": 1} for i in owners[low:high].tolist()]
    return found


def _leaks(column: pa.Array, items: Items) -> list[list[dict]]:
    words, first = word_hashes(column)
    found = _whole_items(words, first, items)
    if len(words) < SEED_WORDS or not len(items.seeds):
        return found
    seeds, rows = shingle_hashes(words, first, SEED_WORDS)
    counts = np.diff(first)
    runs = int(np.maximum(counts - SEED_WORDS + 1, 0).sum())  # those of shorter texts come last
    seeds, rows = seeds[:runs], rows[:runs]
    at = np.flatnonzero(items.possible[seeds & np.uint64(len(items.possible) - 1)])
    low, high = np.searchsorted(items.seeds, seeds[at], "left"), np.searchsorted(items.seeds, seeds[at], "right")
    at, low, many = at[high > low], low[high > low], (high - low)[high > low]
    if not len(at):
        return found
    before = np.cumsum(np.maximum(counts - SEED_WORDS + 1, 0)) - np.maximum(counts - SEED_WORDS + 1, 0)
    place = np.repeat(first[rows[at]] + at - before[rows[at]], many)
    item = items.owners[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
    row = np.repeat(rows[at], many)
    order = np.lexsort((place, item, row))
    place, item, row = place[order], item[order], row[order]
    for part in np.split(np.arange(len(row)), np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1):
        i, r = int(item[part[0]]), int(row[part[0]])
        target = items.words[items.first[i] : items.first[i + 1]]
        # the text is cut down to its shared runs, each followed by a word that nothing equals
        starts = place[part]
        cuts = np.flatnonzero(np.diff(starts) != 1) + 1
        runs = [words[p[0] : p[-1] + SEED_WORDS] for p in np.split(starts, cuts)]
        text = np.concatenate([x for k, run in enumerate(runs) for x in (run, np.array([k], np.uint64))])
        covered, tiles = tile(target, text)
        if covered >= LEAST_COVERAGE * len(target):
            found[r].append({"item_id": items.ids[i], "coverage": covered / len(target), "tiles": tiles})
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", into: str = "leaks") -> DataFrame:
    """Add the benchmark items of which a document holds at least LEAST_COVERAGE of the words.

    Words are lower-cased. Items of fewer than SEED_WORDS words are found where all of their words stand together; those of
    fewer than LEAST_WORDS, or without text, are never found. A null or empty document holds none. Item ids keep their type.
    The benchmark goes to the tasks in blocks of bounded size, so any number of items can be tested. Other columns pass
    unchanged; a column named like `into` is replaced.
    """
    size = benchmark.select(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    kept = [c for c in docs.columns if c != into]
    leaks = f"array<struct<item_id: {items.schema['id'].dataType.simpleString()}, coverage: double, tiles: int>>"
    docs = docs.select(*kept, F.lit(None).cast(leaks).alias(into))
    schema = schema_with(docs.select(*kept), f"`{into}` {leaks}")
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items.read([r["id"] for r in rows], [r["text"] for r in rows]))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text, SMALL_SLICE_BYTES):
                found = [(old or []) + new for old, new in zip(batch.column(into).to_pylist(), _leaks(batch.column(text), shared.value))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, batch.schema.field(into).type)], names=[*kept, into])

        docs = docs.mapInArrow(run, schema)
    return docs
