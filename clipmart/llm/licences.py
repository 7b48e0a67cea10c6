"""Licences named or reproduced in documents: passages compared with templates by Dice coefficient over word bigrams."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clipmart.llm.arrowtext import gather, mix, prefix_hashes, range_hashes, schema_with, slices, text_bytes, word_spans
from clipmart.llm.licence_texts import TEMPLATES

LEAST_DICE = 0.8
SHORT = 16  # bigrams; shorter notices differ from those of other licences in a word or two
FOUND = "array<struct<licence: string, dice: double, first_line: int, last_line: int>>"

_NORMAL = np.full(256, 0x20, np.uint8)  # letters lower-cased, digits, longer characters; all else separates words
_NORMAL[48:58] = np.arange(48, 58)
_NORMAL[97:123] = _NORMAL[65:91] = np.arange(97, 123)
_NORMAL[0x80:] = np.arange(0x80, 0x100)


def _bigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word joined with the next, the line of the first, and the index of each row's first word."""
    raw, offsets = text_bytes(column)
    data = _NORMAL[raw]
    starts, ends, first = word_spans(data, offsets)
    words = mix(range_hashes(prefix_hashes(data), starts, ends))
    lines = np.concatenate([[0], np.cumsum(raw == 0x0A)])
    joined = mix(words * np.uint64(3) + np.concatenate([words[1:], words[:1]])) if len(words) else words
    return joined, lines[starts] - np.repeat(lines[offsets[:-1]], np.diff(first)), first


class Templates:
    """Bigram sets of the templates, and for each bigram the templates that have it."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        joined, _, first = _bigrams(pa.array([t for _, t in templates], pa.string()))
        texts = [(name, text, joined[a : b - 1]) for (name, text), a, b in zip(templates, first[:-1], first[1:]) if b - a > 1]
        self.names, self.least = [name for name, _, _ in texts], least
        self.sets = [np.unique(x) for _, _, x in texts]
        # a passage of n bigrams reaches `least` only with n * least / (2 - least) to n * (2 - least) / least of them
        self.fewest = [int(np.ceil(len(x) * least / (2 - least) - 1e-9)) for x in self.sets]
        self.longest = [int(len(x) * (2 - least) / least + 1e-9) for _, _, x in texts]
        owners: dict[int, set[str]] = {}
        for name, bigrams in zip(self.names, self.sets):
            for x in bigrams.tolist():
                owners.setdefault(x, set()).add(name)
        self.telling = [self._telling(name, text, x, owners) for name, text, x in texts]
        pairs = np.concatenate([np.zeros(0, np.uint64), *self.sets])
        owner = np.repeat(np.arange(len(self.sets), dtype=np.int16), [len(x) for x in self.sets])
        order = np.argsort(pairs, kind="stable")
        self.owner = owner[order]
        self.all, self.begins, self.counts = np.unique(pairs[order], return_index=True, return_counts=True)
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.all & np.uint64(len(self.possible) - 1)] = True

    @staticmethod
    def _telling(name: str, text: str, joined: np.ndarray, owners: dict[int, set[str]]) -> np.ndarray:
        """Bigrams that a passage like a short notice needs: those with the version, and those of this licence alone."""
        if len(joined) >= SHORT:
            return joined[:0]
        words = bytes(_NORMAL[np.frombuffer(text.encode(), np.uint8)]).split()
        version = [any(48 <= c < 58 for c in a + b) for a, b in zip(words, words[1:])]
        return np.unique(joined[np.array(version) | np.array([owners[x] == {name} for x in joined.tolist()])])

    def hits(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known bigrams by template, and where those of each template begin."""
        at = np.flatnonzero(self.possible[joined & np.uint64(len(self.possible) - 1)])
        which = np.minimum(np.searchsorted(self.all, joined[at]), len(self.all) - 1)
        same = self.all[which] == joined[at]
        at, which = at[same], which[same]
        owner = gather(self.owner, self.begins[which], self.counts[which])
        order = np.argsort(owner, kind="stable")
        return np.repeat(at, self.counts[which])[order], np.searchsorted(owner[order], np.arange(len(self.sets) + 1))

    def best_end(self, words: np.ndarray, i: int) -> tuple[float, int, int]:
        """The start of `words` most like template i: its coefficient, length, and bigrams in common less those of one side."""
        found, at = np.unique(words, return_index=True)
        new, common, telling = (np.zeros(len(words), np.int64) for _ in range(3))
        new[at] = 1
        common[at] = np.isin(found, self.sets[i], assume_unique=True)
        size, common = np.cumsum(new), np.cumsum(common)
        dice = 2 * common / (size + len(self.sets[i]))
        if len(self.telling[i]):
            telling[at] = np.isin(found, self.telling[i], assume_unique=True)
            dice[np.cumsum(telling) < len(self.telling[i])] = 0
        end = int(np.argmax(dice))
        return float(dice[end]), end + 1, int(3 * common[end] - size[end]) - len(self.sets[i])


def find_passages(joined: np.ndarray, first: np.ndarray, templates: Templates) -> list[tuple[int, int, float, str]]:
    """Licences in texts, given their bigrams and each text's first: start and end of the words, coefficient and name.

    Passages are runs of words of one text. The best one begins and ends where a stretch of known bigrams does, since a
    known bigram more never makes it worse. Passages with the most in common go first, and no word counts for two.
    """
    ends = first[1:] - 1  # the last word of a text begins no bigram
    inside = np.ones(len(joined), bool)
    inside[ends[np.diff(first) > 0]] = False
    places, begins = templates.hits(np.where(inside, joined, np.uint64(0)))
    found = []
    for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
        at, fewest, longest = places[a:b], templates.fewest[i], templates.longest[i]
        if len(at) < fewest:
            continue
        heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        heads = heads[heads + fewest <= len(at)]
        starts, reach = at[heads], at[heads + fewest - 1]
        rows = np.searchsorted(first, starts, side="right") - 1
        near = (reach - starts < longest) & (reach < ends[rows])
        done = -1
        for start, row in zip(starts[near].tolist(), rows[near].tolist()):
            if start < done:
                continue
            dice, length, score = templates.best_end(joined[start : min(start + longest, ends[row])], i)
            if dice < templates.least:
                continue
            end, better = start + length, True
            while better:  # a later start may suit this end better, and then another end
                back = templates.best_end(joined[max(first[row], end - longest) : end][::-1], i)
                start = end - back[1]
                ahead = templates.best_end(joined[start : min(start + longest, ends[row])], i)
                end, better = start + ahead[1], ahead[0] > dice
                dice, _, score = ahead
            found.append((-score, start, end + 1, dice, templates.names[i]))
            done = end
    taken, kept = [], []
    for _, start, end, dice, name in sorted(found, key=lambda x: x[:3]):
        k = bisect_left(taken, (start, end))
        if (k == 0 or taken[k - 1][1] <= start) and (k == len(taken) or end <= taken[k][0]):
            taken.insert(k, (start, end))
            kept.append((start, end, dice, name))
    return sorted(kept)


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE, text: str = "text", into: str = "licences") -> DataFrame:
    """Add the licences of each text in order, with their coefficient and lines (from 0).

    A passage is a run of words within a line or over several. Of equally similar templates the first one counts. A text
    that is null or has no passage like a template has an empty array. Other columns pass unchanged; one named like `into` is replaced.
    """
    kept = [c for c in docs.columns if c != into]
    schema = schema_with(docs.select(*kept), f"`{into}` {FOUND}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for batch in slices(batches, text):
            joined, lines, first = _bigrams(batch.column(text))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for start, end, dice, name in find_passages(joined, first, known):
                row = int(np.searchsorted(first, start, side="right")) - 1
                found[row].append({"licence": name, "dice": dice, "first_line": int(lines[start]), "last_line": int(lines[end - 1])})
            names = [*kept, into]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())])))], names=names)

    return docs.mapInArrow(run, schema)
