"""Byte-level BPE encoding and decoding with merge rounds over flat numpy arrays.

A tokenizer file's merges become one sorted array of pair keys. The distinct new words of a slice of texts are laid
out as one flat array of symbols; each round finds every word's lowest-ranked pair by binary search over the keys and
merges all of its occurrences, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clipmart.llm.arrowtext import gather, schema_with, slices

# English contractions, letters, digits and other signs, each with one space before it, and white space.
WORDS = regex.compile(r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts without the characters of NOT_PLAIN, for which the standard library's faster classes agree.
PLAIN_WORDS = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?[^\w\s]+|\s+(?!\S)|\s+")
NOT_PLAIN = re.compile("[^\t-\r -^`-~À-ÖØ-öø-ÿ]")
MOST_KEPT_BYTES = 48_000_000  # of a task's memory of encoded words; it starts anew beyond


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Merges and tokens of a byte-level BPE tokenizer; its size is bounded by the tokenizer file."""

    byte_ids: np.ndarray  # of each byte
    pair_keys: np.ndarray  # sorted left << 32 | right
    pair_ranks: np.ndarray
    merged: np.ndarray  # id made by the merge of each rank
    pieces: np.ndarray  # bytes of all tokens in id order
    piece_offsets: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a `tokenizers` JSON file with a byte-level BPE model and no normalizer."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, merges = spec["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        characters = _byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            pieces[i] = token.encode()
        return cls(
            np.array([ids[c] for c in characters], np.int64), keys[order], order, np.array([ids[a + b] for a, b in merges], np.int64),
            np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)]), special,
        )


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and the offset of each word's first."""
    none = len(vocabulary.merged)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    done_symbols, done_owner = [], []
    while len(symbols):
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        ranks = np.full(len(symbols), none)
        ranks[:-1] = np.where((vocabulary.pair_keys[at] == keys) & (owner[:-1] == owner[1:]), vocabulary.pair_ranks[at], none)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
        open_ = lowest < none
        done_symbols.append(symbols[~open_])
        done_owner.append(owner[~open_])
        pairs = np.flatnonzero(open_ & (ranks == lowest))
        # of overlapping pairs of one symbol, every second is merged, from the left
        runs = np.flatnonzero(np.diff(pairs, prepend=-2) != 1)
        within = np.arange(len(pairs)) - np.repeat(runs, np.diff(runs, append=len(pairs)))
        pairs = pairs[within % 2 == 0]
        symbols[pairs] = vocabulary.merged[ranks[pairs]]
        open_[pairs + 1] = False
        symbols, owner = symbols[open_], owner[open_]
    symbols, owner = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (done_symbols, done_owner))
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts; remembers the words that its task has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        special, self.kept_bytes = self.vocabulary.special, 0
        self.known = {token: i for i, token in enumerate(special)}
        self.ids, self.starts, self.lengths = np.array([*special.values()], np.int32), np.arange(len(special)), np.ones(len(special), np.int64)

    def words(self, text: str) -> list[str]:
        find = WORDS.findall if NOT_PLAIN.search(text) else PLAIN_WORDS.findall
        if self.splitter is None or not self.splitter.search(text):
            return find(text)
        return [w for part in self.splitter.split(text) for w in ([part] if part in self.vocabulary.special else find(part))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if self.kept_bytes > MOST_KEPT_BYTES:
            self.forget()
        split = [self.words(t or "") for t in texts]
        new = list({w: None for words in split for w in words if w not in self.known})
        if new:
            ids, offsets = merge_words([w.encode() for w in new], self.vocabulary)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.kept_bytes += sum(map(len, new)) + 130 * len(new)  # an entry of the dictionary and its ids
            self.starts = np.concatenate([self.starts, offsets[:-1] + len(self.ids)])
            self.lengths = np.concatenate([self.lengths, np.diff(offsets)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            out.append(gather(self.ids, self.starts[at], self.lengths[at]))
        return out


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become the replacement character."""
    starts = vocabulary.piece_offsets[ids]
    return gather(vocabulary.pieces, starts, vocabulary.piece_offsets[ids + 1] - starts).tobytes().decode("utf-8", "replace")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", decodes: str | None = None) -> DataFrame:
    """Add `n_tokens` and `token_ids` (unsigned 32-bit little-endian integers, packed) to every row.

    With `decodes`, a boolean column of that name takes the place of the text and tells whether the ids decode to it.

    The whole text is encoded; no special tokens are added, those spelled out in the text are recognised. A null text
    is an empty one and has no tokens. Other columns pass unchanged; columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer or default_tokenizer()))
    rows = docs.drop("n_tokens", "token_ids", *([decodes] if decodes else []))
    kept = rows.drop(text) if decodes else rows

    columns_kept = kept.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            ids = encoder.encode(texts)
            columns = [*(batch.column(c) for c in columns_kept), pa.array(map(len, ids), pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
            if decodes:
                columns.append(pa.array([decode_ids(x, shared.value) == (t or "") for x, t in zip(ids, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = schema_with(kept, "n_tokens long, token_ids binary" + (f", `{decodes}` boolean" if decodes else ""))
    names = schema.names
    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer: str | None = None, into: str = "decoded") -> DataFrame:
    """Replace `token_ids`, packed as encode() packs them, by their text in the column `into`; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer or default_tokenizer()))
    kept = [c for c in tokens.columns if c not in ("token_ids", into)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [decode_ids(np.frombuffer(x or b"", "<u4").astype(np.int64), shared.value) for x in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, into])

    return tokens.select(*kept, "token_ids").mapInArrow(run, schema_with(tokens.select(*kept), f"`{into}` string"))
