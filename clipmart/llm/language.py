"""Language identification of words and documents with a linear-chain conditional random field.

Each word scores every language by its byte n-grams (those at its edges are its affixes) and by itself as an entry of
a lexicon; learned transitions tie neighbouring words together, so that a passage in another language inside a document
is labelled as such. The forward-backward algorithm gives each word's probability of each language; a document's shares
are their means.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmart.llm.arrowtext import gather, mix, prefix_hashes, range_hashes, schema_with, slices, text_bytes, word_spans

MOST_FITTED_DOCUMENTS = 3000
MOST_FITTED_CHARACTERS = 20_000  # longer documents are not fitted on
UNKNOWN = "und"
BLOCK = 64  # words that are worked on one after the other; blocks are worked on side by side
SCORED = 20_000  # words that are scored together
TABLE = 1 << 18

_LETTERS = np.full(256, 0x20, np.uint8)  # all but letters and bytes of longer characters separates words
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Words:
    """Features of the words of some texts."""

    trigrams: np.ndarray  # of each byte; 0 outside words
    fourgrams: np.ndarray
    starts: np.ndarray  # of each word in the two above
    lexicon: np.ndarray  # of each word
    first: np.ndarray  # word of each text, then the number of words


def read_words(column: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = text_bytes(column)
    data = _LETTERS[data]
    starts, ends, first = word_spans(data, offsets)
    lexicon = (mix(range_hashes(prefix_hashes(data), starts, ends)) % np.uint64(TABLE)).astype(np.int32)
    codes = np.concatenate([[0x20], data, [0x20, 0x20]]).astype(np.uint32)
    three = codes[:-3] << np.uint32(16) | codes[1:-2] << np.uint32(8) | codes[2:-1]
    four = (three * np.uint32(0x9E3779B1) ^ codes[3:] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
    three = three * np.uint32(0x9E3779B1)
    shift = np.uint32(32 - 18)
    inside = data != 0x20
    return Words(np.where(inside, three >> shift | np.uint32(1), 0).astype(np.int32), np.where(inside, four >> shift | np.uint32(1), 0).astype(np.int32), starts, lexicon, first)


def read_texts(texts: list[str]) -> Words:
    """The features of many texts, read in slices so that little memory is needed besides them."""
    parts = [read_words(x.column(0)) for x in slices([pa.record_batch([pa.array(texts, pa.string())], ["text"])], "text")]
    if not parts:
        return read_words(pa.array([], pa.string()))
    bytes_before = np.cumsum([0, *(len(x.trigrams) for x in parts)])
    words_before = np.cumsum([0, *(len(x.starts) for x in parts)])
    return Words(
        np.concatenate([x.trigrams for x in parts]),
        np.concatenate([x.fourgrams for x in parts]),
        np.concatenate([x.starts + n for x, n in zip(parts, bytes_before)]),
        np.concatenate([x.lexicon for x in parts]),
        np.concatenate([*(x.first[:-1] + n for x, n in zip(parts, words_before)), words_before[-1:]]),
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # trigrams, fourgrams and lexicon: 3 x TABLE x languages
    transitions: np.ndarray  # log potentials

    def emissions(self, words: Words) -> np.ndarray:
        found = self.weights[2].take(words.lexicon, 0)
        for at in range(0, len(words.starts), SCORED):  # the scores of all bytes at once would take most of a task's memory
            starts = words.starts[at : at + SCORED + 1]
            here = slice(starts[0], starts[SCORED] if len(starts) > SCORED else None)
            scores = self.weights[0].take(words.trigrams[here], 0)
            scores += self.weights[1].take(words.fourgrams[here], 0)
            found[at : at + SCORED] += np.add.reduceat(scores, starts[:SCORED] - starts[0], 0)
        return found


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(-1, keepdims=True), -30))


def _scaled(x: np.ndarray) -> np.ndarray:
    axes = tuple(range(1, x.ndim))
    return x / x.sum(axes, keepdims=True)


def forward_backward(emit: np.ndarray, move: np.ndarray, begin: np.ndarray, end: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward values of blocks side by side; emit is blocks x words x languages, and live tells
    words from what fills up the end of a text's last block."""
    ahead, back = np.empty_like(emit), np.empty_like(emit)
    for t in range(emit.shape[1]):
        begin = ahead[:, t] = _scaled(begin @ move * emit[:, t])
    for t in range(emit.shape[1] - 1, -1, -1):
        back[:, t] = end
        end = np.where(live[:, t, None], _scaled((emit[:, t] * end) @ move.T), end)
    return ahead, back


def word_marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given its whole text.

    Texts are cut into blocks. The product of each block's matrices carries the state across it, so the chain over
    a very long text takes few steps.
    """
    counts, size = np.diff(first), scores.shape[1]
    blocks = -(-counts // BLOCK)
    opening = np.cumsum(blocks) - blocks
    place = np.arange(len(scores)) + np.repeat(opening * BLOCK - first[:-1], counts)
    emit = np.ones((int(blocks.sum()) * BLOCK, size), np.float32)
    emit[place] = _potentials(scores)
    emit = emit.reshape(-1, BLOCK, size)
    live = np.zeros(emit.shape[:2], bool)
    live.ravel()[place] = True
    move = np.exp(transitions - transitions.max(initial=-np.inf)).astype(np.float32)
    across = np.broadcast_to(np.eye(size, dtype=np.float32), (len(emit), size, size))
    for t in range(BLOCK):
        across = np.where(live[:, t, None, None], _scaled(across @ move * emit[:, t, None, :]), across)
    begin, end = np.full((2, len(emit), size), 1 / size, np.float32)
    for k in range(1, int(blocks.max(initial=0))):
        at = opening[blocks > k] + k
        begin[at] = _scaled((begin[at - 1, None] @ across[at - 1])[:, 0])
        at = (opening + blocks)[blocks > k] - 1 - k
        end[at] = _scaled((across[at + 1] @ end[at + 1, :, None])[..., 0])
    ahead, back = forward_backward(emit, move, begin, end, live)
    return _scaled((ahead * back).reshape(-1, size)[place])


def fit(texts: list[str], labels: list[str], rounds: int = 4, seed: int = 7) -> LanguageModel:
    """Maximise the conditional likelihood of word labels by stochastic gradient steps.

    A document's words carry its label. Stretches of documents are shuffled together, so that the transitions are
    learned from text that changes its language.
    """
    languages = sorted(set(labels))
    size, rng = len(languages), np.random.default_rng(seed)
    words = read_texts(texts)
    owner = np.repeat(np.searchsorted(languages, labels), np.diff(words.first)) if languages else np.zeros(0, np.int64)
    model = LanguageModel(languages, np.zeros((3, TABLE, size), np.float32), np.zeros((size, size), np.float32))
    if size < 2 or len(owner) < BLOCK:
        return model
    lengths = np.diff(words.starts, append=len(words.trigrams))
    squares, moved = np.full(model.weights.shape, 1e-2, np.float32), np.full((size, size), 1e-2, np.float32)
    for _ in range(rounds):
        cuts = np.unique(np.concatenate([words.first[:-1][np.diff(words.first) > 0], rng.choice(len(owner), len(owner) // 40, replace=False)]))
        order = rng.permutation(len(cuts))
        order = gather(np.arange(len(owner)), cuts[order], np.diff(cuts, append=len(owner))[order])
        for picked in np.array_split(order[: len(order) // BLOCK * BLOCK].reshape(-1, BLOCK), max(1, len(order) // (BLOCK * 400))):
            flat = picked.ravel()
            spans = words.starts[flat], lengths[flat]
            grams = [gather(x, *spans) for x in (words.trigrams, words.fourgrams)]
            batch = Words(*grams, np.cumsum(spans[1]) - spans[1], words.lexicon[flat], np.zeros(0))
            emit, move = _potentials(model.emissions(batch)).reshape(-1, BLOCK, size), np.exp(model.transitions - model.transitions.max())
            even = np.full((len(picked), size), 1 / size, np.float32)
            ahead, back = forward_backward(emit, move, even, even, np.ones(picked.shape, bool))
            truth = np.eye(size, dtype=np.float32)[owner[flat]]
            wrong = truth - _scaled((ahead * back).reshape(-1, size))
            pairs = ahead[:, :-1, :, None] * move * (emit * back)[:, 1:, None, :]
            pairs = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
            truth = truth.reshape(-1, BLOCK, size)
            slope = (np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - pairs) / len(flat)
            moved += slope**2
            model.transitions[:] += 0.3 * slope / np.sqrt(moved)
            spread = np.repeat(wrong, spans[1], 0)
            for table, (at, value) in enumerate(((grams[0], spread), (grams[1], spread), (batch.lexicon, wrong))):
                slope = np.stack([np.bincount(at, value[:, k], TABLE) for k in range(size)], 1).astype(np.float32) / len(picked)
                slope[0] *= table == 2
                squares[table] += slope**2
                model.weights[table] += 0.1 * slope / np.sqrt(squares[table])
    return model


def fit_from(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit on at most MOST_FITTED_DOCUMENTS labelled rows, picked evenly by a hash of their texts."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(F.col("label").isNotNull())
    # twice as many rows as are fitted on lie below this hash, so tasks hand over few texts
    most = min(2**64 - 1, 2**65 * MOST_FITTED_DOCUMENTS // max(rows.count(), 1)) - 2**63
    rows = (
        rows.where(F.col("text").isNotNull() & (F.length("text") <= MOST_FITTED_CHARACTERS) & (F.xxhash64("text") <= F.lit(most)))
        .orderBy(F.xxhash64("text"), "text", "label").limit(MOST_FITTED_DOCUMENTS).toPandas()
    )
    return fit(rows["text"].tolist(), rows["label"].tolist())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, its `score` (0 to 1) and `shares`, the mean probability of each language over all words.

    A text that is null or has no letter is `und` with score 0 and null shares. Ties go to the first language by name.
    Other columns pass unchanged; columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "shares")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, letter = shared.value, regex.compile(r"\p{L}")
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, text):
            words = read_words(batch.column(text))
            counts = np.diff(words.first)
            sums = np.zeros((batch.num_rows, len(model.languages)))
            if len(model.languages) and len(words.starts):
                chances = word_marginals(model.emissions(words), words.first, model.transitions)
                sums[counts > 0] = np.add.reduceat(chances.astype(float), words.first[:-1][counts > 0], 0)
            shares = sums / np.maximum(counts, 1)[:, None]
            data, offsets = text_bytes(batch.column(text))
            ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80))])
            known = np.diff(ascii_letters[offsets]) > 0
            for i in np.flatnonzero(~known & (counts > 0)):
                known[i] = bool(letter.search(batch.column(text)[int(i)].as_py()))
            known &= len(model.languages) > 0
            best = np.where(known, shares.argmax(1) if shares.shape[1] else 0, len(model.languages))
            score = np.where(known, np.minimum(shares.max(1, initial=0), 1), 0)
            maps = pa.array([dict(zip(model.languages, x)) if k else None for x, k in zip(shares.tolist(), known)], pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64()), maps], names=[*batch.schema.names, "lang_pred", "score", "shares"])

    return kept.mapInArrow(run, schema_with(kept, "lang_pred string, score double, shares map<string, double>"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id, that is kept out of fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
