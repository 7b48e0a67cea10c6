"""Quality of documents by a factorisation machine over hashed words, statistics of their structure, and metadata.

Besides a weight, each feature has a short vector; the products of the vectors of all pairs of features tell how the two
act together. The sum over all pairs is half of what the squared sum of the scaled vectors exceeds the sum of their squares
by, so scoring a text takes time in proportion to its features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmart.llm.arrowtext import gather, mix, schema_with, slices, text_bytes, word_hashes, word_spans

MOST_FITTED_DOCUMENTS = 4000
TABLE = 1 << 15  # hashed words
STATISTICS = 14
RANK = 8


@dataclass(frozen=True)
class Features:
    """Sparse rows: hashed words with their values, then dense columns for structure and metadata."""

    words: np.ndarray
    values: np.ndarray
    first: np.ndarray  # entry of each row, then the number of entries
    dense: np.ndarray


def structure(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Lengths and shares that tell prose from lists, shouting, mark-up and repetition; one row for each text."""
    counts, size = np.diff(first), np.diff(offsets)

    def total(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    upper, lower, digit = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122), (data >= 48) & (data <= 57)
    sign = (data > 0x20) & (data < 0x7F) & ~(upper | lower | digit)
    plain = np.isin(data, np.frombuffer(b".,;:'\"-()", np.uint8))
    lines = total(data == 0x0A) + 1
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    ended = np.zeros(len(data), bool)
    ended[:-1] = stop[:-1] & (data[1:] == 0x0A)
    twin = np.zeros(len(data), bool)
    twin[1:] = (data[1:] == data[:-1]) & sign[1:]
    lengths = np.concatenate([[0], np.cumsum((ends - starts).astype(float))])[first]
    letters = np.maximum(total(upper | lower), 1)
    words, size = np.maximum(counts, 1), np.maximum(size, 1)
    return np.stack([
        np.log1p(counts), np.log1p(size), np.log1p(lines), np.diff(lengths) / words / 10, total(upper) / letters, total(digit) / size * 5,
        total(sign & ~plain) / size * 10, total(plain) / size * 10, total(stop) / words * 5, total(ended) / lines, total(twin) / size * 10,
        distinct / words, distinct / np.sqrt(words) / 10, (counts == 0).astype(float),
    ], 1)


def read_features(batch: pa.RecordBatch, text: str, metadata: Sequence[str]) -> Features:
    """Features of the texts of one slice. Missing or non-finite metadata count as 0 and set a mark of their own."""
    column = batch.column(text)
    hashes, first = word_hashes(column)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
    keys, counts = np.unique(owner * TABLE + (mix(hashes) % np.uint64(TABLE)).astype(np.int64), return_counts=True)
    rows, values = keys // TABLE, np.log1p(counts)
    entry = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    norms = np.sqrt(np.bincount(rows, values**2, batch.num_rows))
    data, offsets = text_bytes(column)
    dense = [structure(data, offsets, *word_spans(data, offsets), np.diff(entry))]
    for name in metadata:
        x = batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False)
        known = np.isfinite(x)
        dense.append(np.stack([np.sign(x := np.where(known, x, 0)) * np.log1p(np.abs(x)), ~known], 1))
    return Features((keys % TABLE).astype(np.int32), (values / norms[rows]).astype(np.float32), entry, np.concatenate(dense, 1).astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    """Weights and vectors of the hashed words, then those of the dense columns, which are centred and scaled first."""

    metadata: tuple[str, ...]
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.mean) / self.spread, -4, 4)

    def sums(self, x: Features, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's score before the logistic function, and its sum of scaled vectors."""
        word_weights, word_vectors = self.weights[x.words] * x.values, self.vectors[x.words] * x.values[:, None]
        parts = np.concatenate([word_weights[:, None], word_vectors, word_vectors**2], 1)
        parts = np.concatenate([np.zeros((1, parts.shape[1])), np.cumsum(parts, 0, float)])
        parts = parts[x.first[1:]] - parts[x.first[:-1]]
        linear, total, squares = parts[:, 0], parts[:, 1 : RANK + 1], parts[:, RANK + 1 :]
        w, v = self.weights[TABLE:], self.vectors[TABLE:]
        total, squares = total + dense @ v, squares + dense**2 @ v**2
        return self.bias[0] + linear + dense @ w + 0.5 * (total**2 - squares).sum(1), total

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x, self.scaled(x.dense))[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, metadata: Sequence[str] = (), rounds: int = 10, seed: int = 5) -> QualityModel:
    """Minimise the logistic loss by adaptive gradient steps over small batches of rows."""
    rng, size = np.random.default_rng(seed), TABLE + x.dense.shape[1]
    model = QualityModel(
        tuple(metadata), np.zeros(1), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32),
        x.dense.mean(0) if len(labels) else np.zeros(x.dense.shape[1]), (x.dense.std(0) if len(labels) else np.zeros(x.dense.shape[1])) + 1e-3,
    )
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.001, 0.999)
    model.bias[0] = np.log(share / (1 - share))
    if labels.min() == labels.max():
        return model
    dense, lengths = model.scaled(x.dense), np.diff(x.first)
    moved_w, moved_v = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(rounds):
        for picked in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 100)):
            spans = x.first[picked], lengths[picked]
            part = Features(gather(x.words, *spans), gather(x.values, *spans), np.concatenate([[0], np.cumsum(spans[1])]), dense[picked])
            raw, total = model.sums(part, part.dense)
            wrong = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[picked]) / len(picked)
            owner = np.repeat(np.arange(len(picked)), spans[1])
            at, where = np.unique(part.words, return_inverse=True)
            push = wrong[owner] * part.values
            slope_w = np.concatenate([np.bincount(where, push, len(at)), part.dense.T @ wrong])
            used = np.concatenate([at, np.arange(TABLE, size)])
            squares = np.concatenate([np.bincount(where, push * part.values, len(at)), part.dense.T**2 @ wrong])
            crossed = np.stack([np.bincount(where, push * total[owner, k], len(at)) for k in range(RANK)], 1)
            slope_v = np.concatenate([crossed, part.dense.T @ (wrong[:, None] * total)]) - squares[:, None] * model.vectors[used]
            slope_w, slope_v = slope_w + 1e-5 * model.weights[used], slope_v + 1e-4 * model.vectors[used]
            moved_w[used] += slope_w**2
            moved_v[used] += slope_v**2
            model.weights[used] -= 0.1 * slope_w / np.sqrt(moved_w[used])
            model.vectors[used] -= 0.03 * slope_v / np.sqrt(moved_v[used])
            model.bias[0] -= 0.1 * wrong.sum()
    return model


def fit_from(docs: DataFrame, labels: DataFrame, label: str, on: str = "doc_id", text: str = "text", metadata: Sequence[str] = ()) -> QualityModel:
    """Fit on at most MOST_FITTED_DOCUMENTS distinct texts of labelled documents, picked evenly by a hash of the text.

    `labels` names documents by `on` and holds 1 for good and 0 for bad ones in `label`; rows with another or no label
    are left out. Only hashes of texts meet the labels, and features are made on the cluster, so that the driver gets no
    texts. Of copies with different labels the mean decides, 1 at a half.
    """
    rows = docs.select(on, F.coalesce(text, F.lit("")).alias("text"), *metadata).withColumn("key", F.xxhash64("text"))
    known = labels.where(F.col(label).isin(0, 1)).select(on, F.col(label).alias("label"))
    keys = rows.select(on, "key").join(known, on).groupBy("key").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    keys = keys.orderBy(F.xxhash64("key"), "key").limit(MOST_FITTED_DOCUMENTS)
    chosen = rows.join(F.broadcast(keys), "key").groupBy("key", "label").agg(F.first(F.struct("text", *metadata)).alias("row")).select("label", "row.*")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = read_features(batch, "text", metadata)
            cut = [slice(a, b) for a, b in zip(x.first, x.first[1:])]
            columns = [[x.words[c].tobytes() for c in cut], [x.values[c].tobytes() for c in cut], [d.tobytes() for d in x.dense]]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(c, pa.binary()) for c in columns)], names=["label", "words", "shares", "dense"])

    found = chosen.mapInArrow(run, "label double, words binary, shares binary, dense binary").toArrow().sort_by([("label", "ascending"), ("words", "ascending"), ("dense", "ascending")])
    words, shares, dense = ([x.as_py() for x in found.column(c)] for c in ("words", "shares", "dense"))
    x = Features(
        np.frombuffer(b"".join(words), np.int32), np.frombuffer(b"".join(shares), np.float32), np.cumsum([0, *(len(w) // 4 for w in words)]),
        np.frombuffer(b"".join(dense), np.float32).reshape(len(dense), STATISTICS + 2 * len(metadata)),
    )
    return fit(x, found.column("label").to_numpy(), metadata)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `quality_score`, the chance (0 to 1) that the document is a good one, to every row.

    Whole texts are scored; a null text counts as an empty one and gets a score like any other. Columns that the model takes
    as metadata must be there, and may be null. Other columns pass unchanged; a column `quality_score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("quality_score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            scores = shared.value.scores(read_features(batch, text, shared.value.metadata))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, schema_with(kept, "quality_score double"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id, whose labels are kept out of fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
