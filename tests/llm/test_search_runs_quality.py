"""Ranked search and periodic runs against brute-force versions, and the quality model on held-out documents. All texts
are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clipmart.llm import periodic_runs, quality, ranked_search


def ranking(docs, query):
    """The 20 best of (id, text) for a query text, by scoring every document."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    split = {i: Counter(terms(t)) for i, t in docs}
    n = sum(1 for c in split.values() if c)
    total = sum(c.total() for c in split.values())
    found = []
    for i, c in split.items():
        score = 0
        for t in terms(query):
            df = sum(1 for x in split.values() if t in x)
            m = 75 + 25 * c.total() * n // total if c else 0
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m) if c[t] else 0)
        if score:
            found.append((-score, i))
    return [(k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:20])]


@pytest.mark.parametrize("shard", [300, 1_500_000])
def test_search(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", shard)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["Straße", "été", "The", "THE", "a-b"]
    often = [1 / (1 + i) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, often, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", "...", "w7 " * 3000] + texts[:40] + [texts[3]] * 30
    docs = list(enumerate(texts))
    queries = [(1, texts[3]), (2, "w70 w71 the the"), (3, "nothing here"), (4, None), (None, "w1, W2"), (1, texts[3]), (6, "")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"))
    rows = found.collect()
    for item, text in queries:
        assert sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["item_id"] == item) == ranking(docs, text)


def test_search_in_blocks_of_queries_and_with_text_ids(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 10)
    docs = [("b", "red fox"), ("a", "red fox"), ("c", "blue fox"), (None, "grey")]
    queries = [("x", "red fox"), ("y", "grey wolf"), ("z", "blue"), ("w", "fox")]
    found = ranked_search.search(spark.createDataFrame(docs, "name string, text string"), spark.createDataFrame(queries, "item string, text string"), "name", "item")
    got = {q: [r["name"] for r in sorted(found.where(found["item"] == q).collect(), key=lambda r: r["rank"])] for q, _ in queries}
    assert got == {"x": ["a", "b", "c"], "y": [None], "z": ["c"], "w": ["a", "b", "c"]}
    none = spark.createDataFrame([], "name string, text string")
    assert ranked_search.search(none, spark.createDataFrame(queries, "item string, text string"), "name", "item").count() == 0
    assert ranked_search.search(none, none, "name", "name").count() == 0


def runs_by_force(words):
    """Every run by comparing the words at every lag; (start, length, smallest period)."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def test_periodic_runs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a " * 5, "a " * 6, " b " * 7, "x y " * 4000, "A a " * 9]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(5)):
            turn = [rng.randrange(1 + rng.randrange(6)) for _ in range(rng.randrange(1, 20))]
            words += [rng.randrange(40) for _ in range(rng.randrange(30))] + turn * rng.randrange(9) + turn[: rng.randrange(5)]
        texts.append(rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(map(str, words)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in periodic_runs.find(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = runs_by_force(words)
        assert [tuple(r) for r in row["runs"]] == runs
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.find(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    away = quality.held_out(labels["doc_id"])
    model = quality.fit_from(docs, labels.where(~away), "quality", metadata=["n_chars"])
    rows = quality.score(docs, model).join(labels.where(away), "doc_id").select("quality_score", "quality").collect()
    assert np.mean([(r["quality_score"] >= 0.5) == r["quality"] for r in rows]) > 0.93


def test_pairs_of_features_by_the_sum_of_squares():
    rng = np.random.default_rng(1)
    x = quality.Features(rng.integers(0, quality.TABLE, 12, np.int32), rng.random(12, np.float32), np.array([0, 5, 5, 12]), rng.random((3, 2), np.float32))
    size = quality.TABLE + 2
    model = quality.QualityModel((), np.array([0.3]), rng.normal(size=size), rng.normal(size=(size, quality.RANK)), np.zeros(2), np.ones(2))
    for row, raw in enumerate(model.sums(x, x.dense)[0]):
        at = [*x.words[x.first[row] : x.first[row + 1]], quality.TABLE, quality.TABLE + 1]
        value = [*x.values[x.first[row] : x.first[row + 1]], *x.dense[row]]
        pairs = sum(model.vectors[at[i]] @ model.vectors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
        assert np.isclose(raw, 0.3 + np.dot(model.weights[at], value) + pairs)


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", 3.0, None), (3, "fine words", float("nan"), "y")], "doc_id long, text string, size double, quality_score string")
    none = spark.createDataFrame([], "doc_id long, good int")
    for labels in (none, spark.createDataFrame([(3, 1), (None, 0), (2, None)], "doc_id long, good int")):
        model = quality.fit_from(docs, labels, "good", metadata=["size"])
        assert all(0 <= r["quality_score"] <= 1 for r in quality.score(docs, model).collect())
        assert quality.score(docs.limit(0), model).count() == 0
