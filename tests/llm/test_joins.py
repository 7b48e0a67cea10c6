"""Operators that compare documents with each other, against brute-force versions. All texts are made up for the tests."""

import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa

from clipmart.llm import cell_tables, components, line_dedup, ngram_join, passages, storage, vectors


def lowest_by_links(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (None, 3)]
    sound = [x for x in links if None not in x and x[0] != x[1]]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == lowest_by_links({i for x in sound for i in x}, sound)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(8)]
    texts = [None, "", "one", "One", "two words", "x " * 5000]
    for _ in range(250):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"n{rng.random()}"
        texts.append(" ".join(words[: rng.randrange(40, 61)]))
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    rows = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == lowest_by_links(range(len(texts)), links)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_only_sets_that_may_link_are_compared(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base[:n] + [f"n{rng.random()}" for _ in range(300 - n)]) for n in (300, 290, 275, 150, 100, 5)] + [" ".join(base[:230]), "one", ""]
    sets = [shingles(t) for t in texts]
    values, rows, sizes = ngram_join.shingle_sets(pa.array(texts))
    found = ngram_join.sketches(values, rows, sizes).to_pylist()
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]]
    assert all(ngram_join.least_difference(found[i], found[j]) <= len(sets[i] ^ sets[j]) for i, j in pairs)

    profile = spark.createDataFrame([(i, len(x), bytes(found[i])) for i, x in enumerate(sets)], "signature long, size long, sketch binary")
    kept = ngram_join._possible(spark.createDataFrame(pairs, "a long, b long"), profile)
    links = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert {tuple(r) for r in kept.collect()} == links and len(links) > 3


def test_repeated_lines(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    base = [[rng.choice(words) for _ in range(rng.randrange(1, 14))] for _ in range(40)]

    def edited():
        line, kind = list(rng.choice(base)), rng.random()
        at = rng.randrange(len(line))
        if kind < 0.3:
            line[at] = rng.choice(words)
        elif kind < 0.5:
            line.pop(at)
        elif kind < 0.7:
            line.insert(at, rng.choice(words))
        return " ".join(line)

    def near(a, b):
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        end = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
        return start + end >= max(len(a), len(b)) - 1

    texts = ["\n".join(edited() for _ in range(rng.randrange(6))) for _ in range(250)]
    kept, gone, want = {}, set(), set()
    for d, text in enumerate(texts):
        for n, line in enumerate(text.split("\n")):
            if not line:
                continue
            if line not in kept:
                split = line.split(" ")
                if len(split) >= 8 and any(near(split, k.split(" ")) for k in kept if k.count(" ") >= 7):
                    gone.add(line)
                kept[line] = (d, n)
            if line in gone or kept[line] != (d, n):
                want.add((d, n))
    docs = spark.createDataFrame([*enumerate(texts), (999, None), (998, ""), (997, "\n \n")], "doc_id long, text string")
    assert {(r["doc_id"], r["n"]) for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert {997, 998, 999} <= set(left)
    for d, text in enumerate(texts):
        rest = "\n".join(x for n, x in enumerate(text.split("\n")) if (d, n) not in want)
        assert left.get(d, "") == rest if rest or not text else d not in left


def test_repeated_passages(spark, monkeypatch):
    rng = random.Random(2)
    parts = [" ".join(rng.choice(["the", "of", "ént", "x", "\n", "ing"]) for _ in range(rng.randrange(30, 200))) for _ in range(10)]
    texts = [None, "", "a" * 3000, "ab" * 300, "a" * 199, "b" * 200, "b" * 200]
    for _ in range(200):
        text = ""
        for _ in range(rng.randrange(4)):
            part = rng.choice(parts)
            start = rng.randrange(len(part) // 2)
            text += part[start : rng.randrange(start, len(part))] + str(rng.random())
        texts.append(text)
    data = [(t or "").encode() for t in texts]
    strings = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if strings[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want.append((len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for together in (passages.MOST_TOGETHER, 3):
        monkeypatch.setattr(passages, "MOST_TOGETHER", together)
        rows = passages.without_repeats(docs).orderBy("doc_id").collect()
        assert [(r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in rows] == want


def test_near_embeddings(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(30, 16))
    made = [(centers[i % 30] + rng.normal(size=16) * 0.12 * (i % 3)).tolist() for i in range(600)]
    rows = [*made, None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    units = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    near = units @ units.T >= vectors.LEAST_COSINE
    np.fill_diagonal(near, False)
    want = lowest_by_links(range(len(rows)), np.argwhere(near).tolist())
    found = vectors.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    links = np.array([r["n_links"] for r in found])
    assert abs(links[:600] - near.sum(1)).sum() <= 0.02 * near.sum() and not links[600:].any()
    assert [r["component_id"] for r in found] == [want[i] for i in range(len(rows))]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_near_lines_without_spaces(spark):
    lines = ["今天的天气非常好我们去公园散步", "今天的天气非常好我们去海园散步", "สวัสดีครับยินดีต้อนรับ", "สวัสดีครับยินดีต้อนรบ", "新しいiPhone 15を昨日買いました", "新しいiPhone 16を昨日買いました", "天气好", "天气坏"]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()) == [1, 3, 5]


def test_components_of_stars_take_no_turns(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "saved", lambda df, name: written.append(name) or storage.saved(df, name))
    found = components.components(spark.createDataFrame([(1, 2), (1, 3), (7, 9)], "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)}
    assert len(written) == 1


def test_hashes_of_short_texts_take_little_memory():
    program = """
import tracemalloc
import pyarrow as pa
from clipmart.llm import ngram_join
texts = pa.array(["one two three four five six"])
tracemalloc.start()
ngram_join.shingle_sets(texts)
print(tracemalloc.get_traced_memory()[1])
"""
    assert int(subprocess.run([sys.executable, "-c", program], check=True, capture_output=True, text=True).stdout) < 1_000_000


def test_counts_stop_at_their_highest():
    table = np.zeros(8, np.uint16)
    cell_tables.count(table, np.array([1] * 70_000 + [2, 10], np.uint64))
    cell_tables.count(table, np.array([1, 2], np.uint64))
    assert table.tolist() == [0, 65535, 3, 0, 0, 0, 0, 0]


def test_suffixes_are_sorted_by_single_numbers(monkeypatch):
    rng = random.Random(8)
    parts = ["".join(rng.choice("abc") for _ in range(300)) for _ in range(4)]
    held = [rng.choice(parts)[rng.randrange(90) :] for _ in range(40)] + ["a", "", "ab"]
    text = np.frombuffer("".join(x + "\0" for x in held).encode(), np.uint8)
    breaks, by_two = text == 0, []
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: by_two.append(len(keys[0])) or lexsort(keys))
    order = passages.sort_suffixes(text, breaks)
    ends = np.flatnonzero(breaks)
    # each break is a number of its own, lower than all bytes
    whole = [(*(int(x) + 1000 for x in text[i : ends[e]]), int(e)) for i, e in enumerate(np.searchsorted(ends, np.arange(len(text))))]
    assert [whole[i][: passages.LENGTH] for i in order] == sorted(x[: passages.LENGTH] for x in whole)
    assert sum(by_two) <= 7 * len(held)  # only suffixes close to a break need a second key


def test_halves_of_lines_are_shuffled_once(spark, monkeypatch):
    plans = []

    def kept(df, name):
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # plans show reused shuffles before they run
        try:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        return storage.saved(df, name)

    monkeypatch.setattr(line_dedup, "saved", kept)
    texts = ["a b c d e f g h i\nshort", "a b c d e f g h j", "q"]
    rows = line_dedup.repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n"], r["near"]) for r in rows] == [(1, 0, True)]
    assert re.search(r"ReusedExchange \[[^]]*half", plans[0])


def test_only_frames_with_equal_parts_are_searched(monkeypatch):
    rng = np.random.default_rng(3)
    anchor, shared = rng.integers(97, 123, passages.ANCHOR, np.uint8).tobytes(), rng.integers(97, 123, 136, np.uint8).tobytes()

    def noise(size):
        return rng.integers(97, 123, size, np.uint8).tobytes()

    held = [noise(136) + anchor + noise(136) for _ in range(20)] + [noise(136) + anchor + shared for _ in range(2)]
    sizes, search = [], passages.repeated_starts
    monkeypatch.setattr(passages, "repeated_starts", lambda text, breaks: sizes.append(len(text)) or search(text, breaks))
    batch = pa.RecordBatch.from_pydict({"anchor": [1] * 22, "content": list(range(22)), "place": [136] * 22, "bytes": held})
    found = [r for b in passages._repeated_in_part([batch]) for r in b.to_pylist()]
    assert found == [{"content": i, "low": 136, "high": 137} for i in (20, 21)]
    assert sum(sizes) < 2 * (passages.LENGTH + passages.STEP + 1)
