"""Frequent tag sets against counts of every combination. All tags are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from clipmart.operators.tag_sets import frequent_tag_sets
from clipmart.plans import catalog


def counted(rows, one_in, least):
    sets = Counter(c for tags in rows for kept in [sorted({t for t in tags or () if t is not None})] for n in range(2, len(kept) + 1) for c in combinations(kept, n))
    return {c: n for c, n in sets.items() if n >= least and one_in * n >= len(rows)}


def test_sets_equal_counted_combinations(spark):
    rng = random.Random(1)
    names = ["a", "A", " a", "", "é", "😀", "b", "c", None]
    rows = [None, [], ["a"], *([rng.choice(names) for _ in range(rng.randrange(8))] for _ in range(400))]
    videos = spark.createDataFrame([(r,) for r in rows], "tags array<string>")
    for one_in, least in ((100, 10), (10, 1), (3, 2)):
        found = frequent_tag_sets(videos, one_in, least).collect()
        assert {tuple(r["tags"]): r["videos"] for r in found} == counted(rows, one_in, least) and len(found) == len({tuple(r["tags"]) for r in found})
        assert all(r["size"] == len(r["tags"]) and r["share"] == r["videos"] / len(rows) for r in found)
    assert frequent_tag_sets(videos.limit(5)).count() == frequent_tag_sets(videos.limit(0)).count() == 0


def test_sets_of_the_mart(spark, small_dir):
    rows = [r["tags"] for r in catalog.load_dim_video(spark, small_dir).select("tags").collect()]
    found = catalog.frequent_tag_sets(spark, small_dir).collect()
    assert {tuple(r["tags"]): r["videos"] for r in found} == counted(rows, 100, 10)
