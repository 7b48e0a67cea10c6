"""Reports without one reference statement: clusters, language guesses and heavy hitters."""

import random

from pyspark.sql import functions as F

from clipmart.operators import clusters
from clipmart.plans import catalog


def brute_force_clusters(pairs):
    parent = {q: q for q, _ in pairs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_video = {}
    for q, v in pairs:
        by_video.setdefault(v, []).append(q)
    for qs in by_video.values():
        for q in qs[1:]:
            a, b = find(qs[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for q in parent:
        groups.setdefault(find(q), set()).add(q)
    return {q: (min(g), len(g)) for g in groups.values() for q in g}


def test_topic_clusters_match_brute_force(spark):
    rng = random.Random(7)
    # A chain a-b-c-d through shared videos, a pair, singletons, case and space variants (made up).
    pairs = [("a", "v1"), ("b", "v1"), ("b", "v2"), ("c", "v2"), ("c", "v3"), ("d", "v3"), ("x", "v9"), ("y", "v9"),
             ("solo", "v5"), ("A", "v6"), ("a ", "v7")]
    pairs += [(f"t{rng.randint(0, 30)}", f"w{rng.randint(0, 40)}") for _ in range(120)]
    df = spark.createDataFrame([(1, q, v) for q, v in pairs], "batch_id long, query string, video_id string")
    got = {r["query"]: (r["cluster"], r["size"]) for r in clusters.topic_clusters(df).collect()}
    assert got == brute_force_clusters(pairs)


def test_topic_clusters_of_a_long_chain_have_a_plan_as_short_as_of_a_pair(spark):
    def found(topics):
        links = [(f"t{i:02d}", f"v{j}") for i in range(topics) for j in (i, i + 1)]
        return clusters.topic_clusters(spark.createDataFrame(links, "query string, video_id string"))

    pair, chain = found(2), found(40)
    assert {tuple(r) for r in chain.collect()} == {(f"t{i:02d}", "t00", 40) for i in range(40)}
    lines = [len(df._jdf.queryExecution().optimizedPlan().toString().splitlines()) for df in (pair, chain)]
    assert lines[0] == lines[1]


def test_language_guess_held_out_accuracy(spark, mid_dir):
    g = catalog.audio_language_guess(spark, mid_dir)
    assert g.where(F.col("predicted").isNull()).count() == 0
    r = g.where("held_out AND label IS NOT NULL").agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).first()
    assert r["acc"] >= 0.85


def test_quantiles_are_actual_values_near_rank(spark, small_dir):
    q = catalog.approx_view_quantiles_per_topic(spark, small_dir).collect()
    facts = catalog.load_fact_video_stat(spark, small_dir)
    links = catalog.load_bridge_video_query(spark, small_dir).join(catalog.load_dim_query(spark, small_dir), "query_id")
    views = {}
    for r in links.join(facts, "video_id").select("query_text", "viewcount").collect():
        views.setdefault(r["query_text"], []).append(r["viewcount"])
    import math

    for r in q:
        vs = sorted(views[r["query_text"]])
        n = len(vs)
        assert r["videos"] == n
        for p, col in ((0.5, "p50_views"), (0.9, "p90_views"), (0.99, "p99_views")):
            target = math.ceil(p * n)
            ok = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ok and min(abs(i - target) for i in ok) <= max(1, 0.01 * n)
