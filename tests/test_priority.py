"""The order of topics, judged pick by pick. All topics and videos are made up for the tests."""

import random

from clipmart.operators.priority import LEAST_GAIN, topic_search_priority
from clipmart.plans import catalog


def judge(rows, pairs):
    """Every pick's gain is counted anew and compared with that of all topics left."""
    videos = {}
    for query, video in pairs:
        if query is not None and video is not None:
            videos.setdefault(query, set()).add(video)
    every, found = set().union(*videos.values()), set()
    for position, row in enumerate(sorted(rows, key=lambda r: r["position"]), 1):
        most = max(len(v - found) for v in videos.values())
        gain = len(videos.pop(row["query"]) - found) if row["query"] in videos else 0
        found |= {v for q, v in pairs if q == row["query"] and v is not None}
        assert row["position"] == position and row["new_videos"] == gain >= max(1, LEAST_GAIN * most)
        assert row["found"] == len(found) and row["share"] == len(found) / len(every)
    assert found == every


def test_each_pick_is_nearly_the_best(spark):
    rng = random.Random(3)
    for topics, videos in ((40, 900), (5, 20)):
        pairs = [(f"t{min(rng.randrange(topics), rng.randrange(topics))}", f"v{int(videos * rng.random() ** 2)}") for _ in range(3 * videos)]
        pairs += [("T1", "v1"), ("t1 ", "v1"), ("", "alone"), (None, "v1"), ("t1", None), *pairs[:9]]
        judge(topic_search_priority(spark.createDataFrame(pairs, "query string, video_id string")).collect(), pairs)
    assert topic_search_priority(spark.createDataFrame([], "query string, video_id string")).count() == 0


def test_order_of_the_configured_topics(spark, small_dir):
    pairs = [(r["query"], r["video_id"]) for r in catalog.query_pairs_explode(spark, small_dir).collect()]
    judge(catalog.topic_search_priority(spark, small_dir).collect(), pairs)
