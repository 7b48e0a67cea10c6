"""An order of the topics in which the first few already find most videos, for a search quota too small for all of them.

A topic's gain is the number of its videos that no topic before it finds. Gains only shrink as topics are picked, so one
count of them bounds all later ones from above, and many topics can be picked from the same count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_GAIN = 0.8  # of each pick, against the largest gain any topic left would have


def _picks(groups: DataFrame, found: list[str]) -> list[str]:
    """The next topics to pick, in order, when those in ``found`` are picked already; none if these find every video.

    Topics are tried by falling gain. Each one's gain after all tried before it is counted exactly and is the least it can
    have; the first topic passed over has the largest gain that is left.
    """
    left = groups if not found else groups.where(~F.arrays_overlap("topics", F.array(*map(F.lit, found))))
    rows = left.select("group", "videos", F.explode("topics").alias("query"))
    gains = rows.groupBy("query").agg(F.sum("videos").alias("gain"))
    first = rows.join(gains, "query").groupBy("group").agg(F.min(F.struct(-F.col("gain"), "query")).alias("by"), F.first("videos").alias("videos"))
    least = first.groupBy(F.col("by.query").alias("query")).agg(F.sum("videos").alias("least"))
    # One row for each topic that is searched for.
    tried = gains.join(least, "query", "left").orderBy(F.desc("gain"), "query").collect()
    picked, passed = [], 0
    for topic in tried:
        if (topic["least"] or 0) >= LEAST_GAIN * max(passed, topic["gain"]):
            picked.append(topic["query"])
        else:
            passed = passed or topic["gain"]
    return picked


def topic_search_priority(pairs: DataFrame) -> DataFrame:
    """The topics in the order to search them: `position`, `query`, `new_videos`, `found` up to there and its `share` of all.

    ``pairs`` holds ``query, video_id``; repeated pairs count once, and those without a topic or video not at all. Each
    pick's gain is at least LEAST_GAIN times the largest one possible then. Topics that add no video get no row. Videos with
    the same topics are counted as one group, so the picking works on few rows.
    """
    pairs = pairs.select("query", "video_id").where("query is not null and video_id is not null")
    topics = pairs.groupBy("video_id").agg(F.array_sort(F.collect_set("query")).alias("topics"))
    groups = topics.groupBy("topics").agg(F.count(F.lit(1)).alias("videos")).withColumn("group", F.monotonically_increasing_id()).checkpoint()
    order: list[str] = []
    while more := _picks(groups, order):
        order += more
    picked = pairs.sparkSession.createDataFrame(list(enumerate(order, 1)), "position long, query string")
    firsts = groups.select("group", "videos", F.explode("topics").alias("query")).join(picked, "query").groupBy("group").agg(F.min("position").alias("position"), F.first("videos").alias("videos"))
    gains = firsts.groupBy("position").agg(F.sum("videos").alias("new_videos"))
    every, so_far = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("position")  # one row for each topic
    out = picked.join(gains, "position").withColumn("found", F.sum("new_videos").over(so_far))
    return out.select("position", "query", "new_videos", "found", (F.col("found") / F.sum("new_videos").over(every)).alias("share"))
