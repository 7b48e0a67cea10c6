"""Connected groups of topics that share videos, by label propagation over the graph of topics and hubs.

Videos whose smallest topic is the same are one hub: all of their topics belong together. So the links left to follow are
at most one for each two topics that meet, however many videos they share. Each round a hub takes the smallest label of its
topics and a topic the smallest label of its hubs; then every topic also takes the label of the topic its label names
(pointer jumping), which shortens long chains quickly. Labels start as the topic text, so a converged label is the smallest
text of the component. No topic-topic pairs are formed: every step is an aggregate over links. Rounds stop when no label
changes. Links and each round's labels are written to the shared checkpoint folder, so that no round's plan holds those of
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.session import written


def _round(links: DataFrame, labels: DataFrame) -> DataFrame:
    hub_label = links.join(labels, "query").groupBy("hub").agg(F.min("label").alias("hl"))
    proposed = links.join(hub_label, "hub").groupBy("query").agg(F.min("hl").alias("nl"))
    step = labels.join(proposed, "query", "left").select(
        "query", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
    )
    hop = step.select(F.col("query").alias("_q"), F.col("label").alias("_l"))
    jumped = step.join(hop, step["label"] == hop["_q"], "left")
    return jumped.select("query", "old", F.least("label", F.coalesce("_l", "label")).alias("label"))


def topic_clusters(pairs: DataFrame) -> DataFrame:
    """One row per topic text: the smallest text of its cluster and the cluster's size."""
    pairs = written(pairs.select("query", "video_id").distinct(), "topic-videos")
    hubs = pairs.groupBy("video_id").agg(F.min("query").alias("hub"))
    links = written(pairs.join(hubs, "video_id").select("query", "hub").distinct(), "topic-links")
    labels = pairs.select("query").distinct().withColumn("label", F.col("query"))
    while True:  # until no label changes
        now = written(_round(links, labels), "topic-labels")
        labels = now.select("query", "label")
        if now.where(F.col("label") != F.col("old")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("query", F.col("label").alias("cluster"), "size")
