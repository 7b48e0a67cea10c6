"""Sets of tags that many videos carry together, found by Spark ML's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 100  # a set is carried by one of so many videos at least,
LEAST_VIDEOS = 10  # and by so many


def frequent_tag_sets(videos: DataFrame, one_in: int = LEAST_SHARE, least: int = LEAST_VIDEOS) -> DataFrame:
    """Every set of two or more tags that at least one in ``one_in`` videos, and ``least`` of them, carry in full: `tags` in
    ascending order, `size`, `videos` and `share`.

    Videos without tags count as videos. A tag counts once for each video, null tags never. Videos spread over tasks by
    their frequent tags, each with the tags that are more frequent still, so no task gets all of a common tag's rows at once.
    """
    total = videos.count()
    enough = max(least, -(-total // one_in))
    tags = videos.select(F.array_compact(F.array_distinct("tags")).alias("tags")).where(F.size("tags") > 1)
    carriers = tags.count()
    # The model counts sets among the rows it is given and rounds their least number up.
    share = min(1.0, (enough - 0.5) / max(carriers, 1))
    sets = FPGrowth(itemsCol="tags", minSupport=share).fit(tags).freqItemsets
    found = sets.where((F.size("items") > 1) & (F.col("freq") >= enough))
    return found.select(
        F.array_sort("items").alias("tags"), F.size("items").alias("size"), F.col("freq").alias("videos"), (F.col("freq") / F.lit(max(total, 1))).alias("share")
    )
