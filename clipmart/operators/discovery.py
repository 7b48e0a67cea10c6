"""Discovery: which videos each run's topic searches found and kept.

The order of the steps changes the result and follows the request the service would have been
sent: scope and time filters are request parameters, so they run before the top-k cut; the
subscriber gate filters the response, so it runs after and a gated-out hit is not replaced.

    answers -> chosen answer per (run, topic) -> scope -> watermark -> top k -> subscriber gate
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipmart.functions import counter_cast, second_text, timestamp_convert
from clipmart.operators.merge import pick_per_key

MIN_SUBSCRIBERS = 1000
TOP_K = 5

HIT_COLUMNS = ["response_id", "rank", "batch_id", "query", "video_id", "channel_id", "published_at"]


def topic_list(topics: DataFrame) -> DataFrame:
    """Distinct non-NULL topic texts, exactly as configured (case and spaces count)."""
    return topics.select("query").where(F.col("query").isNotNull()).distinct()


def unique_responses(df: DataFrame) -> DataFrame:
    """One row per ``response_id``; rows sharing one are identical re-landings."""
    return df.dropDuplicates(["response_id"])


def without_titles(answers: DataFrame) -> DataFrame:
    """Answers with only those fields of each hit that discovery reads, so that less is shuffled."""

    def used(hit: Column) -> Column:
        snippet = F.struct(hit["snippet"]["channelId"].alias("channelId"), hit["snippet"]["publishedAt"].alias("publishedAt"))
        return F.struct(F.struct(hit["id"]["kind"].alias("kind"), hit["id"]["videoId"].alias("videoId")).alias("id"), snippet.alias("snippet"))

    return answers.withColumn("items", F.transform("items", used))


def flatten_hits(answers: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 1-based rank; no items gives no row."""
    exploded = answers.select(
        "response_id",
        "batch_id",
        "query",
        "requested_at",
        "type",
        "event_type",
        F.posexplode("items").alias("_pos", "_item"),
    )
    return exploded.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        "batch_id",
        "query",
        "requested_at",
        "type",
        "event_type",
        F.col("_item.id.kind").alias("kind"),
        F.col("_item.id.videoId").alias("video_id"),
        F.col("_item.snippet.channelId").alias("channel_id"),
        timestamp_convert(F.col("_item.snippet.publishedAt")).alias("published_at"),
    )


def search_hits(search: DataFrame) -> DataFrame:
    """Every landed answer flattened to hits, identical re-landings counted once."""
    return flatten_hits(unique_responses(without_titles(search)))


def chosen_answers(search: DataFrame) -> DataFrame:
    """Per (run, topic) the answer that counts: latest ``requested_at``, ties to larger ``response_id``.

    A retry after a stop replaces the earlier answer. Identical re-landings tie on both columns and
    are the same row, so no separate de-duplication pass is needed.
    """
    return pick_per_key(search, ["batch_id", "query"], ["requested_at", "response_id"], latest=True)


def in_scope_answers(search: DataFrame, topics: DataFrame) -> DataFrame:
    """Chosen answers for configured topics, of video results of completed events.

    Answers to other topics go first, so that less is shuffled.
    """
    asked = search.join(topic_list(topics), on="query", how="left_semi").select(*search.columns)
    return chosen_answers(without_titles(asked)).where((F.col("type") == "video") & (F.col("event_type") == "completed"))


def scope_hits(search: DataFrame, topics: DataFrame) -> DataFrame:
    """Hits of the in-scope answers that are videos with an ID."""
    hits = flatten_hits(in_scope_answers(search, topics))
    return hits.where((F.col("kind") == "video") & F.col("video_id").isNotNull()).select(*HIT_COLUMNS)


def run_watermarks(run_log: DataFrame, batches: DataFrame) -> DataFrame:
    """For each run, the latest start among logged runs with a smaller run number, cut to seconds.

    An as-of lookup written as one ordered pass: the log rows and the runs are unioned and a running
    maximum is taken, runs sorting before log rows of the same number so that a run never sees its
    own start. Both inputs hold one row per run, so the single ordered window is bounded by the
    number of runs; a run logged twice counts once.
    """
    log = run_log.select(F.col("run_id").alias("n"), F.lit(1).alias("_side"), F.col("start_date").alias("_start"))
    runs = batches.select(F.col("batch_id").alias("n"), F.lit(0).alias("_side"), F.lit(None).cast("timestamp").alias("_start"))
    w = Window.orderBy("n", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = log.unionByName(runs).withColumn("_wm", F.max("_start").over(w))
    wm = F.date_trunc("second", F.col("_wm"))
    return marked.where(F.col("_side") == 0).select(
        F.col("n").alias("batch_id"), wm.alias("watermark"), second_text(wm).alias("watermark_text")
    )


def after_watermark(hits: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Hits published at or after their run's watermark; a run without one keeps all its hits.

    ``watermarks`` holds one row per run, so broadcasting it is bounded by the number of runs.
    """
    joined = hits.join(F.broadcast(watermarks.select("batch_id", "watermark")), on="batch_id", how="left")
    keep = F.col("watermark").isNull() | (
        F.col("published_at").isNotNull() & (F.date_trunc("second", F.col("published_at")) >= F.col("watermark"))
    )
    return joined.where(keep).select(*HIT_COLUMNS, "watermark")


def top_hits(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per (run, topic) the ``k`` smallest ranks that remain, numbered 1..k as ``new_rank``.

    ``row_number() <= k`` is planned as a window group limit, which keeps only k rows per group in
    a partial step before the shuffle.
    """
    w = Window.partitionBy("batch_id", "query").orderBy("rank", "response_id")
    return hits.withColumn("new_rank", F.row_number().over(w)).where(F.col("new_rank") <= k)


def channel_deciders(channels: DataFrame) -> DataFrame:
    """Per (run, channel) the landed channel row that decides the gate, with its parsed subscriber count.

    The latest ``fetched_at`` wins, ties to the larger ``response_id``; copies are the same row.
    """
    slim = channels.select(
        "batch_id",
        F.col("id").alias("channel_id"),
        "fetched_at",
        "response_id",
        counter_cast(F.col("statistics.subscriberCount")).alias("subscriber_count"),
    )
    return pick_per_key(slim, ["batch_id", "channel_id"], ["fetched_at", "response_id"], latest=True)


def subscriber_gate(top: DataFrame, channels: DataFrame, min_subscribers: int = MIN_SUBSCRIBERS) -> DataFrame:
    """Keep a top hit only if its channel was found in the same run with enough subscribers."""
    deciders = channel_deciders(channels).where(F.col("subscriber_count") >= F.lit(min_subscribers))
    return top.join(deciders.select("batch_id", "channel_id", "subscriber_count"), on=["batch_id", "channel_id"], how="inner")


def query_pairs(gated: DataFrame) -> DataFrame:
    """Distinct (run, topic, video) links that survive discovery: the staged topic links."""
    return gated.select("batch_id", "query", "video_id").distinct()


def distinct_video_ids(gated: DataFrame) -> DataFrame:
    """Distinct videos to fetch per run, with the number of the run's topics listing each."""
    return gated.groupBy("batch_id", "video_id").agg(F.countDistinct("query").alias("topics"))


def videos_by_topic(in_scope: DataFrame, gated: DataFrame) -> DataFrame:
    """Per chosen in-scope answer, the surviving video IDs ordered by smallest rank; [] when none.

    Aggregating per (run, topic) is bounded by one answer's hits.
    """
    best = gated.groupBy("batch_id", "query", "video_id").agg(F.min("rank").alias("rank"))
    lists = best.groupBy("batch_id", "query").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "video_id"))), lambda x: x["video_id"]).alias("video_ids")
    )
    answers = in_scope.select("batch_id", "query")
    return answers.join(lists, on=["batch_id", "query"], how="left").select(
        "batch_id", "query", F.coalesce(F.col("video_ids"), F.array().cast("array<string>")).alias("video_ids")
    )
