"""Reports over discovery, staging and the mart: step counts, history, overlap and mix.

Windows here are partitioned by an entity and ordered by run; the inputs hold at most one row per
run and entity, so each window partition is bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipmart.operators.discovery import MIN_SUBSCRIBERS, TOP_K, channel_deciders, search_hits, topic_list, unique_responses
from clipmart.operators.mart import Mart
from clipmart.operators.merge import first_batch


def _counted(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def topic_batch_summary(
    in_scope: DataFrame, scope: DataFrame, after: DataFrame, top: DataFrame, gated: DataFrame
) -> DataFrame:
    """Per chosen in-scope answer, rows kept by each discovery step and distinct gated channels."""
    keys = ["batch_id", "query"]
    out = in_scope.select(*keys)
    for df, name in ((scope, "in_scope"), (after, "after_watermark"), (top, "top"), (gated, "gated")):
        out = out.join(_counted(df, keys, name), keys, "left")
    ch = gated.groupBy(*keys).agg(F.countDistinct("channel_id").alias("channels"))
    out = out.join(ch, keys, "left")
    cols = ["in_scope", "after_watermark", "top", "gated", "channels"]
    return out.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def gate_pass_rate(top: DataFrame, gated: DataFrame) -> DataFrame:
    """Per topic over all runs: top hits, those kept by the gate, and the share kept."""
    t = _counted(top, ["query"], "top")
    g = _counted(gated, ["query"], "gated")
    out = t.join(g, "query", "left").select("query", "top", F.coalesce("gated", F.lit(0)).cast("long").alias("gated"))
    return out.withColumn("pass_rate", F.col("gated") / F.col("top"))


def late_hits_report(scope: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Per run with in-scope hits: hits before the watermark, unreadable times, and kept hits."""
    j = scope.join(F.broadcast(watermarks.select("batch_id", "watermark")), "batch_id", "left")
    has_wm = F.col("watermark").isNotNull()
    late = has_wm & F.col("published_at").isNotNull() & (F.date_trunc("second", "published_at") < F.col("watermark"))
    unreadable = has_wm & F.col("published_at").isNull()
    return j.groupBy("batch_id").agg(
        F.count_if(late).alias("late"),
        F.count_if(unreadable).alias("unreadable"),
        F.count_if(~late & ~unreadable).alias("kept"),
    )


def rank_history(scope: DataFrame) -> DataFrame:
    """A video's best rank under a topic per run, with its rank in the latest earlier run."""
    best = scope.groupBy("query", "video_id", "batch_id").agg(F.min("rank").alias("rank"))
    w = Window.partitionBy("query", "video_id").orderBy("batch_id")
    return best.withColumn("prev_rank", F.lag("rank").over(w))


def topic_overlap(pairs: DataFrame) -> DataFrame:
    """Pairs of topic texts that share videos, with the shared count and Jaccard similarity.

    The co-occurrence join on ``video_id`` emits one row per shared video and pair, which is the
    output's own size; AQE splits a video that many topics share across tasks, and the per-pair
    counts are pre-aggregated before their shuffle.
    """
    links = pairs.select("query", "video_id").distinct()
    sizes = links.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    a = links.select(F.col("query").alias("query_a"), "video_id")
    b = links.select(F.col("query").alias("query_b"), "video_id")
    shared = a.join(b, "video_id").where(F.col("query_a") < F.col("query_b")).groupBy("query_a", "query_b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    sa = sizes.select(F.col("query").alias("query_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("query").alias("query_b"), F.col("n").alias("nb"))
    out = shared.join(sa, "query_a").join(sb, "query_b")
    return out.select(
        "query_a", "query_b", "shared", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")
    )


def channel_title_history(staged_channels: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions of each channel's title and description across runs (slowly changing, type 2).

    A version starts when title or description differ (NULL-safe) from the channel's previous
    staged row. ``valid_to_batch`` is the last landed run before the next version; ``runs`` lists
    the landed runs (one row per run, so the ordered window over it is bounded by the run count).
    """
    w = Window.partitionBy("channel_id").orderBy("batch_id")
    rows = staged_channels.select("channel_id", "batch_id", "channel_title", "channel_description")
    same = F.col("channel_title").eqNullSafe(F.lag("channel_title").over(w)) & F.col("channel_description").eqNullSafe(
        F.lag("channel_description").over(w)
    )
    starts = rows.withColumn("_start", F.when(F.lag("batch_id").over(w).isNull() | ~same, 1).otherwise(0))
    versions = starts.where(F.col("_start") == 1).select(
        "channel_id", F.col("batch_id").alias("valid_from_batch"), "channel_title", "channel_description"
    )
    wv = Window.partitionBy("channel_id").orderBy("valid_from_batch")
    versions = versions.withColumn("_next", F.lead("valid_from_batch").over(wv))
    prev_run = runs.select("batch_id").distinct().select(
        F.col("batch_id").alias("_next"), F.lag("batch_id").over(Window.orderBy("batch_id")).alias("valid_to_batch")
    )
    out = versions.join(F.broadcast(prev_run), "_next", "left")
    return out.select(
        "channel_id",
        "valid_from_batch",
        F.when(F.col("_next").isNotNull(), F.col("valid_to_batch")).alias("valid_to_batch"),
        "channel_title",
        "channel_description",
        F.col("_next").isNull().alias("is_current"),
    )


def channel_split(staged_channels: DataFrame) -> DataFrame:
    """Each run's staged channels marked 'existing' when an earlier run staged them, else 'new'."""
    first = first_batch(staged_channels, "channel_id")
    j = staged_channels.select("batch_id", "channel_id").join(first, "channel_id")
    status = F.when(F.col("first_batch") < F.col("batch_id"), F.lit("existing")).otherwise(F.lit("new"))
    return j.select("batch_id", "channel_id", status.alias("status"))


def first_seen(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the first run that had it (one row per key, at that run)."""
    return df.groupBy(*keys).agg(F.min("batch_id").alias("batch_id")).select("batch_id", *keys)


def video_view_growth(snapshots: DataFrame) -> DataFrame:
    """Change in views between a video's consecutive snapshots, with the hours between them."""
    w = Window.partitionBy("video_id").orderBy("batch_id")
    s = snapshots.select(
        "video_id",
        "batch_id",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        (F.col("viewcount") - F.lag("viewcount").over(w)).alias("view_gain"),
        ((F.unix_micros("fetched_at") - F.lag(F.unix_micros("fetched_at")).over(w)) / F.lit(3.6e9)).alias("hours"),
    )
    return s.where(F.col("prev_batch_id").isNotNull())


def trending_videos(growth: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the ``k`` largest view gains, ties by video ID (a window group limit)."""
    w = Window.partitionBy("batch_id").orderBy(F.col("view_gain").desc(), F.col("video_id").asc())
    return (
        growth.select("batch_id", "video_id", "view_gain")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("batch_id", "position", "video_id", "view_gain")
    )


def channel_reach(staged_videos: DataFrame, pairs: DataFrame, latest_channels: DataFrame) -> DataFrame:
    """Per channel of staged videos: distinct videos, linked topic texts and runs, latest subscribers."""
    sv = staged_videos.select("channel_id", "video_id", "batch_id")
    base = sv.groupBy("channel_id").agg(F.countDistinct("video_id").alias("videos"), F.countDistinct("batch_id").alias("runs"))
    cv = sv.select("channel_id", "video_id").distinct()
    links = pairs.select("query", "video_id").distinct()
    topics = cv.join(links, "video_id").groupBy("channel_id").agg(F.countDistinct("query").alias("topics"))
    subs = latest_channels.select("channel_id", "subscriber_count")
    out = base.join(topics, "channel_id", "left").join(subs, "channel_id", "left")
    return out.select(
        "channel_id", "videos", F.coalesce("topics", F.lit(0)).cast("long").alias("topics"), "runs", "subscriber_count"
    )


def details_by_id(wanted: DataFrame, videos: DataFrame) -> DataFrame:
    """For each video to fetch in a run, how many distinct landed rows of that run hold it."""
    landed = videos.where(F.col("id").isNotNull()).groupBy("batch_id", F.col("id").alias("video_id")).agg(
        F.countDistinct("response_id").alias("rows")
    )
    j = wanted.select("batch_id", "video_id").join(landed, ["batch_id", "video_id"], "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return j.select("batch_id", "video_id", (rows > 0).alias("found"), rows.alias("rows"))


def duplicate_responses(search: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """(source, run, natural key) landed more than once, with identical copies told apart."""

    def one(df: DataFrame, source: str, key: str) -> DataFrame:
        g = df.where(F.col(key).isNotNull()).groupBy("batch_id", F.col(key).alias("natural_key")).agg(
            F.count(F.lit(1)).alias("landed_rows"), F.countDistinct("response_id").alias("distinct_responses")
        )
        return g.where(F.col("landed_rows") > 1).select(
            F.lit(source).alias("source"),
            "batch_id",
            "natural_key",
            "landed_rows",
            "distinct_responses",
            (F.col("landed_rows") - F.col("distinct_responses")).alias("identical_copies"),
        )

    return one(search, "search", "query").unionByName(one(videos, "videos", "id")).unionByName(one(channels, "channels", "id"))


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("batch_id", "source", "reason").agg(F.count(F.lit(1)).alias("rows"))


# ---- reports over the mart -------------------------------------------------------------------


def topic_videos(dim_query: DataFrame, bridge: DataFrame) -> DataFrame:
    return bridge.join(dim_query, "query_id").select("query_text", "video_id")


def views_by_topic_year(dim_query: DataFrame, bridge: DataFrame, fact_video: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Videos and total first-seen views per topic and publication year, through the mart's keys."""
    f = fact_video.join(dim_date.select("date_id", "year"), "date_id").select("video_id", "year", "viewcount")
    j = topic_videos(dim_query, bridge).join(f, "video_id")
    return j.groupBy("query_text", "year").agg(
        F.countDistinct("video_id").alias("videos"), F.sum("viewcount").cast("long").alias("total_views")
    )


def tag_counts_per_topic(dim_query: DataFrame, bridge: DataFrame, dim_video: DataFrame) -> DataFrame:
    """Per topic and tag, how many of the topic's videos carry the tag (repeats in a video once)."""
    tags = dim_video.select("video_id", F.explode(F.array_distinct("tags")).alias("tag"))
    j = topic_videos(dim_query, bridge).join(tags, "video_id")
    return j.groupBy("query_text", "tag").agg(F.countDistinct("video_id").alias("videos"))


def language_mix_per_topic(dim_query: DataFrame, bridge: DataFrame, dim_video: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Share of each default audio language (NULL as one) among a topic's linked videos."""
    v = dim_video.select("video_id", "lang_id").join(dim_language.select("lang_id", "default_audio_language"), "lang_id", "left")
    j = topic_videos(dim_query, bridge).join(v, "video_id")
    per = j.groupBy("query_text", "default_audio_language").agg(F.countDistinct("video_id").alias("videos"))
    totals = j.groupBy("query_text").agg(F.countDistinct("video_id").alias("_all"))
    return per.join(totals, "query_text").select(
        "query_text", "default_audio_language", "videos", (F.col("videos") / F.col("_all")).alias("share")
    )


DURATION_BANDS = [
    ("under_1m", None, 60),
    ("1m_4m", 60, 240),
    ("4m_20m", 240, 1200),
    ("20m_60m", 1200, 3600),
    ("60m_plus", 3600, None),
]


def duration_bands(dim_video: DataFrame) -> DataFrame:
    """Videos of the video dimension per length band, with their total hours."""
    s = F.col("_s")
    band = None
    for name, lo, hi in DURATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (s >= lo)
        if hi is not None:
            cond = cond & (s < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    v = dim_video.where(F.col("video_duration").isNotNull()).select(
        F.expr("cast(extract(second from video_duration) as double) + 60 * extract(minute from video_duration)"
               " + 3600 * extract(hour from video_duration) + 86400 * extract(day from video_duration)").alias("_s")
    )
    return v.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("videos"), (F.sum("_s") / 3600.0).alias("total_hours"))


def described_facts(mart: Mart) -> DataFrame:
    """Each video fact with title, language, channel title and publication day through the mart's keys, and its topics."""
    topics = mart["dim_video_query"].groupBy("video_id").agg(F.count(F.lit(1)).alias("topics"))
    j = (
        mart.public("fact_video_stat")
        .join(mart["dim_video"].select("video_id", "video_title", "lang_id"), "video_id", "left")
        .join(mart.public("dim_language"), "lang_id", "left")
        .join(mart["dim_channel"].select("channel_id", "channel_title"), "channel_id", "left")
        .join(mart["dim_date"].select("date_id", "date"), "date_id", "left")
        .join(topics, "video_id", "left")
    )
    return j.select(
        "video_id", "video_title", "default_audio_language", "channel_title", "date", "viewcount", "likecount", "commentcount",
        F.coalesce("topics", F.lit(0)).cast("long").alias("topics"),
    )


# ---- reports over discovery and staging --------------------------------------------------------


def hit_outcomes(
    search: DataFrame, topics: DataFrame, watermarks: DataFrame, channels: DataFrame, videos: DataFrame, staged_videos: DataFrame, facts: DataFrame
) -> DataFrame:
    """Every search hit with the step of discovery, staging or loading that dropped it, or ``loaded``.

    Hits are flattened once and carry their marks through the steps, so each has one outcome. Windows hold the answers of
    one run and topic.
    """
    answer = Window.partitionBy("batch_id", "query")
    asked = F.struct("requested_at", "response_id")
    answers = unique_responses(search.select("response_id", "batch_id", "query", "requested_at", "type", "event_type"))
    answers = answers.withColumn("_chosen", asked == F.max(asked).over(answer))
    answers = answers.join(topic_list(topics).withColumn("_topic", F.lit(True)), "query", "left")
    scoped = F.col("_chosen") & (F.col("type") == "video") & (F.col("event_type") == "completed") & F.col("_topic").isNotNull()
    scope = answers.select("response_id", F.coalesce(scoped, F.lit(False)).alias("_scope"))
    hits = search_hits(search).join(scope, "response_id")
    hits = hits.withColumn("_scope", F.coalesce(F.col("_scope") & (F.col("kind") == "video") & F.col("video_id").isNotNull(), F.lit(False)))
    hits = hits.join(F.broadcast(watermarks.select("batch_id", "watermark")), "batch_id", "left")  # a row for each run
    timely = F.col("watermark").isNull() | F.coalesce(F.date_trunc("second", F.col("published_at")) >= F.col("watermark"), F.lit(False))
    hits = hits.withColumn("_timely", F.col("_scope") & timely)
    place = F.row_number().over(Window.partitionBy("batch_id", "query", "_timely").orderBy("rank", "response_id"))
    hits = hits.withColumn("_top", F.col("_timely") & (place <= TOP_K))

    passing = channel_deciders(channels).where(F.col("subscriber_count") >= MIN_SUBSCRIBERS).select("batch_id", "channel_id", F.lit(True).alias("_passes"))
    details = videos.select("batch_id", F.col("id").alias("video_id")).distinct().withColumn("_details", F.lit(True))
    staged = staged_videos.select("batch_id", "video_id", F.lit(True).alias("_staged"))
    loaded = facts.select("video_id", F.lit(True).alias("_fact"))
    hits = hits.join(passing, ["batch_id", "channel_id"], "left").join(details, ["batch_id", "video_id"], "left")
    hits = hits.join(staged, ["batch_id", "video_id"], "left").join(loaded, "video_id", "left")
    outcome = (
        F.when(~F.col("_scope"), "out_of_scope").when(~F.col("_timely"), "before_watermark").when(~F.col("_top"), "below_top")
        .when(F.col("_passes").isNull(), "failed_gate").when(F.col("_details").isNull(), "no_details").when(F.col("_staged").isNull(), "rejected")
        .when(F.col("_fact").isNull(), "no_fact").otherwise("loaded")
    )
    return hits.select("response_id", "rank", "batch_id", "query", "video_id", outcome.alias("outcome"))


def new_releases(pairs: DataFrame, staged_videos: DataFrame, staged_channels: DataFrame) -> DataFrame:
    """Per topic, the videos that a run both linked and staged for the first time, with that run's details."""
    found = pairs.join(staged_videos.select("batch_id", "video_id"), ["batch_id", "video_id"])
    first = found.groupBy("query", "video_id").agg(F.min("batch_id").alias("batch_id"))
    titles = staged_channels.select("batch_id", "channel_id", "channel_title")
    rows = first.join(staged_videos, ["batch_id", "video_id"]).join(titles, ["batch_id", "channel_id"], "left")
    return rows.select("batch_id", "query", "video_id", "video_title", "channel_title", "published_at", "video_duration", "viewcount")


def topic_retention(videos_by_topic: DataFrame, scope_hits: DataFrame) -> DataFrame:
    """Share of a topic's surviving videos that its next answer lists again, per run and topic."""
    later = F.lead("batch_id").over(Window.partitionBy("query").orderBy("batch_id"))
    rows = videos_by_topic.select("query", "batch_id", later.alias("next_batch_id"), "video_ids")
    rows = rows.where(F.col("next_batch_id").isNotNull() & (F.size("video_ids") > 0))
    listed = scope_hits.select("query", F.col("batch_id").alias("next_batch_id"), "video_id").distinct().withColumn("_kept", F.lit(1))
    each = rows.select("query", "batch_id", "next_batch_id", F.explode("video_ids").alias("video_id")).join(listed, ["query", "next_batch_id", "video_id"], "left")
    return each.groupBy("query", "batch_id", "next_batch_id").agg(F.count(F.lit(1)).alias("surviving"), F.count("_kept").alias("kept")).withColumn(
        "retention", F.col("kept") / F.col("surviving")
    )


def subscriber_growth(snapshots: DataFrame) -> DataFrame:
    """Change in a channel's subscribers between consecutive snapshots, with the hours between them."""
    w = Window.partitionBy("channel_id").orderBy("batch_id")
    s = snapshots.select(
        "channel_id", "batch_id", F.lag("batch_id").over(w).alias("prev_batch_id"),
        (F.col("subscriber_count") - F.lag("subscriber_count").over(w)).alias("subscriber_gain"),
        ((F.unix_micros("fetched_at") - F.lag(F.unix_micros("fetched_at")).over(w)) / F.lit(3.6e9)).alias("hours"),
    )
    return s.where(F.col("prev_batch_id").isNotNull())


def topic_views_timeline(snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Per topic and run, how many of its videos were observed so far and the sum of their latest known views.

    Each snapshot adds its video's change since the one before, so the state after a run is a running total over one row
    for each topic and run. ``links`` holds ``query_text, video_id``.
    """
    w = Window.partitionBy("video_id").orderBy("batch_id")
    views = F.col("viewcount").cast("decimal(38,0)")
    steps = snapshots.select(
        "video_id", "batch_id", (views - F.coalesce(F.lag(views).over(w), F.lit(0))).alias("views"), F.lag(F.lit(1)).over(w).isNull().cast("int").alias("videos")
    )
    per_run = links.join(steps, "video_id").groupBy("query_text", "batch_id").agg(F.sum("videos").alias("videos"), F.sum("views").alias("views"))
    runs = snapshots.select(F.col("batch_id").alias("run")).distinct()
    first = per_run.groupBy("query_text").agg(F.min("batch_id").alias("_first"))
    grid = first.join(F.broadcast(runs), F.col("run") >= F.col("_first")).select("query_text", F.col("run").alias("batch_id"))
    so_far = Window.partitionBy("query_text").orderBy("batch_id")
    full = grid.join(per_run, ["query_text", "batch_id"], "left")
    return full.select("query_text", "batch_id", F.sum("videos").over(so_far).alias("videos"), F.sum("views").over(so_far).cast("decimal(38,0)").alias("views"))
