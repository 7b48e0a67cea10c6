"""Named queries: each takes ``(spark, data_dir)``, reads the landed tables there and returns a DataFrame.

``data_dir`` holds ``run_log``, ``topics``, ``search_responses``, ``video_responses`` and
``channel_responses`` as ``<name>.parquet``. Queries that load the mart run the real jobs into a
fresh store under the session's shared checkpoint folder and read the tables back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.functions import counter_cast, description_truncate, duration_parse, duration_seconds, second_text, tags_state
from clipmart.functions import timestamp_convert
from clipmart.operators import clusters, discovery, forecast, language, mart, priority, reports, sketches, staging, tag_sets
from clipmart.operators.merge import pick_per_key
from clipmart.plans import jobs
from clipmart.plans.extract import extract
from clipmart.session import configure, work_dir
from clipmart.sources.landed import landed_batches, landed_state, read_landed
from clipmart.sources.store import MartStore


# Replayed stores of this process, by session, checkpoint folder, input folder and mode.
_STORES: dict[tuple, MartStore] = {}


class Context:
    """Lazily built inputs of one query call."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.landed = read_landed(spark, data_dir)

    @cached_property
    def ex(self):
        return extract(self.landed)

    @cached_property
    def store(self) -> MartStore:
        return self.build_store("first")

    def build_store(self, channel_facts: str) -> MartStore:
        """The mart replayed from every landed run: extraction, mart refresh and run log.

        The replay writes a store under the shared checkpoint folder once per session, input
        folder and mode; later queries of the session read the same committed mart until a landed
        table changes.
        """
        key = (id(self.spark), self.spark.conf.get("spark.checkpoint.dir", ""), self.data_dir, channel_facts, landed_state(self.spark, self.data_dir))
        store = _STORES.get(key)
        if store is None:
            store = MartStore(self.spark, work_dir(self.spark, "mart"), channel_facts=channel_facts)
            jobs.catch_up(self.spark, self.landed, store, jobs.history_runs(self.landed))
            _STORES[key] = store
        return store

    def mart(self, name: str) -> DataFrame:
        return self.store.public(name)


def _ctx(spark, data_dir) -> Context:
    return Context(spark, data_dir)


# ---- discovery -------------------------------------------------------------------------------


def topic_list(spark, data_dir):
    return discovery.topic_list(_ctx(spark, data_dir).landed.topics)


def search_hits_flatten(spark, data_dir):
    return discovery.search_hits(_ctx(spark, data_dir).landed.search)


def search_scope_filter(spark, data_dir):
    return _ctx(spark, data_dir).ex.scope_hits


def run_watermark(spark, data_dir):
    c = _ctx(spark, data_dir)
    return discovery.run_watermarks(c.landed.run_log, c.landed.search.select("batch_id").distinct())


def published_after_filter(spark, data_dir):
    return _ctx(spark, data_dir).ex.after_watermark


def top_hits_per_topic(spark, data_dir):
    t = _ctx(spark, data_dir).ex.top_hits
    return t.select("response_id", "rank", "new_rank", "batch_id", "query", "video_id", "channel_id", "published_at")


def subscriber_gate(spark, data_dir):
    g = _ctx(spark, data_dir).ex.gated
    return g.select("response_id", "rank", "batch_id", "query", "video_id", "channel_id", "subscriber_count")


def query_pairs_explode(spark, data_dir):
    return _ctx(spark, data_dir).ex.pairs


def topic_search_priority(spark, data_dir):
    """The order in which to search the topics when the quota doesn't last for all."""
    return priority.topic_search_priority(_ctx(spark, data_dir).ex.pairs)


def distinct_video_ids(spark, data_dir):
    return _ctx(spark, data_dir).ex.wanted_videos


def videos_by_topic(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return discovery.videos_by_topic(ex.in_scope_answers, ex.gated)


def topic_batch_summary(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return reports.topic_batch_summary(ex.in_scope_answers, ex.scope_hits, ex.after_watermark, ex.top_hits, ex.gated)


def gate_pass_rate(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return reports.gate_pass_rate(ex.top_hits, ex.gated)


def late_hits_report(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return reports.late_hits_report(ex.scope_hits, ex.watermarks)


def rank_history(spark, data_dir):
    return reports.rank_history(_ctx(spark, data_dir).ex.scope_hits)


def topic_overlap(spark, data_dir):
    return reports.topic_overlap(_ctx(spark, data_dir).ex.pairs)


def topic_clusters(spark, data_dir):
    return clusters.topic_clusters(_ctx(spark, data_dir).ex.pairs)


def approx_distinct_channels_per_topic(spark, data_dir):
    return sketches.distinct_channels_per_topic(_ctx(spark, data_dir).ex.scope_hits)


def approx_distinct_videos_per_batch(spark, data_dir):
    return sketches.distinct_videos_per_batch(_ctx(spark, data_dir).ex.scope_hits)


def approx_top_channels_by_hits(spark, data_dir):
    return sketches.top_channels_by_hits(_ctx(spark, data_dir).ex.scope_hits)


# ---- landed details and staging ----------------------------------------------------------------


def _of_videos(spark, data_dir, *columns):
    """Columns of each landed video response. Repeated landings are removed from these alone, so nothing else is shuffled."""
    return discovery.unique_responses(_ctx(spark, data_dir).landed.videos.select("response_id", *columns))


def videos_flatten(spark, data_dir):
    return staging.videos_flatten(_ctx(spark, data_dir).landed.videos)


def channels_flatten(spark, data_dir):
    return staging.channels_flatten(_ctx(spark, data_dir).landed.channels)


def staging_rejects(spark, data_dir):
    c = _ctx(spark, data_dir)
    return staging.staging_rejects(c.landed.videos, c.landed.channels)


def reject_counts_by_reason(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.reject_counts(staging.staging_rejects(c.landed.videos, c.landed.channels))


def description_truncate_query(spark, data_dir):
    d = F.col("snippet.description")
    return _of_videos(
        spark, data_dir, description_truncate(d, 250).alias("description"), F.length(d).cast("int").alias("original_chars")
    )


def counter_cast_query(spark, data_dir):
    st = F.col("statistics")
    return _of_videos(
        spark,
        data_dir,
        counter_cast(st["viewCount"]).alias("viewcount"),
        counter_cast(st["likeCount"]).alias("likecount"),
        counter_cast(st["commentCount"]).alias("commentcount"),
    )


def duration_parse_query(spark, data_dir):
    d = F.col("contentDetails.duration")
    return _of_videos(
        spark, data_dir, d.alias("duration_text"), duration_parse(d).alias("video_duration"), duration_seconds(d).alias("seconds")
    )


def timestamp_convert_query(spark, data_dir):
    c = _ctx(spark, data_dir)

    def one(df, source):
        t = F.col("snippet.publishedAt")
        ts = timestamp_convert(t)
        rows = df.select(
            F.lit(source).alias("source"), "response_id", t.alias("published_text"), ts.alias("published_at"),
            second_text(ts).alias("published_second_text"),
        )
        return discovery.unique_responses(rows)

    return one(c.landed.videos, "videos").unionByName(one(c.landed.channels, "channels"))


def tags_array(spark, data_dir):
    t = F.col("snippet.tags")
    return _of_videos(
        spark, data_dir, t.alias("tags"), tags_state(t).alias("tags_state"), F.size(t).cast("int").alias("tag_count")
    ).withColumn("tag_count", F.when(F.col("tags").isNotNull(), F.col("tag_count")))


def optional_field_defaults(spark, data_dir):
    return _of_videos(
        spark,
        data_dir,
        F.col("snippet.defaultAudioLanguage").alias("default_audio_language"),
        staging.comment_count(F.col("statistics")).alias("commentcount"),
        F.col("snippet.tags").alias("tags"),
    )


def stage_videos(spark, data_dir):
    return _ctx(spark, data_dir).ex.videos


def stage_channels(spark, data_dir):
    return _ctx(spark, data_dir).ex.channels


def distinct_channel_ids(spark, data_dir):
    return staging.distinct_channel_ids(_ctx(spark, data_dir).ex.videos)


def details_by_id(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.details_by_id(c.ex.wanted_videos, c.landed.videos)


def duplicate_responses(spark, data_dir):
    c = _ctx(spark, data_dir).landed
    return reports.duplicate_responses(c.search, c.videos, c.channels)


def video_stat_snapshots(spark, data_dir):
    return staging.video_snapshots(_ctx(spark, data_dir).landed.videos)


def channel_stat_snapshots(spark, data_dir):
    return staging.channel_snapshots(_ctx(spark, data_dir).landed.channels)


def video_view_growth(spark, data_dir):
    return reports.video_view_growth(staging.video_snapshots(_ctx(spark, data_dir).landed.videos))


def view_forecast(spark, data_dir, last_known_run=120):
    """What each later snapshot's views were forecast to be, beside what they were."""
    return forecast.forecast_views(staging.video_snapshots(_ctx(spark, data_dir).landed.videos, "published_at"), last_known_run)


def trending_videos_per_batch(spark, data_dir):
    growth = reports.video_view_growth(staging.video_snapshots(_ctx(spark, data_dir).landed.videos))
    return reports.trending_videos(growth, 10)


# ---- merge primitives over staging -------------------------------------------------------------


def channel_split(spark, data_dir):
    return reports.channel_split(_ctx(spark, data_dir).ex.channels)


def latest_channel_record(spark, data_dir):
    return mart.latest_channels(_ctx(spark, data_dir).ex.channels).select(
        "channel_id", "batch_id", "channel_title", "channel_description", "subscriber_count", "video_count", "published_at"
    )


def earliest_video_record(spark, data_dir):
    return mart.earliest_videos(_ctx(spark, data_dir).ex.videos).select(
        "video_id", "batch_id", "video_title", "default_audio_language", "channel_id", "published_at",
        "viewcount", "likecount", "commentcount",
    )


def first_seen_videos_per_batch(spark, data_dir):
    return reports.first_seen(_ctx(spark, data_dir).ex.videos, ["video_id"])


def absent_rows(spark, data_dir):
    return reports.first_seen(_ctx(spark, data_dir).ex.pairs, ["query", "video_id"]).select("batch_id", "query", "video_id")


def date_parts(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    ts = ex.videos.select("published_at").unionByName(ex.channels.select("published_at")).where(F.col("published_at").isNotNull())
    days = ts.select(F.to_date("published_at").alias("date")).distinct()
    from clipmart.functions import date_parts as parts

    return days.select(*parts(F.col("date").cast("timestamp")))


def distinct_languages(spark, data_dir):
    v = _ctx(spark, data_dir).ex.videos
    return v.groupBy("default_audio_language").agg(F.countDistinct("video_id").alias("videos"))


def distinct_topic_texts(spark, data_dir):
    p = _ctx(spark, data_dir).ex.pairs
    return p.groupBy("query").agg(F.min("batch_id").alias("first_batch"), F.countDistinct("video_id").alias("videos"))


def surrogate_keys(spark, data_dir):
    v = _ctx(spark, data_dir).ex.videos
    empty = spark.createDataFrame([], "lang_id int, default_audio_language string")
    return mart.new_languages(v, empty).select("default_audio_language", "lang_id", F.col(schemas.LOADED_BATCH).alias("added_batch"))


def channel_title_history(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.channel_title_history(c.ex.channels, landed_batches(c.landed))


def channel_reach(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return reports.channel_reach(ex.videos, ex.pairs, mart.latest_channels(ex.channels))


# ---- mart loaders (run the jobs into a store) ------------------------------------------------


def load_dim_channel(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_channel")


def load_dim_date(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_date")


def load_dim_date_channels(spark, data_dir):
    """The date dimension's rows keyed in the channel pass of the date load (channel creation days)."""
    c = _ctx(spark, data_dir)
    s = c.store
    return mart.channel_days(s.read_staging("channels"), s.read_staging("videos"), c.mart("dim_date"))


def distinct_members(spark, data_dir):
    """Distinct members of the language and topic dimensions with the run that first staged each."""
    ex = _ctx(spark, data_dir).ex
    langs = ex.videos.groupBy(F.col("default_audio_language").alias("member")).agg(F.min("batch_id").alias("first_batch"))
    topics = ex.pairs.groupBy(F.col("query").alias("member")).agg(F.min("batch_id").alias("first_batch"))
    return langs.select(F.lit("language").alias("dimension"), "member", "first_batch").unionByName(
        topics.select(F.lit("topic").alias("dimension"), "member", "first_batch")
    )


def load_dim_language(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_language")


def load_dim_query(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_query")


def load_dim_video(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_video")


def load_bridge_video_query(spark, data_dir):
    return _ctx(spark, data_dir).mart("dim_video_query")


def load_fact_video_stat(spark, data_dir):
    return _ctx(spark, data_dir).mart("fact_video_stat")


def load_fact_channel_stat(spark, data_dir):
    return _ctx(spark, data_dir).mart("fact_channel_stat")


def replace_channel_stat(spark, data_dir):
    return _ctx(spark, data_dir).build_store("replace").public("fact_channel_stat")


def language_lookup(spark, data_dir):
    c = _ctx(spark, data_dir)
    v = c.store.read_staging("videos").select("batch_id", "video_id", "default_audio_language")
    return mart.language_keys(v, c.mart("dim_language"))


def query_key_lookup(spark, data_dir):
    c = _ctx(spark, data_dir)
    return mart.topic_keys(c.store.read_staging("queries"), c.mart("dim_query")).select("batch_id", "query", "video_id", "query_id")


def video_date_lookup(spark, data_dir):
    c = _ctx(spark, data_dir)
    v = c.store.read_staging("videos").select("batch_id", "video_id", "published_at")
    return mart.date_keys(v, c.mart("dim_date"), "inner").select("batch_id", "video_id", F.to_date("published_at").alias("date"), "date_id")


def channel_date_lookup(spark, data_dir):
    c = _ctx(spark, data_dir)
    v = c.store.read_staging("channels").select("batch_id", "channel_id", "published_at")
    return mart.date_keys(v, c.mart("dim_date"), "left").select("batch_id", "channel_id", F.to_date("published_at").alias("date"), "date_id")


def constraint_violations(spark, data_dir):
    c = _ctx(spark, data_dir)
    from clipmart.operators.quality import constraint_violations as check

    return check(c.store.current(), c.landed.run_log)


def mart_views_by_topic_year(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.views_by_topic_year(c.mart("dim_query"), c.mart("dim_video_query"), c.mart("fact_video_stat"), c.mart("dim_date"))


def frequent_tag_sets(spark, data_dir):
    """Tags that many videos carry together: candidates for new search topics."""
    return tag_sets.frequent_tag_sets(load_dim_video(spark, data_dir))


def tag_counts_per_topic(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.tag_counts_per_topic(c.mart("dim_query"), c.mart("dim_video_query"), c.mart("dim_video"))


def language_mix_per_topic(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.language_mix_per_topic(c.mart("dim_query"), c.mart("dim_video_query"), c.mart("dim_video"), c.mart("dim_language"))


def duration_bands(spark, data_dir):
    return reports.duration_bands(_ctx(spark, data_dir).mart("dim_video"))


def approx_view_quantiles_per_topic(spark, data_dir):
    c = _ctx(spark, data_dir)
    return sketches.view_quantiles_per_topic(c.mart("fact_video_stat"), c.mart("dim_video_query"), c.mart("dim_query"))


def audio_language_guess(spark, data_dir):
    c = _ctx(spark, data_dir)
    return language.audio_language_guess(c.mart("dim_video"), c.mart("dim_language"))


def mart_rebuild_from_history(spark, data_dir):
    return reports.described_facts(_ctx(spark, data_dir).store.current())


def hit_outcomes(spark, data_dir):
    c = _ctx(spark, data_dir)
    return reports.hit_outcomes(
        c.landed.search, c.landed.topics, c.ex.watermarks, c.landed.channels, c.landed.videos,
        c.store.read_staging("videos"), c.mart("fact_video_stat"),
    )


def new_release_report(spark, data_dir):
    """Newly found videos of each topic; the report of a run is its partition of the written table."""
    s = _ctx(spark, data_dir).store
    rows = reports.new_releases(s.read_staging("queries"), s.read_staging("videos"), s.read_staging("channels"))
    folder = work_dir(spark, "releases")
    rows.hint("rebalance", F.col("batch_id")).write.partitionBy("batch_id").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def topic_retention(spark, data_dir):
    ex = _ctx(spark, data_dir).ex
    return reports.topic_retention(discovery.videos_by_topic(ex.in_scope_answers, ex.gated), ex.scope_hits)


def channel_subscriber_growth(spark, data_dir):
    return reports.subscriber_growth(staging.channel_snapshots(_ctx(spark, data_dir).landed.channels))


def topic_views_timeline(spark, data_dir):
    c = _ctx(spark, data_dir)
    links = reports.topic_videos(c.mart("dim_query"), c.mart("dim_video_query"))
    return reports.topic_views_timeline(staging.video_snapshots(c.landed.videos), links)


# ---- whole jobs ------------------------------------------------------------------------------


def extract_to_staging(spark, data_dir):
    c = _ctx(spark, data_dir)
    store = MartStore(spark, work_dir(spark, "staging"))
    jobs.extract_to_staging(spark, c.landed, store)
    return jobs.staging_counts(store, landed_batches(c.landed))


def mart_refresh(spark, data_dir):
    """Extract every landed run to staging, then refresh the mart for all of them with per-run counts."""
    c = _ctx(spark, data_dir)
    store = MartStore(spark, work_dir(spark, "mart"))
    jobs.extract_to_staging(spark, c.landed, store)
    report = jobs.mart_refresh(spark, store, runs=landed_batches(c.landed))
    return report.counts


def incremental_run(spark, data_dir):
    c = _ctx(spark, data_dir)
    store = MartStore(spark, work_dir(spark, "mart"))
    report = jobs.catch_up(spark, c.landed, store, jobs.history_runs(c.landed))
    ex = report.extraction
    runs = landed_batches(c.landed)
    wm = ex.watermarks
    staged_v = store.read_staging("videos")
    staged_c = store.read_staging("channels")

    def per_run(df, name):
        return df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))

    new_v = reports.first_seen(staged_v, ["video_id"])
    new_c = reports.first_seen(staged_c, ["channel_id"])
    out = runs.join(wm, "batch_id", "left")
    for df, name in (
        (ex.scope_hits, "in_scope"),
        (ex.after_watermark, "after_watermark"),
        (ex.gated, "gated"),
        (new_v, "new_videos"),
        (new_c, "new_channels"),
    ):
        out = out.join(per_run(df, name), "batch_id", "left")
    cols = ["in_scope", "after_watermark", "gated", "new_videos", "new_channels"]
    return out.select("batch_id", "watermark", *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in cols])


def resume_after_stop(spark, data_dir):
    """Replay the logged runs as they happened, then find and redo the runs that stopped."""
    c = _ctx(spark, data_dir)
    store = MartStore(spark, work_dir(spark, "mart"))
    completed = jobs.history_runs(c.landed).where(F.col("start_date").isNotNull())
    jobs.catch_up(spark, c.landed, store, completed)
    return jobs.resume_after_stop(spark, c.landed, store)


def staging_append(spark, data_dir):
    c = _ctx(spark, data_dir)
    store = MartStore(spark, work_dir(spark, "staging"))
    staged = c.ex.videos
    store.write_staging("videos", staged)
    last = staged.agg(F.max("batch_id")).first()[0]
    if last is not None:
        store.write_staging("videos", staged.where(F.col("batch_id") == F.lit(last)))
    return store.read_staging("videos").select(
        "batch_id", "video_id", "video_title", "default_audio_language", "viewcount", "commentcount", "video_duration", "tags"
    )


# ---- streaming -------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, str | None]]:
    """Where each response table lands: a folder of its own, or one file among those of other tables."""
    base = data_dir.rstrip("/")

    def source(name: str) -> tuple[str, str | None]:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
        return (f"{base}/{name}.parquet", None) if status.isDirectory() else (base, f"{name}.parquet")

    return {n: source(n) for n in ("search_responses", "video_responses", "channel_responses")}


def stream_responses_to_staging(spark, data_dir):
    from clipmart.streaming import streams

    configure(spark)
    root = work_dir(spark, "stream")
    store = MartStore(spark, f"{root}/store")
    streams.responses_to_staging(spark, lambda: read_landed(spark, data_dir), _stream_paths(spark, data_dir), store, f"{root}/_checkpoint")
    return store.read_staging("videos").select("batch_id", "video_id", "video_title", "channel_id", "viewcount", "likecount")


def stream_staging_to_mart(spark, data_dir):
    from clipmart.streaming import streams

    configure(spark)
    root = work_dir(spark, "stream")
    store = MartStore(spark, f"{root}/store")
    streams.responses_to_staging(spark, lambda: read_landed(spark, data_dir), _stream_paths(spark, data_dir), store, f"{root}/_checkpoint_extract")
    streams.staging_to_mart(spark, store, f"{root}/_checkpoint_load")
    return store.public("dim_channel")


def stream_hits_per_topic_hourly(spark, data_dir):
    from clipmart.streaming import streams

    root = work_dir(spark, "stream")
    streams.hits_per_topic_hourly(spark, _stream_paths(spark, data_dir)["search_responses"], f"{root}/hourly", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/hourly")


def stream_dedup_responses(spark, data_dir):
    from clipmart.streaming import streams

    root = work_dir(spark, "stream")
    streams.dedup_video_responses(spark, _stream_paths(spark, data_dir)["video_responses"], f"{root}/unique", f"{root}/_checkpoint")
    return streams.unique_responses(spark, f"{root}/unique").select("response_id", "batch_id", "fetched_at", "id")


# ---- relational storage ----------------------------------------------------------------------

DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def jdbc_roundtrip(spark, data_dir):
    """Stage the videos, write them and the channel dimension over JDBC, and read the videos back.

    The database here is an embedded in-memory Derby inside this Spark process (no server), which
    only a single-JVM session can see; on a cluster pass a shared database URL to ``jdbc``.
    """
    import uuid

    from clipmart.sources import jdbc

    c = _ctx(spark, data_dir)
    url = f"jdbc:derby:memory:clipmart_{uuid.uuid4().hex[:8]};create=true"
    staged = c.ex.videos
    jdbc.write_table(staged, url, "STAGING_VIDEOS", mode="overwrite", properties=DERBY_DRIVER)
    jdbc.write_table(mart.latest_channels(c.ex.channels).select("channel_id", "channel_title", "channel_description"),
                     url, "DIM_CHANNEL", mode="overwrite", properties=DERBY_DRIVER)
    bounds = staged.agg(F.min("batch_id"), F.max("batch_id")).first()
    return jdbc.read_table(
        spark, url, "STAGING_VIDEOS", schemas.STAGE_VIDEOS, "BATCH_ID", bounds[0], bounds[1], 8, DERBY_DRIVER
    )
