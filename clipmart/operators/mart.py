"""Mart loaders: staged rows and the current mart to the rows each run adds.

Every loader is set-based over a *set* of runs and returns exactly what loading those runs one at
a time, in ascending order, would produce: each new row carries ``loaded_batch``, the run that adds
it, and new surrogate keys continue from the current maximum run by run. The daily job passes one
run; a backfill passes the whole history in one pass instead of hundreds of sequential jobs.

Loaders read the staged rows of the runs being applied and those that still wait for a parent: a
topic link or a video fact is added by the run that makes it loadable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.functions import date_parts
from clipmart.operators.merge import absent_rows, assign_keys, pick_per_key

LB = schemas.LOADED_BATCH


@dataclass
class Staged:
    """Staged rows of the runs being applied (with ``batch_id``)."""

    videos: DataFrame
    channels: DataFrame
    queries: DataFrame


@dataclass
class Mart:
    """Current mart tables, each with its ``loaded_batch`` storage column."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def public(self, name: str) -> DataFrame:
        """A table with its declared columns only."""
        return self.tables[name].select(*schemas.columns(schemas.MART[name]))


def empty_mart(spark: SparkSession) -> Mart:
    out = {}
    for name in schemas.MART_TABLES:
        schema = schemas.extended(schemas.MART[name], (LB, schemas.LONG))
        out[name] = spark.createDataFrame([], schema)
    return Mart(out)


def _max_key(dim: DataFrame, key: str) -> DataFrame:
    return dim.agg(F.max(key).alias("max_key"))


def _load_date(load_date) -> Column:
    return F.current_date() if load_date is None else F.lit(load_date).cast("date")


# ---- dimensions -----------------------------------------------------------------------------


def channel_versions(pending_channels: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Per channel and pending run, whether the run inserts it or changes its title or description.

    The channel's row in the current dimension is its version before the first pending run. The
    window is partitioned by channel and holds at most one row per run, so it is bounded by the
    number of runs however many videos a channel has.
    """
    before = current_dim.select(
        "channel_id", "channel_title", "channel_description", F.lit(None).cast("long").alias("batch_id")
    )
    rows = pending_channels.select("channel_id", "channel_title", "channel_description", "batch_id")
    w = Window.partitionBy("channel_id").orderBy(F.col("batch_id").asc_nulls_first())
    seq = before.unionByName(rows).select(
        "*",
        F.lag(F.lit(1)).over(w).alias("_had"),
        F.lag("channel_title").over(w).alias("_prev_title"),
        F.lag("channel_description").over(w).alias("_prev_desc"),
    )
    changed = ~(F.col("channel_title").eqNullSafe(F.col("_prev_title")) & F.col("channel_description").eqNullSafe(F.col("_prev_desc")))
    return seq.where(F.col("batch_id").isNotNull()).select(
        "channel_id",
        "channel_title",
        "channel_description",
        "batch_id",
        F.col("_had").isNull().alias("inserted"),
        (F.col("_had").isNotNull() & changed).alias("updated"),
    )


def changed_channels(pending_channels: DataFrame, current_dim: DataFrame) -> DataFrame:
    """SCD 1 upsert as a log: a row for each run that inserts a channel or changes its title or description.

    Staged NULLs overwrite too, and no channel is deleted. A channel's latest row is its row in the dimension.
    """
    changes = channel_versions(pending_channels, current_dim).where("inserted or updated")
    return changes.select("channel_id", "channel_title", "channel_description", F.col("batch_id").alias(LB))


def new_dates(staged_channels: DataFrame, staged_videos: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Unseen publication days with parts and keys: per run channel days first, then video days."""
    ch = staged_channels.where(F.col("published_at").isNotNull()).select(
        "batch_id", F.lit(0).alias("_grp"), F.to_date("published_at").alias("date")
    )
    vi = staged_videos.where(F.col("published_at").isNotNull()).select(
        "batch_id", F.lit(1).alias("_grp"), F.to_date("published_at").alias("date")
    )
    first = ch.unionByName(vi).groupBy("date").agg(F.min(F.struct("batch_id", "_grp")).alias("_first"))
    first = first.select("date", F.col("_first.batch_id").alias(LB), F.col("_first._grp").alias("_grp"))
    fresh = absent_rows(first, current_dim, "date")
    keyed = assign_keys(fresh, "date_id", LB, ["_grp", "date"], _max_key(current_dim, "date_id"))
    ts = F.col("date").cast("timestamp")
    return keyed.select("date_id", *date_parts(ts), LB)


def channel_days(staged_channels: DataFrame, staged_videos: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Rows of the date dimension that were added for a channel's creation day.

    In each run channel days are keyed before video days, so a day first staged in a run as a
    channel's creation day belongs to the channel pass of the date load.
    """
    ch = staged_channels.where(F.col("published_at").isNotNull()).select("batch_id", F.to_date("published_at").alias("date"))
    vi = staged_videos.where(F.col("published_at").isNotNull()).select("batch_id", F.to_date("published_at").alias("date"))
    first_ch = ch.groupBy("date").agg(F.min("batch_id").alias("_c"))
    first_vi = vi.groupBy("date").agg(F.min("batch_id").alias("_v"))
    days = first_ch.join(first_vi, "date", "left").where(F.col("_v").isNull() | (F.col("_c") <= F.col("_v"))).select("date")
    return dim_date.join(days, "date", "left_semi")


def new_languages(staged_videos: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Unseen default audio languages, NULL as one member, keyed per run in order, NULL first."""
    members = staged_videos.groupBy("default_audio_language").agg(F.min("batch_id").alias(LB))
    fresh = absent_rows(members, current_dim, "default_audio_language", null_safe=True)
    keyed = assign_keys(
        fresh, "lang_id", LB, [F.col("default_audio_language").asc_nulls_first()], _max_key(current_dim, "lang_id")
    )
    return keyed.select("lang_id", "default_audio_language", LB)


def new_queries(staged_queries: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Unseen topic texts of staged topic links, keyed per run in code point order."""
    members = staged_queries.groupBy(F.col("query").alias("query_text")).agg(F.min("batch_id").alias(LB))
    fresh = absent_rows(members, current_dim, "query_text")
    keyed = assign_keys(fresh, "query_id", LB, ["query_text"], _max_key(current_dim, "query_id"))
    return keyed.select("query_id", "query_text", LB)


def earliest_videos(staged_videos: DataFrame) -> DataFrame:
    """One staged row per video: the one of the first run that staged it."""
    return pick_per_key(staged_videos, "video_id", ["batch_id"], latest=False)


def latest_channels(staged_channels: DataFrame) -> DataFrame:
    """One staged row per channel: the one of the last run that staged it."""
    return pick_per_key(staged_channels, "channel_id", ["batch_id"], latest=True)


def earliest_channels(staged_channels: DataFrame) -> DataFrame:
    return pick_per_key(staged_channels, "channel_id", ["batch_id"], latest=False)


def language_keys(rows: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Attach ``lang_id`` by null-safe match on the language text (a NULL matches the NULL member)."""
    d = dim_language.select(F.col("default_audio_language").alias("_lang"), "lang_id")
    return rows.join(d, F.col("default_audio_language").eqNullSafe(F.col("_lang")), "left").drop("_lang")


def new_videos(staged_videos: DataFrame, current_dim: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Unseen videos from their earliest staged row with the language key; known ones never change."""
    details = staged_videos.select(
        "batch_id", "video_id", "video_title", "video_description", "default_audio_language", "video_duration", "tags"
    )
    fresh = earliest_videos(absent_rows(details, current_dim, "video_id"))
    with_lang = language_keys(fresh, dim_language)
    return with_lang.select(
        "video_id", "video_title", "video_description", "lang_id", "video_duration", "tags", F.col("batch_id").alias(LB)
    )


def topic_keys(staged_queries: DataFrame, dim_query: DataFrame) -> DataFrame:
    """Attach ``query_id`` by exact, case-sensitive text match; unmatched links drop out."""
    return staged_queries.join(dim_query.select(F.col("query_text").alias("query"), "query_id"), on="query", how="inner")


def new_links(staged_queries: DataFrame, dim_query: DataFrame, dim_video: DataFrame, current_bridge: DataFrame) -> DataFrame:
    """Unseen (video, topic) pairs whose video is in the video dimension, each once.

    A pair is added by the later of the run that first linked it and the run that loaded its video.
    """
    pairs = staged_queries.groupBy("query", "video_id").agg(F.min("batch_id").alias("_pair_batch"))
    keyed = topic_keys(pairs, dim_query)
    with_video = keyed.join(dim_video.select("video_id", F.col(LB).alias("_video_batch")), on="video_id", how="inner")
    fresh = absent_rows(with_video, current_bridge, ["video_id", "query_id"])
    return fresh.select("video_id", "query_id", F.greatest("_pair_batch", "_video_batch").alias(LB))


def date_keys(rows: DataFrame, dim_date: DataFrame, how: str) -> DataFrame:
    """Attach the ``date_id`` of each row's UTC publication day (inner drops, left keeps NULL)."""
    d = dim_date.select(F.col("date").alias("_day"), "date_id")
    return rows.join(d, F.to_date(F.col("published_at")) == F.col("_day"), how).drop("_day")


def new_video_facts(
    staged_videos: DataFrame,
    staged_channels: DataFrame,
    dim_date: DataFrame,
    current_fact: DataFrame,
    load_date=None,
) -> DataFrame:
    """First-seen counters of videos with no fact yet whose channel is in the channel dimension.

    A fact waits for its channel: it is added by the later of the video's first run and the
    channel's first run. Videos whose publication day has no date row drop out (inner match).
    """
    counters = staged_videos.select("batch_id", "video_id", "channel_id", "published_at", "viewcount", "likecount", "commentcount")
    first = earliest_videos(counters)
    channel_first = staged_channels.groupBy("channel_id").agg(F.min("batch_id").alias("_channel_batch"))
    ready = first.join(channel_first, on="channel_id", how="inner")
    fresh = absent_rows(ready, current_fact, "video_id")
    dated = date_keys(fresh, dim_date, "inner")
    return dated.select(
        "video_id",
        "channel_id",
        "date_id",
        "viewcount",
        "likecount",
        "commentcount",
        _load_date(load_date).alias("created_at"),
        F.greatest("batch_id", "_channel_batch").alias(LB),
    )


def new_channel_facts(staged_channels: DataFrame, dim_date: DataFrame, current_fact: DataFrame, load_date=None) -> DataFrame:
    """First-seen subscriber and video counts of channels with no fact yet; a missing day keeps NULL."""
    counters = staged_channels.select("batch_id", "channel_id", "published_at", "subscriber_count", "video_count")
    fresh = absent_rows(earliest_channels(counters), current_fact, "channel_id")
    dated = date_keys(fresh, dim_date, "left")
    return dated.select(
        "channel_id", "date_id", "subscriber_count", "video_count", _load_date(load_date).alias("created_at"), F.col("batch_id").alias(LB)
    )


def channel_fact_versions(staged_channels: DataFrame, dim_date: DataFrame, load_date=None) -> DataFrame:
    """Replace mode: each run's staged values of a channel replace its fact; the latest run's row counts."""
    return date_keys(staged_channels, dim_date, "left").select(
        "channel_id", "date_id", "subscriber_count", "video_count", _load_date(load_date).alias("created_at"), F.col("batch_id").alias(LB)
    )


# ---- rows that wait for a parent --------------------------------------------------------------


def waiting_links(staged_queries: DataFrame, dim_video: DataFrame) -> DataFrame:
    """First staging of each (topic, video) link that came before its video was loaded, or whose video still isn't."""
    first = staged_queries.groupBy("query", "video_id").agg(F.min("batch_id").alias("batch_id"))
    loaded = dim_video.select("video_id", F.col(LB).alias("_video_batch"))
    early = first.join(loaded, "video_id", "left").where(F.col("_video_batch").isNull() | (F.col("_video_batch") > F.col("batch_id")))
    return early.select("batch_id", "query", "video_id", F.col("batch_id").alias(LB))


def waiting_videos(staged_videos: DataFrame, channel_log: DataFrame) -> DataFrame:
    """Earliest staged row of each video that came before its channel was loaded, or whose channel still isn't."""
    loaded = channel_log.groupBy("channel_id").agg(F.min(LB).alias("_channel_batch"))
    early = earliest_videos(staged_videos.select("batch_id", "video_id", "channel_id")).join(loaded, "channel_id", "left")
    early = early.where(F.col("_channel_batch").isNull() | (F.col("_channel_batch") > F.col("batch_id"))).select("batch_id", "video_id")
    # Few videos wait, so only they are looked up with their details.
    rows = staged_videos.join(early, ["batch_id", "video_id"], "left_semi")
    return rows.select(*staged_videos.columns, F.col("batch_id").alias(LB))


def add_days(rows: DataFrame, dim_date: DataFrame, batch: int) -> DataFrame:
    """Days of ``published_at`` in any rows that the date dimension lacks, keyed on from its largest key in order."""
    days = rows.where(F.col("published_at").isNotNull()).select(F.to_date("published_at").alias("date")).distinct()
    fresh = absent_rows(days, dim_date, "date").withColumn(LB, F.lit(batch).cast("long"))
    keyed = assign_keys(fresh, "date_id", LB, ["date"], _max_key(dim_date, "date_id"))
    return keyed.select("date_id", *date_parts(F.col("date").cast("timestamp")), LB)
