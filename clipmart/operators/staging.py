"""Staging: landed details flattened to typed columns, rejects set aside, one row per run and key.

Flattening keeps every landed row (unreadable values become NULL); ``*_rejects`` then names the
first reason a row cannot be stored, and ``stage_*`` keeps the valid rows of the videos and
channels that discovery asked for, one per run and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.functions import counter_cast, description_truncate, duration_parse, timestamp_convert
from clipmart.operators.discovery import unique_responses
from clipmart.operators.merge import pick_per_key

DESCRIPTION_CHARS = 250

VIDEO_STAGE_COLUMNS = schemas.columns(schemas.STAGE_VIDEOS)
CHANNEL_STAGE_COLUMNS = schemas.columns(schemas.STAGE_CHANNELS)


def comment_count(statistics: Column) -> Column:
    """A missing comment count (or missing statistics) is 0; a present unreadable one is NULL."""
    raw = statistics["commentCount"]
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(counter_cast(raw))


def _parsed_videos(videos: DataFrame, n: int = DESCRIPTION_CHARS) -> DataFrame:
    """Landed video rows with every typed staging column and what the checks need to know of the raw texts.

    Each field is parsed once here; the reject reason is then derived from these columns instead
    of re-parsing, which keeps the generated code small.
    """
    st = F.col("statistics")
    return videos.select(
        "response_id",
        "batch_id",
        "fetched_at",
        F.col("id").alias("video_id"),
        F.col("snippet.title").alias("video_title"),
        description_truncate(F.col("snippet.description"), n).alias("video_description"),
        F.col("snippet.defaultAudioLanguage").alias("default_audio_language"),
        timestamp_convert(F.col("snippet.publishedAt")).alias("published_at"),
        F.col("snippet.channelId").alias("channel_id"),
        counter_cast(st["viewCount"]).alias("viewcount"),
        counter_cast(st["likeCount"]).alias("likecount"),
        counter_cast(st["commentCount"]).alias("_comments"),
        duration_parse(F.col("contentDetails.duration")).alias("video_duration"),
        F.col("snippet.tags").alias("tags"),
        st.isNull().alias("_no_stats"),
        st["viewCount"].isNull().alias("_no_views"),
        st["likeCount"].isNull().alias("_no_likes"),
        st["commentCount"].isNull().alias("_no_comments"),
    )


VIDEO_FLAT_COLUMNS = [
    "response_id", "batch_id", "fetched_at", "video_id", "video_title", "video_description", "default_audio_language",
    "published_at", "channel_id", "viewcount", "likecount", "commentcount", "video_duration", "tags",
]


def video_rows_with_reason(videos: DataFrame, n: int = DESCRIPTION_CHARS) -> DataFrame:
    """Flattened video rows with a ``reject_reason`` column (NULL for storable rows), in one pass; repeated landings stay.

    Reasons, first that applies: missing_id, missing_field (title, channel, statistics, views or
    likes), bad_counter (a present counter that does not read), bad_duration, bad_timestamp.
    Missing language, tags or comment count never reject; a missing comment count becomes 0.
    """
    p = _parsed_videos(videos, n)
    missing = (
        F.col("video_title").isNull() | F.col("channel_id").isNull() | F.col("_no_stats") | F.col("_no_views") | F.col("_no_likes")
    )
    bad_counter = (
        (~F.col("_no_views") & F.col("viewcount").isNull())
        | (~F.col("_no_likes") & F.col("likecount").isNull())
        | (~F.col("_no_comments") & F.col("_comments").isNull())
    )
    reason = (
        F.when(F.col("video_id").isNull(), F.lit("missing_id"))
        .when(missing, F.lit("missing_field"))
        .when(bad_counter, F.lit("bad_counter"))
        .when(F.col("video_duration").isNull(), F.lit("bad_duration"))
        .when(F.col("published_at").isNull(), F.lit("bad_timestamp"))
    )
    comments = F.when(F.col("_no_comments"), F.lit(0).cast("bigint")).otherwise(F.col("_comments"))
    out = p.withColumn("commentcount", comments).withColumn("reject_reason", reason)
    return out.select(*VIDEO_FLAT_COLUMNS, "reject_reason")


def videos_flatten(videos: DataFrame, n: int = DESCRIPTION_CHARS) -> DataFrame:
    """Landed video details to the eleven typed staging columns, plus run and fetch time."""
    return unique_responses(video_rows_with_reason(videos, n).drop("reject_reason"))


def channel_rows_with_reason(channels: DataFrame) -> DataFrame:
    """Flattened channel rows with a ``reject_reason`` column (NULL for storable rows); repeated landings stay.

    Reasons, first that applies: missing_field (title, subscriber or video count), bad_counter,
    bad_timestamp. The description is kept whole.
    """
    st = F.col("statistics")
    p = channels.select(
        "response_id",
        "batch_id",
        "fetched_at",
        F.col("id").alias("channel_id"),
        F.col("snippet.title").alias("channel_title"),
        F.col("snippet.description").alias("channel_description"),
        counter_cast(st["subscriberCount"]).alias("subscriber_count"),
        counter_cast(st["videoCount"]).alias("video_count"),
        timestamp_convert(F.col("snippet.publishedAt")).alias("published_at"),
        (st.isNull() | st["subscriberCount"].isNull() | st["videoCount"].isNull()).alias("_no_counts"),
    )
    reason = (
        F.when(F.col("channel_id").isNull(), F.lit("missing_id"))
        .when(F.col("channel_title").isNull() | F.col("_no_counts"), F.lit("missing_field"))
        .when(F.col("subscriber_count").isNull() | F.col("video_count").isNull(), F.lit("bad_counter"))
        .when(F.col("published_at").isNull(), F.lit("bad_timestamp"))
    )
    return p.withColumn("reject_reason", reason).drop("_no_counts")


def channels_flatten(channels: DataFrame) -> DataFrame:
    """Landed channel details to six typed staging columns; the description is kept whole."""
    return unique_responses(channel_rows_with_reason(channels).drop("reject_reason"))


def staging_rejects(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Landed video and channel rows that cannot be stored, one per response with its first reason.

    Repeated landings are removed from the rejected rows alone, so no other row is shuffled.
    """

    def rejected(rows: DataFrame, source: str, key: str) -> DataFrame:
        found = rows.where(F.col("reject_reason").isNotNull())
        return unique_responses(
            found.select(F.lit(source).alias("source"), "response_id", "batch_id", F.col(key).alias("id"), F.col("reject_reason").alias("reason"))
        )

    return rejected(video_rows_with_reason(videos), "videos", "video_id").unionByName(
        rejected(channel_rows_with_reason(channels), "channels", "channel_id")
    )


def _storable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reject_reason").isNull()).drop("reject_reason")


def valid_videos(videos: DataFrame) -> DataFrame:
    return unique_responses(_storable(video_rows_with_reason(videos)))


def valid_channels(channels: DataFrame) -> DataFrame:
    return unique_responses(_storable(channel_rows_with_reason(channels)))


def stage_videos(videos: DataFrame, wanted: DataFrame) -> DataFrame:
    """Valid details of the wanted (run, video) pairs, one per pair: latest fetch, ties to larger ID.

    Repeated landings tie on both and are the same row, so picking one per pair removes them too.
    """
    rows = _storable(video_rows_with_reason(videos))
    rows = rows.join(wanted.select("batch_id", "video_id"), on=["batch_id", "video_id"], how="left_semi")
    picked = pick_per_key(rows, ["batch_id", "video_id"], ["fetched_at", "response_id"], latest=True)
    return picked.select(*VIDEO_STAGE_COLUMNS)


def distinct_channel_ids(staged_videos: DataFrame) -> DataFrame:
    """Distinct channels of each run's staged videos, with how many of its videos were staged."""
    return staged_videos.groupBy("batch_id", "channel_id").agg(F.count(F.lit(1)).alias("videos"))


def stage_channels(channels: DataFrame, staged_videos: DataFrame) -> DataFrame:
    """Valid details of the channels of each run's staged videos, one per run and channel."""
    wanted = staged_videos.select("batch_id", "channel_id").distinct()
    rows = _storable(channel_rows_with_reason(channels))
    rows = rows.join(wanted, on=["batch_id", "channel_id"], how="left_semi")
    picked = pick_per_key(rows, ["batch_id", "channel_id"], ["fetched_at", "response_id"], latest=True)
    return picked.select(*CHANNEL_STAGE_COLUMNS)


def video_snapshots(videos: DataFrame, *details: str) -> DataFrame:
    """Every run's valid observation of each video's counters (latest fetch of the run), with further staged columns."""
    rows = _storable(video_rows_with_reason(videos)).select("video_id", "batch_id", "fetched_at", "response_id", "viewcount", "likecount", "commentcount", *details)
    picked = pick_per_key(rows, ["video_id", "batch_id"], ["fetched_at", "response_id"], latest=True)
    return picked.select("video_id", "batch_id", "fetched_at", "viewcount", "likecount", "commentcount", *details)


def channel_snapshots(channels: DataFrame) -> DataFrame:
    """Every run's valid observation of each channel's subscriber and video counts."""
    rows = _storable(channel_rows_with_reason(channels)).select("channel_id", "batch_id", "fetched_at", "response_id", "subscriber_count", "video_count")
    picked = pick_per_key(rows, ["channel_id", "batch_id"], ["fetched_at", "response_id"], latest=True)
    return picked.select("channel_id", "batch_id", "fetched_at", "subscriber_count", "video_count")
