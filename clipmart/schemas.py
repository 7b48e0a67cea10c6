"""Declared schemas of the landed, staging and mart tables.

Counters and times arrive as text and are typed by ``clipmart.functions``; declaring the nested
schemas up front keeps reads independent of whatever a file happens to contain and lets the
Parquet scan prune nested fields.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DayTimeIntervalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR = StringType()
LONG = LongType()
INT = IntegerType()
TS = TimestampType()
DATE = DateType()
DURATION = DayTimeIntervalType(DayTimeIntervalType.DAY, DayTimeIntervalType.SECOND)
TAGS = ArrayType(StringType(), True)

# ---- landed tables -------------------------------------------------------------------------

RUN_LOG = _s(("run_id", LONG), ("start_date", TS))

TOPICS = _s(("topic_id", LONG), ("query", STR))

SEARCH_ITEM = _s(
    ("id", _s(("kind", STR), ("videoId", STR))),
    ("snippet", _s(("channelId", STR), ("publishedAt", STR), ("title", STR))),
)

SEARCH_RESPONSES = _s(
    ("response_id", LONG),
    ("batch_id", LONG),
    ("requested_at", TS),
    ("query", STR),
    ("type", STR),
    ("event_type", STR),
    ("items", ArrayType(SEARCH_ITEM, True)),
)

VIDEO_RESPONSES = _s(
    ("response_id", LONG),
    ("batch_id", LONG),
    ("fetched_at", TS),
    ("id", STR),
    (
        "snippet",
        _s(
            ("title", STR),
            ("description", STR),
            ("defaultAudioLanguage", STR),
            ("publishedAt", STR),
            ("channelId", STR),
            ("tags", TAGS),
        ),
    ),
    ("statistics", _s(("viewCount", STR), ("likeCount", STR), ("commentCount", STR))),
    ("contentDetails", _s(("duration", STR))),
)

CHANNEL_RESPONSES = _s(
    ("response_id", LONG),
    ("batch_id", LONG),
    ("fetched_at", TS),
    ("id", STR),
    ("snippet", _s(("title", STR), ("description", STR), ("publishedAt", STR))),
    ("statistics", _s(("subscriberCount", STR), ("videoCount", STR))),
)

LANDED = {
    "run_log": RUN_LOG,
    "topics": TOPICS,
    "search_responses": SEARCH_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
    "channel_responses": CHANNEL_RESPONSES,
}

# ---- staging (one row per run and key; batch_id is the run) ---------------------------------

STAGE_VIDEOS = _s(
    ("batch_id", LONG),
    ("video_id", STR),
    ("video_title", STR),
    ("video_description", STR),
    ("default_audio_language", STR),
    ("published_at", TS),
    ("channel_id", STR),
    ("viewcount", LONG),
    ("likecount", LONG),
    ("commentcount", LONG),
    ("video_duration", DURATION),
    ("tags", TAGS),
)

STAGE_CHANNELS = _s(
    ("batch_id", LONG),
    ("channel_id", STR),
    ("channel_title", STR),
    ("channel_description", STR),
    ("subscriber_count", LONG),
    ("video_count", LONG),
    ("published_at", TS),
)

STAGE_QUERIES = _s(("batch_id", LONG), ("query", STR), ("video_id", STR))

STAGING = {"videos": STAGE_VIDEOS, "channels": STAGE_CHANNELS, "queries": STAGE_QUERIES}

# ---- mart ----------------------------------------------------------------------------------

MART = {
    "dim_language": _s(("lang_id", INT), ("default_audio_language", STR)),
    "dim_video": _s(
        ("video_id", STR),
        ("video_title", STR),
        ("video_description", STR),
        ("lang_id", INT),
        ("video_duration", DURATION),
        ("tags", TAGS),
    ),
    "dim_date": _s(("date_id", INT), ("date", DATE), ("year", INT), ("month", INT), ("day", INT)),
    "dim_query": _s(("query_id", INT), ("query_text", STR)),
    "dim_channel": _s(("channel_id", STR), ("channel_title", STR), ("channel_description", STR)),
    "fact_channel_stat": _s(
        ("channel_id", STR),
        ("date_id", INT),
        ("subscriber_count", LONG),
        ("video_count", LONG),
        ("created_at", DATE),
    ),
    "fact_video_stat": _s(
        ("video_id", STR),
        ("channel_id", STR),
        ("date_id", INT),
        ("viewcount", LONG),
        ("likecount", LONG),
        ("commentcount", LONG),
        ("created_at", DATE),
    ),
    "dim_video_query": _s(("video_id", STR), ("query_id", INT)),
    "dag_run": _s(("id", LONG), ("start_date", TS)),
}

# The eight tables a mart refresh loads, in load order.
MART_TABLES = (
    "dim_channel",
    "dim_date",
    "dim_language",
    "dim_query",
    "dim_video",
    "dim_video_query",
    "fact_video_stat",
    "fact_channel_stat",
)

# Staged rows that wait for a parent: links for their video, videos for their channel's row.
WAITING = {
    "waiting_links": STAGE_QUERIES,
    "waiting_videos": STAGE_VIDEOS,
}

# Tables that the mart store keeps as logs of changes, and the key whose rows a correction replaces together.
STORED = {name: MART[name] for name in MART_TABLES} | WAITING
UNIT = {
    "dim_channel": "channel_id",
    "dim_date": "date_id",
    "dim_language": "lang_id",
    "dim_query": "query_id",
    "dim_video": "video_id",
    "dim_video_query": "video_id",
    "fact_video_stat": "video_id",
    "fact_channel_stat": "channel_id",
    "waiting_links": "video_id",
    "waiting_videos": "video_id",
}

# Column that records which run added (or last rewrote) a mart row; it is kept in storage only.
LOADED_BATCH = "loaded_batch"


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def corrected(name: str) -> StructType:
    """Schema of the keys of a table that corrections name."""
    return StructType([STORED[name][UNIT[name]], StructField("attempt", STR, True)])


def extended(schema: StructType, *fields: tuple[str, object]) -> StructType:
    """A copy of ``schema`` with extra nullable fields (``StructType.add`` would change it in place)."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])
