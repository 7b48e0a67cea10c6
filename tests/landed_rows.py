"""Small landed tables built in tests, with the declared schemas.

All IDs, titles and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from clipmart import schemas
from clipmart.sources.landed import Landed

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def ts(days: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, seconds=seconds)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def hit(video, channel, published):
    return {"id": {"kind": "video", "videoId": video}, "snippet": {"channelId": channel, "publishedAt": published, "title": "t"}}


def search(response_id, batch, query, items, requested=None, type_="video", event="completed"):
    return (response_id, batch, requested or ts(batch), query, type_, event, items)


def video(response_id, batch, vid, channel, title="a title", views="10", likes="1", comments="0", duration="PT1M",
          published="2026-01-01T00:00:00Z", lang="en", tags=("x",), description="d", fetched=None):
    stats = None if views is False else {"viewCount": views, "likeCount": likes, "commentCount": comments}
    return (
        response_id,
        batch,
        fetched or ts(batch, 60),
        vid,
        {"title": title, "description": description, "defaultAudioLanguage": lang, "publishedAt": published,
         "channelId": channel, "tags": None if tags is None else list(tags)},
        stats,
        {"duration": duration},
    )


def channel(response_id, batch, cid, subs="5000", title="a channel", description="about", videos="10",
            published="2020-05-05T05:05:05Z", fetched=None):
    return (
        response_id,
        batch,
        fetched or ts(batch, 120),
        cid,
        {"title": title, "description": description, "publishedAt": published},
        {"subscriberCount": subs, "videoCount": videos},
    )


def landed(spark, topics, searches, videos, channels, run_log=()):
    return Landed(
        run_log=spark.createDataFrame(list(run_log), schemas.RUN_LOG),
        topics=spark.createDataFrame([(i, q) for i, q in enumerate(topics)], schemas.TOPICS),
        search=spark.createDataFrame(list(searches), schemas.SEARCH_RESPONSES),
        videos=spark.createDataFrame(list(videos), schemas.VIDEO_RESPONSES),
        channels=spark.createDataFrame(list(channels), schemas.CHANNEL_RESPONSES),
    )
