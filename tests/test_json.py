"""Extraction from JSON documents. They are made up for the tests, as are the deliberately broken ones."""

import json

from tests.landed_rows import ts
from clipmart.plans import jobs
from clipmart.schemas import RUN_LOG
from clipmart.sources.store import MartStore

TITLE = 'He said "hi" \\ \n\t 🎬'


def documents():
    hits = [{"id": {"kind": "video", "videoId": v}, "snippet": {"channelId": "c1", "publishedAt": "2026-02-01T10:00:00Z", "title": "t"}} for v in ("v1", "v2")]
    search = {"response_id": 1, "batch_id": 1, "requested_at": "2026-02-02T12:00:00Z", "query": "alpha", "type": "video", "event_type": "completed", "items": [*hits, None], "unknown": {"a": [1]}}
    def video(n, name, **snippet):
        return {
            "contentDetails": {"duration": "PT1M"}, "id": name, "statistics": {"likeCount": "1", "viewCount": "7", "commentCount": None},
            "snippet": {"title": TITLE, "channelId": "c1", "publishedAt": "2026-02-01T10:00:00Z"} | snippet,
            "fetched_at": "2026-02-02T12:01:00Z", "batch_id": 1, "response_id": n,
        }
    channel = {"response_id": 5, "batch_id": 1, "fetched_at": "2026-02-02T12:02:00Z", "id": "c1", "snippet": {"title": "One", "publishedAt": "2020-01-01T00:00:00Z"}, "statistics": {"subscriberCount": "5000", "videoCount": "9"}}
    return {
        "search_responses": [json.dumps(search)],
        "video_responses": [json.dumps(video(2, "v1", tags=[])), '{"response_id": 3, "id": "v1"', json.dumps(video(4, "v2", defaultAudioLanguage=None)), ""],
        "channel_responses": ["not json", json.dumps(channel)],
    }


def test_extraction_from_json(spark, scratch):
    paths = {}
    for name, lines in documents().items():
        paths[name] = f"{scratch}/{name}.json"
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    with open(f"{scratch}/config.json", "w", encoding="utf-8") as f:
        json.dump({"queries": ["alpha", None, 'b "q"']}, f, indent=2)
    store = MartStore(spark, f"{scratch}/store")
    aside = jobs.extract_json_to_staging(spark, f"{scratch}/config.json", paths, spark.createDataFrame([(1, ts(1))], RUN_LOG), store)
    assert sorted(tuple(r) for r in aside.collect()) == [("channel_responses", "not json"), ("video_responses", '{"response_id": 3, "id": "v1"')]
    rows = {r["video_id"]: r for r in store.read_staging("videos").collect()}
    assert {k: (r["video_title"], r["tags"], r["viewcount"], r["commentcount"], r["default_audio_language"]) for k, r in rows.items()} == {
        "v1": (TITLE, [], 7, 0, None), "v2": (TITLE, None, 7, 0, None),
    }
    assert sorted(tuple(r) for r in store.read_staging("queries").select("batch_id", "query", "video_id").collect()) == [(1, "alpha", "v1"), (1, "alpha", "v2")]
    assert [r["channel_title"] for r in store.read_staging("channels").collect()] == ["One"]
