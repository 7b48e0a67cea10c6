"""Flattening, defaults and rejects on hand-built landed rows (made up for the tests)."""

from tests.landed_rows import channel, landed, video
from clipmart import schemas
from clipmart.operators import mart
from clipmart.operators import staging as s


def test_rejects_and_defaults(spark):
    vids = [
        video(1, 1, "ok", "c"),
        video(2, 1, None, "c"),
        video(3, 1, "nolikes", "c", likes=None),
        video(4, 1, "badcount", "c", views="x"),
        video(5, 1, "baddur", "c", duration="P"),
        video(6, 1, "badts", "c", published="2026-02-30T00:00:00Z"),
        video(7, 1, "nostats", "c", views=False),
        video(8, 1, "optional", "c", comments=None, lang=None, tags=None),
        video(9, 1, "emptytags", "c", tags=()),
        video(10, 1, "big", "c", views="3000000000"),
    ]
    chans = [channel(1, 1, "c"), channel(2, 1, "hidden", subs=None), channel(3, 1, "k", subs="1.2K")]
    L = landed(spark, [], [], vids, chans)
    reasons = {(r["source"], r["response_id"]): r["reason"] for r in s.staging_rejects(L.videos, L.channels).collect()}
    assert reasons == {
        ("videos", 2): "missing_id",
        ("videos", 3): "missing_field",
        ("videos", 4): "bad_counter",
        ("videos", 5): "bad_duration",
        ("videos", 6): "bad_timestamp",
        ("videos", 7): "missing_field",
        ("channels", 2): "missing_field",
        ("channels", 3): "bad_counter",
    }
    flat = {r["response_id"]: r for r in s.videos_flatten(L.videos).collect()}
    assert flat[8]["commentcount"] == 0 and flat[8]["default_audio_language"] is None and flat[8]["tags"] is None
    assert flat[9]["tags"] == []
    assert flat[10]["viewcount"] == 3000000000
    valid = sorted(r["response_id"] for r in s.valid_videos(L.videos).collect())
    assert valid == [1, 8, 9, 10]


def test_one_row_per_run_and_video_latest_fetch(spark):
    from tests.landed_rows import ts

    vids = [video(1, 1, "v", "c", views="5", fetched=ts(1, 10)), video(2, 1, "v", "c", views="7", fetched=ts(1, 20)),
            video(3, 1, "v", "c", views="9", fetched=ts(1, 20))]
    L = landed(spark, [], [], vids, [])
    wanted = spark.createDataFrame([(1, "v")], "batch_id long, video_id string")
    rows = s.stage_videos(L.videos, wanted).collect()
    assert len(rows) == 1 and rows[0]["viewcount"] == 9


def aggregates(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]


def test_details_are_shuffled_once_to_be_staged(spark):
    L = landed(spark, [], [], [video(1, 1, "v", "c"), video(1, 1, "v", "c")], [channel(1, 1, "c"), channel(1, 1, "c")])
    wanted = spark.createDataFrame([(1, "v", "c")], "batch_id long, video_id string, channel_id string")
    for staged in (s.stage_videos(L.videos, wanted), s.video_snapshots(L.videos), s.channel_snapshots(L.channels)):
        assert len(aggregates(staged)) == 1 and staged.count() == 1


def test_facts_are_picked_without_the_texts_of_videos_and_channels(spark):
    videos, channels = (spark.createDataFrame([], x) for x in (schemas.STAGE_VIDEOS, schemas.STAGE_CHANNELS))
    days = spark.createDataFrame([], "date date, date_id int")
    facts = mart.new_video_facts(videos, channels, days, spark.createDataFrame([], "video_id string"))
    assert not [line for line in aggregates(facts) if "video_description" in line]
    facts = mart.new_channel_facts(channels, days, spark.createDataFrame([], "channel_id string"))
    assert not [line for line in aggregates(facts) if "channel_description" in line]
