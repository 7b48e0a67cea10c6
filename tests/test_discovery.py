"""Discovery order and boundaries on hand-built runs (all IDs are made up for the tests)."""

from pyspark.sql import functions as F

from tests.landed_rows import channel, hit, iso, landed, search, ts, video
from clipmart.operators import discovery as d
from clipmart.plans.extract import extract


def test_gate_threshold_and_top_five_not_topped_up(spark):
    pub = iso(ts(0, -60))
    items = [hit(f"v{i}", "c_small" if i == 1 else "c_big", pub) for i in range(1, 7)]
    L = landed(
        spark,
        ["topic"],
        [search(1, 1, "topic", items)],
        [],
        [channel(1, 1, "c_small", subs="999"), channel(2, 1, "c_big", subs="1000")],
    )
    ex = extract(L)
    assert ex.top_hits.count() == 5
    gated = sorted(r["video_id"] for r in ex.gated.collect())
    assert gated == ["v2", "v3", "v4", "v5"]


def test_chosen_answer_retry_and_scope(spark):
    pub = iso(ts(0, -60))
    L = landed(
        spark,
        ["a", "b "],
        [
            search(1, 1, "a", [hit("old", "c", pub)], requested=ts(1, 0)),
            search(2, 1, "a", [hit("new", "c", pub)], requested=ts(1, 10)),
            search(2, 1, "a", [hit("new", "c", pub)], requested=ts(1, 10)),
            search(3, 1, "b", [hit("x", "c", pub)]),
            search(4, 1, "b ", [hit("y", "c", pub)], event="live"),
            search(5, 1, "b ", None, requested=ts(1, 5)),
        ],
        [],
        [channel(1, 1, "c")],
    )
    ex = extract(L)
    assert sorted(r["video_id"] for r in ex.scope_hits.collect()) == ["new"]
    vbt = {(r["query"]): r["video_ids"] for r in d.videos_by_topic(ex.in_scope_answers, ex.gated).collect()}
    assert vbt == {"a": ["new"], "b ": []}


def test_watermark_inclusive_and_stopped_runs_ignored(spark):
    run_log = [(1, ts(1)), (1, ts(1)), (3, ts(3, 7))]
    pub_at_wm = iso(ts(3, 7))
    L = landed(
        spark,
        ["q"],
        [
            search(1, 1, "q", [hit("a", "c", iso(ts(0)))]),
            search(2, 2, "q", [hit("b", "c", iso(ts(1))), hit("b2", "c", iso(ts(0)))]),
            search(4, 4, "q", [hit("c1", "c", pub_at_wm), hit("c2", "c", iso(ts(3, 6))), hit("c3", "c", "bad")]),
        ],
        [],
        [channel(1, 1, "c"), channel(2, 2, "c"), channel(3, 4, "c")],
        run_log,
    )
    ex = extract(L)
    wm = {r["batch_id"]: r["watermark"] for r in ex.watermarks.collect()}
    assert wm[1] is None and wm[2] == ts(1) and wm[4] == ts(3, 7)
    kept = sorted(r["video_id"] for r in ex.after_watermark.collect())
    assert kept == ["a", "b", "c1"]


def test_rank_is_position_and_repeats_kept(spark):
    pub = iso(ts(0))
    L = landed(spark, ["q"], [search(1, 1, "q", [hit("a", "c", pub), hit("b", "c", pub), hit("a", "c", pub)])], [], [])
    rows = sorted((r["rank"], r["video_id"]) for r in d.search_hits(L.search).collect())
    assert rows == [(1, "a"), (2, "b"), (3, "a")]
    pairs = extract(L).pairs
    assert pairs.count() == 0


def test_titles_of_hits_are_not_carried_along(spark):
    L = landed(spark, ["q"], [search(1, 1, "q", [hit("v", "c", iso(ts(1)))]), search(2, 1, "q", None)], [], [])
    answers = d.in_scope_answers(L.search, L.topics)
    assert answers.schema["items"].dataType.elementType["snippet"].dataType.names == ["channelId", "publishedAt"]
    assert [tuple(r) for r in d.search_hits(L.search).select("response_id", "rank", "video_id", "channel_id").collect()] == [(1, 1, "v", "c")]
