"""The mart jobs: one pass over many runs equals running them one by one; retries change nothing.

The runs are hand-built (all IDs, titles and counts are made up for the tests) and include
a retitled channel, a channel with a missing day, a repeated pair, a NULL language in two
runs, a video whose channel only arrives later, and a stopped run.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from tests.landed_rows import channel, hit, iso, landed, search, ts, video
from clipmart import schemas
from clipmart.plans import jobs
from clipmart.sources.store import MartStore

LOAD_DAY = dt.date(2026, 6, 1)


def history(spark, third=ts(3, -60)):
    pub = iso(ts(0, -3600))
    searches = [
        search(1, 1, "alpha", [hit("v1", "c1", pub), hit("v2", "c2", pub)]),
        search(2, 1, "beta", [hit("v1", "c1", pub)]),
        search(3, 2, "alpha", [hit("v3", "c1", iso(ts(2, -60))), hit("v1", "c1", iso(ts(2, -30)))]),
        search(4, 3, "gamma", [hit("v4", "c3", iso(third)), hit("v2", "c2", iso(ts(3, -60)))]),
        search(5, 4, "alpha", [hit("v5", "c1", iso(ts(4, -60)))]),
    ]
    videos = [
        video(1, 1, "v1", "c1", lang=None, published="2026-01-31T23:59:59Z"),
        video(2, 1, "v2", "c2", lang="en", published="2026-01-31T00:00:00Z"),
        video(3, 2, "v3", "c1", lang=None, title="third", published="2026-02-02T10:00:00Z"),
        video(4, 2, "v1", "c1", lang=None, title="renamed", views="99"),
        video(5, 3, "v4", "c3", lang="de", published="2026-02-03T00:00:00Z"),
        video(6, 3, "v2", "c2", lang="en", views="500"),
        video(7, 4, "v5", "c1", lang="fr-FR", published="2026-02-04T00:00:00Z"),
    ]
    channels = [
        channel(1, 1, "c1", title="One", published="2026-01-31T08:00:00Z"),
        channel(2, 1, "c2", title="Two"),
        channel(3, 2, "c1", title="One renamed", subs="7000"),
        channel(4, 3, "c3", title="Three", published="2019-03-03T03:03:03Z"),
        channel(5, 3, "c2", title="Two"),
        channel(6, 4, "c1", title="One renamed", subs="8000"),
    ]
    run_log = [(1, ts(1)), (2, ts(2)), (4, ts(4))]
    return landed(spark, ["alpha", "beta", "gamma"], searches, videos, channels, run_log)


def snapshot(store):
    out = {}
    for name in schemas.MART_TABLES:
        cols = [c for c in schemas.columns(schemas.MART[name]) if c != "created_at"]
        out[name] = sorted(tuple(r) for r in store.public(name).select(*cols).collect())
    return out


def test_one_pass_equals_run_by_run(spark, scratch):
    L = history(spark)
    runs = jobs.history_runs(L).orderBy("batch_id").collect()
    one = MartStore(spark, f"{scratch}/one")
    jobs.catch_up(spark, L, one, jobs.history_runs(L), load_date=LOAD_DAY)
    daily = MartStore(spark, f"{scratch}/daily")
    for r in runs:
        span = spark.createDataFrame([(r["batch_id"], r["start_date"])], "batch_id long, start_date timestamp")
        jobs.catch_up(spark, L, daily, span, load_date=LOAD_DAY)
    a, b = snapshot(one), snapshot(daily)
    assert a == b
    assert {r[0] for r in a["dim_channel"]} == {"c1", "c2", "c3"}
    assert [r for r in a["dim_channel"] if r[0] == "c1"][0][1] == "One renamed"
    langs = a["dim_language"]
    assert langs[0] == (1, None) and len([x for x in langs if x[1] is None]) == 1
    keys = sorted(r[0] for r in a["dim_date"])
    assert keys == list(range(1, len(keys) + 1))
    videos = {r[0]: r for r in a["dim_video"]}
    assert videos["v1"][1] == "a title"
    facts = {r[0]: r for r in a["fact_video_stat"]}
    assert facts["v2"][3] == 10
    assert sorted(r[0] for r in one.run_log().collect()) == [1, 2, 4]


def test_reapplying_runs_changes_nothing(spark, scratch):
    L = history(spark)
    store = MartStore(spark, f"{scratch}/s")
    jobs.catch_up(spark, L, store, jobs.history_runs(L), load_date=LOAD_DAY)
    before = snapshot(store)
    report = jobs.mart_refresh(spark, store, runs=[3, 4], load_date=LOAD_DAY)
    assert snapshot(store) == before
    counts = {(r["batch_id"], r["table_name"]): (r["inserted"], r["updated"]) for r in report.counts.collect()}
    assert counts[(4, "dim_channel")] == (0, 0)
    empty = jobs.mart_refresh(spark, store, load_date=LOAD_DAY)
    assert empty.counts.count() == 0 and snapshot(store) == before


def test_refresh_counts_and_integrity(spark, scratch):
    L = history(spark)
    store = MartStore(spark, f"{scratch}/s")
    jobs.extract_to_staging(spark, L, store)
    report = jobs.mart_refresh(spark, store, load_date=LOAD_DAY)
    counts = {(r["batch_id"], r["table_name"]): (r["inserted"], r["updated"]) for r in report.counts.collect()}
    assert counts[(1, "dim_channel")] == (2, 0)
    assert counts[(2, "dim_channel")] == (0, 1)
    assert counts[(1, "dim_language")][0] == 2
    assert sum(v[0] for k, v in counts.items() if k[1] == "dim_video") == 5
    bad = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in report.violations.collect() if r["violations"]}
    assert bad == {}


def test_resume_after_stop_matches_uninterrupted_history(spark, scratch):
    L = history(spark)
    full = MartStore(spark, f"{scratch}/full")
    jobs.catch_up(spark, L, full, jobs.history_runs(L), load_date=LOAD_DAY)
    stopped = MartStore(spark, f"{scratch}/stopped")
    done = jobs.history_runs(L).where(F.col("start_date").isNotNull())
    jobs.catch_up(spark, L, stopped, done, load_date=LOAD_DAY)
    assert snapshot(stopped) != snapshot(full)
    redone = jobs.resume_after_stop(spark, L, stopped, load_date=LOAD_DAY)
    assert [r["batch_id"] for r in redone.collect()] == [3]
    assert snapshot(stopped) == snapshot(full)
    staged = sorted(tuple(r) for r in stopped.read_staging("videos").collect())
    assert staged == sorted(tuple(r) for r in full.read_staging("videos").collect())
    assert jobs.resume_after_stop(spark, L, stopped).count() == 0


def test_staging_rewrite_replaces_the_run(spark, scratch):
    L = history(spark)
    store = MartStore(spark, f"{scratch}/s")
    jobs.extract_to_staging(spark, L, store)
    first = sorted(tuple(r) for r in store.read_staging("videos").collect())
    jobs.extract_to_staging(spark, L, store, runs=[2])
    assert sorted(tuple(r) for r in store.read_staging("videos").collect()) == first


def test_run_that_stages_nothing_any_more_leaves_no_rows(spark, scratch):
    L = history(spark)
    store = MartStore(spark, f"{scratch}/s")
    jobs.extract_to_staging(spark, L, store)
    jobs.extract_to_staging(spark, replace(L, topics=L.topics.where("query <> 'gamma'")), store, runs=[3])
    assert {r["batch_id"] for r in store.read_staging("queries").collect()} == {1, 2, 4}
    assert {r["batch_id"] for r in store.read_staging("videos").collect()} == {1, 2, 4}
    assert {r["batch_id"] for r in store.staged_runs().collect()} == {1, 2, 3, 4}


def test_run_whose_refresh_was_lost_is_applied_with_the_next(spark, scratch):
    L = history(spark)
    runs = jobs.history_runs(L)
    whole, store = MartStore(spark, f"{scratch}/whole"), MartStore(spark, f"{scratch}/lost")
    jobs.catch_up(spark, L, whole, runs.where("batch_id <= 3"), load_date=LOAD_DAY)
    jobs.catch_up(spark, L, store, runs.where("batch_id = 1"), load_date=LOAD_DAY)
    jobs.extract_to_staging(spark, L, store, runs=[2], run_log=store.run_log())
    jobs.catch_up(spark, L, store, runs.where("batch_id = 3"), load_date=LOAD_DAY)
    assert snapshot(store) == snapshot(whole)


def test_adjacent_stopped_runs_are_restored(spark, scratch):
    L = history(spark, third=ts(1, 60))  # a hit of run 3 that is older than run 2
    L = replace(L, run_log=L.run_log.where("run_id <> 2"))
    runs = jobs.history_runs(L)
    whole, store = MartStore(spark, f"{scratch}/whole"), MartStore(spark, f"{scratch}/stopped")
    jobs.catch_up(spark, L, whole, runs, load_date=LOAD_DAY)
    jobs.catch_up(spark, L, store, runs.where("start_date is not null"), load_date=LOAD_DAY)
    assert [r["batch_id"] for r in jobs.resume_after_stop(spark, L, store, load_date=LOAD_DAY).orderBy("batch_id").collect()] == [2, 3]
    assert "v4" in {r[0] for r in snapshot(store)["dim_video"]}
    assert snapshot(store) == snapshot(whole)


def test_large_run_is_staged_by_several_tasks(spark, scratch):
    store, setting = MartStore(spark, f"{scratch}/s"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("'video' source", "id response_id", "1L batch_id", "sha(string(id)) id", "'made up' reason")
        store.write_staging("rejects", rows)
    finally:
        spark.conf.set(setting, before)
    back = store.read_staging("rejects")
    assert back.count() == 200_000 and len(back.inputFiles()) > 1
