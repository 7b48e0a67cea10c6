"""Changes of runs that the mart already holds, with expected rows written by hand.

All IDs, titles and counts are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tests.landed_rows import channel, hit, iso, landed, search, ts, video
from tests.test_mart_jobs import LOAD_DAY, snapshot
from clipmart import schemas
from clipmart.plans import jobs, repairs
from clipmart.sources.store import MartStore


def history(spark):
    """Three runs. Run 2 never completed. Of run 1, a correction of v1 and all details of v2 land two days late."""
    pub = iso(ts(0, -3600))
    searches = [
        search(1, 1, "alpha", [hit("v1", "c1", pub), hit("v2", "c1", pub)]),
        search(2, 2, "beta", [hit("v3", "c2", iso(ts(2, -60))), hit("v1", "c1", iso(ts(2, -60)))]),
        search(3, 3, "alpha", [hit("v3", "c2", iso(ts(3, -60))), hit("v1", "c1", iso(ts(3, -60)))]),
    ]
    videos = [
        video(1, 1, "v1", "c1", views="10"),
        video(2, 1, "v1", "c1", views="11", title="corrected", fetched=ts(3)),
        video(3, 1, "v2", "c1", lang="fr", fetched=ts(3)),
        video(4, 2, "v3", "c2", views="30", lang="de"),
        video(5, 2, "v1", "c1", views="20"),
        video(6, 3, "v3", "c2", views="33"),
        video(7, 3, "v1", "c1", views="40"),
    ]
    channels = [
        channel(1, 1, "c1", title="One"), channel(2, 2, "c1", title="One at 2"), channel(3, 2, "c2", title="Two"),
        channel(4, 3, "c1", title="One at 3"), channel(5, 3, "c2", title="Two at 3"),
    ]
    return landed(spark, ["alpha", "beta"], searches, videos, channels, [(1, ts(1)), (3, ts(3))])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """The landed history, and the mart as loaded before any late row had landed."""
    L = history(spark)
    store = MartStore(spark, f"{tmp_path_factory.mktemp('repairs')}/s")
    jobs.catch_up(spark, repairs.split_late(L)[0], store, jobs.history_runs(L), load_date=LOAD_DAY)
    return L, store


def facts(store, as_of=None):
    return {r["video_id"]: r["viewcount"] for r in store.public("fact_video_stat", as_of).collect()}


def titles(store, as_of=None):
    return {r["channel_id"]: r["channel_title"] for r in store.public("dim_channel", as_of).collect()}


def test_mart_as_of_earlier_runs(loaded):
    _, store = loaded
    assert [facts(store, n) for n in (0, 1, 2, 9)] == [{}, {"v1": 10}, {"v1": 10, "v3": 30}, {"v1": 10, "v3": 30}]
    assert [titles(store, n) for n in (1, 2, 3)] == [{"c1": "One"}, {"c1": "One at 2", "c2": "Two"}, {"c1": "One at 3", "c2": "Two at 3"}]


def test_restaged_tables_are_compared_once(spark):
    a, b = (spark.createDataFrame(rows, "batch_id long, video_id string, video_title string") for rows in (
        [(1, "same", None), (1, "gone", "x"), (1, "titled", None)], [(1, "same", None), (1, "titled", "y"), (2, "new", "z")]))
    found = {r["video_id"]: (r["old"] and r["old"]["video_title"], r["new"] and r["new"]["video_title"]) for r in repairs.differing_rows(a, b, "video_id").collect()}
    assert found == {"gone": ("x", None), "titled": (None, "y"), "new": (None, "z")}


def test_late_details_are_carried_into_the_mart(spark, loaded, scratch):
    L, before = loaded
    store = before.copy_to(f"{scratch}/s")
    old_keys = {r["default_audio_language"]: r["lang_id"] for r in store.public("dim_language").collect()}
    changes = repairs.repair_late_details(spark, L, store, LOAD_DAY)
    assert sorted(tuple(r) for r in changes.collect()) == [("videos", 1, "v1", "changed"), ("videos", 1, "v2", "added")]
    assert facts(store) == {"v1": 11, "v2": 10, "v3": 30} and facts(store, 1) == {"v1": 11, "v2": 10}
    assert {r["video_id"]: r["video_title"] for r in store.public("dim_video").collect()} == {"v1": "corrected", "v2": "a title", "v3": "a title"}
    keys = {r["default_audio_language"]: r["lang_id"] for r in store.public("dim_language").collect()}
    assert keys == old_keys | {"fr": 3}
    commits = len(store.commits())
    assert repairs.repair_late_details(spark, L, store, LOAD_DAY).count() == 0 and len(store.commits()) == commits


def test_stopped_runs_are_taken_back(spark, loaded, scratch):
    _, before = loaded
    store = before.copy_to(f"{scratch}/s")
    assert repairs.rollback_stopped_runs(spark, store, LOAD_DAY) == [2]
    # v3 takes the values of run 3; topic beta and language de were only staged by run 2
    assert facts(store) == {"v1": 10, "v3": 33} and facts(store, 2) == {"v1": 10}
    assert titles(store, 2) == {"c1": "One"} and titles(store) == {"c1": "One at 3", "c2": "Two at 3"}
    assert [tuple(r) for r in store.public("dim_query").collect()] == [(1, "alpha")]
    assert [tuple(r) for r in store.public("dim_language").collect()] == [(1, "en")]
    state, commits = snapshot(store), len(store.commits())
    repairs.rollback_stopped_runs(spark, store, LOAD_DAY)
    assert snapshot(store) == state and len(store.commits()) == commits


def test_channel_is_erased_everywhere(spark, loaded, scratch):
    L, before = loaded
    store = before.copy_to(f"{scratch}/s")
    report = {r["table_name"]: (r["removed"], r["remaining"]) for r in repairs.take_down_channel(spark, L, store, "c1").collect()}
    assert report == {
        "staging.videos": (3, 2), "staging.channels": (3, 2), "staging.queries": (4, 2), "dim_video": (1, 1), "dim_channel": (1, 1),
        "dim_video_query": (2, 2), "fact_video_stat": (1, 1), "fact_channel_stat": (1, 1),
    }
    assert facts(store) == {"v3": 30} and titles(store) == {"c2": "Two at 3"} and store.public("dim_language").count() == 2
    again = repairs.take_down_channel(spark, L, store, "c1").agg(F.sum("removed")).first()[0]
    assert again == 0


def test_days_of_any_table(spark, loaded, scratch):
    store = loaded[1].copy_to(f"{scratch}/s")
    known = store.public("dim_date").count()
    days = ["2031-05-02 10:00:00", "2031-05-01 23:59:59", "2031-05-01 00:00:00", None]
    spark.createDataFrame([(d, 1) for d in days], "day string, other int").selectExpr("timestamp(day) published_at", "other").createOrReplaceTempView("made_up_days")
    assert repairs.load_days(store, "made_up_days") == 2 and repairs.load_days(store, "made_up_days") == 0
    rows = store.public("dim_date").orderBy("date_id").collect()
    assert [(r["date_id"], str(r["date"]), r["year"], r["month"], r["day"]) for r in rows[known:]] == [
        (known + 1, "2031-05-01", 2031, 5, 1), (known + 2, "2031-05-02", 2031, 5, 2),
    ]


def test_load_opens_only_new_runs_partitions(spark, loaded):
    plan = loaded[1].read_staging("videos", [3])._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_fact_waits_for_its_channel_over_several_loads(spark, loaded, scratch):
    store = MartStore(spark, f"{scratch}/s")
    staged = {name: loaded[1].read_staging(name) for name in schemas.STAGING}
    staged["channels"] = staged["channels"].where("channel_id <> 'c2' or batch_id = 3")
    for run in (1, 2, 3):
        for name, rows in staged.items():
            store.write_staging(name, rows.where(F.col("batch_id") == run), jobs.runs_frame(spark, [run]))
        store.write_staging("rejects", loaded[1].read_staging("rejects", []), jobs.runs_frame(spark, [run]))
        jobs.mart_refresh(spark, store, load_date=LOAD_DAY)
    assert facts(store, 2) == {"v1": 10} and facts(store) == {"v1": 10, "v3": 30}
