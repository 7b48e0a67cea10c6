"""Write paths: staging round trip, streaming restarts and the JDBC connector."""

from pyspark.sql import functions as F

from clipmart.plans import catalog
from clipmart.sources.landed import read_landed
from clipmart.sources.store import MartStore
from clipmart.streaming import streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging_append_round_trip(spark, small_dir):
    back = catalog.staging_append(spark, small_dir)
    cols = back.columns
    assert rows(back) == rows(catalog.stage_videos(spark, small_dir).select(*cols))


def test_dedup_stream_restart_emits_each_response_once(spark, small_dir, scratch):
    src = (small_dir, "video_responses.parquet")
    streams.dedup_video_responses(spark, src, f"{scratch}/out", f"{scratch}/ckpt")
    streams.dedup_video_responses(spark, src, f"{scratch}/out", f"{scratch}/ckpt")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == out.select("response_id").distinct().count()
    landed = spark.read.parquet(f"{small_dir}/video_responses.parquet").select("response_id").distinct().count()
    assert out.count() == landed


def test_dedup_stream_keeps_old_responses_that_arrive_last(spark, scratch):
    """Made-up landings: a folder table that grows, with a copy and an older response in later triggers."""
    src = f"{scratch}/video_responses.parquet"
    landings = [[(1, 5, "2026-03-01"), (2, 5, "2026-03-01")], [(3, 30, "2026-04-20"), (1, 5, "2026-03-01")], [(4, 2, "2026-02-02"), (3, 30, "2026-04-20")]]
    for rows_ in landings:
        made = spark.createDataFrame(rows_, "response_id long, batch_id long, day string")
        made.selectExpr("response_id", "batch_id", "cast(day as timestamp) fetched_at", "'v' id").coalesce(1).write.mode("append").parquet(src)
        streams.dedup_video_responses(spark, (src, None), f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r["response_id"] for r in streams.unique_responses(spark, f"{scratch}/out").collect()) == [1, 2, 3, 4]


def test_staging_stream_restart_neither_loses_nor_repeats(spark, small_dir, scratch):
    store = MartStore(spark, f"{scratch}/store")
    paths = {n: (small_dir, f"{n}.parquet") for n in ("search_responses", "video_responses", "channel_responses")}
    streams.responses_to_staging(spark, lambda: read_landed(spark, small_dir), paths, store, f"{scratch}/ckpt")
    streams.responses_to_staging(spark, lambda: read_landed(spark, small_dir), paths, store, f"{scratch}/ckpt")
    cols = ["batch_id", "video_id", "video_title", "channel_id", "viewcount", "likecount"]
    assert rows(store.read_staging("videos").select(*cols)) == rows(catalog.stage_videos(spark, small_dir).select(*cols))
    streams.staging_to_mart(spark, store, f"{scratch}/ckpt_load")
    streams.staging_to_mart(spark, store, f"{scratch}/ckpt_load")
    assert rows(store.public("dim_channel")) == rows(catalog.load_dim_channel(spark, small_dir))


def test_jdbc_round_trip(spark, small_dir):
    back = catalog.jdbc_roundtrip(spark, small_dir)
    staged = catalog.stage_videos(spark, small_dir)
    assert back.schema.simpleString() == staged.schema.simpleString()
    assert rows(back) == rows(staged)
    assert back.rdd.getNumPartitions() > 1
