"""Structured Streaming versions of the pipeline.

* ``responses_to_staging`` - the landed response tables are read as streams; each micro-batch
  names the runs that arrived, and ``foreachBatch`` extracts exactly those runs into their
  staging partitions. Rewriting a run's partitions is idempotent, so replaying an epoch after a
  restart neither loses nor repeats rows.
* ``staging_to_mart`` - the staging table written last is read as a stream; each micro-batch applies its runs
  to the mart (a run arriving after later ones re-applies from it, so arrival order cannot break
  run order, and a replayed epoch inserts nothing twice).
* ``hits_per_topic_hourly`` - repeated landings of an answer are dropped by ``response_id``, then
  answers and hits are counted per topic in hourly windows of request time, no row dropped as late.
* ``dedup_video_responses`` - appends each video-detail landing once, however late its copies arrive:
  copies belong to one run, so a micro-batch is compared with what its runs already have in the sink.

Progress is kept in the checkpoint folders given (under the shared checkpoint folder).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.plans import jobs
from clipmart.sources.landed import Landed
from clipmart.sources.store import LAST_STAGED, REJECTS, MartStore

UNIQUE_RESPONSES = "response_id bigint, fetched_at timestamp, id string, epoch bigint, batch_id bigint"


def read_stream(spark: SparkSession, source: tuple[str, str | None], name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    ``source`` is ``(folder, file_glob)``: the folder new files land in, and optionally a glob of
    the file names that belong to this table (``None`` takes every file of the folder).
    """
    folder, glob = source
    reader = spark.readStream.schema(schemas.LANDED[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run_ids(df: DataFrame) -> list[int]:
    # One value per run in the micro-batch; bounded by the number of runs.
    return sorted(int(r[0]) for r in df.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().collect())


def responses_to_staging(
    spark: SparkSession,
    landed: Callable[[], Landed],
    paths: dict[str, tuple[str, str | None]],
    store: MartStore,
    checkpoint: str,
):
    """Keep staging current as runs arrive on the response streams; returns the finished query.

    ``paths`` maps ``search_responses``, ``video_responses`` and ``channel_responses`` to the
    ``(folder, file_glob)`` sources streamed; ``landed`` opens the same tables in batch, anew for
    each micro-batch, so that files which arrived since the last one are seen.
    """
    ids = None
    for name in ("search_responses", "video_responses", "channel_responses"):
        s = read_stream(spark, paths[name], name).select("batch_id")
        ids = s if ids is None else ids.unionByName(s)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        runs = _run_ids(batch)
        if runs:
            tables = landed()
            jobs.extract_to_staging(spark, tables, store, runs=runs, run_log=tables.run_log)

    q = ids.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def staging_to_mart(spark: SparkSession, store: MartStore, checkpoint: str):
    """Apply each arriving run's staging to the mart (an SCD 1 upsert of channels, appends elsewhere)."""
    stream = spark.readStream.schema(REJECTS).parquet(store.path("staging", LAST_STAGED))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        runs = _run_ids(batch)
        if runs:
            # A run that arrives after later ones were applied has them applied again on top of it.
            jobs.mart_refresh(spark, store, runs=runs)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def hourly_hits(search: DataFrame) -> DataFrame:
    """Answers and hits per topic per hour of request time, each ``response_id`` counted once."""
    unique = search.dropDuplicates(["response_id"])
    hits = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items"))
    return unique.groupBy(F.window("requested_at", "1 hour").alias("w"), "query").agg(
        F.count(F.lit(1)).alias("answers"), F.sum(hits).cast("long").alias("hits")
    ).select(F.col("w.start").alias("window_start"), "query", "answers", "hits")


def hits_per_topic_hourly(spark: SparkSession, search_path: tuple[str, str | None], sink: str, checkpoint: str):
    """Stream the hourly counts; the sink folder always holds the complete current result."""
    counts = hourly_hits(read_stream(spark, search_path, "search_responses"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def dedup_video_responses(spark: SparkSession, videos_path: tuple[str, str | None], sink: str, checkpoint: str, max_files: int | None = None):
    """Append each distinct video response once, however far apart its copies arrive.

    The sink is partitioned by micro-batch (`epoch`) and run. A replayed micro-batch finds only earlier ones in it and
    replaces its own output.
    """
    stream = read_stream(spark, videos_path, "video_responses", max_files).select("response_id", "batch_id", "fetched_at", "id")

    def append(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        unique = batch.dropDuplicates(["response_id"])
        if epoch:
            runs = F.broadcast(batch.select("batch_id").distinct())  # a row for each run
            earlier = unique_responses(session, sink).where(F.col("epoch") < epoch)
            unique = unique.join(earlier.join(runs, "batch_id", "left_semi").select("response_id"), "response_id", "left_anti")
        unique.write.mode("overwrite").partitionBy("batch_id").parquet(f"{sink}/epoch={epoch}")

    q = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def unique_responses(spark: SparkSession, sink: str) -> DataFrame:
    """What dedup_video_responses() has appended so far."""
    return spark.read.schema(UNIQUE_RESPONSES).parquet(sink)
