"""The pipeline's jobs over a ``MartStore``.

* ``extract_to_staging`` - landed runs to run-partitioned staging and quarantined rejects.
* ``mart_refresh``       - pending runs' staging onto the current mart, in the original load
                           order, written per attempt, checked, and committed at the end.
* ``catch_up``           - the incremental job over any number of runs in one pass: read the
                           watermark from the run log, extract, refresh, then log the runs.
* ``daily_run``          - the same for one run, as a scheduler would call it each day.
* ``resume_after_stop``  - redo landed runs that stopped before being logged, so the mart equals
                           an uninterrupted history.

Every set-based step returns what running the runs one by one in ascending order would give.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.operators import mart as m
from clipmart.operators.merge import absent_rows
from clipmart.operators.quality import constraint_violations
from clipmart.operators.staging import stage_channels, stage_videos
from clipmart.plans.extract import Extraction, extract
from clipmart.sources.json_responses import RESPONSES, read_landed_json, unreadable
from clipmart.sources.landed import Landed, landed_batches
from clipmart.sources.store import Commit, MartStore

LB = schemas.LOADED_BATCH


def runs_frame(spark: SparkSession, runs) -> DataFrame:
    if isinstance(runs, DataFrame):
        return runs.select(F.col("batch_id").cast("long")).distinct()
    ids = F.array(*[F.lit(int(b)) for b in sorted(set(runs))]).cast("array<bigint>")
    return spark.range(0, 1, 1, 1).select(F.explode(ids).alias("batch_id"))


def _run_ids(df: DataFrame) -> list[int]:
    # One value per run: bounded by the number of runs, never by the data.
    return sorted(int(r[0]) for r in df.select("batch_id").distinct().collect())


def extract_to_staging(
    spark: SparkSession,
    landed: Landed,
    store: MartStore,
    runs=None,
    run_log: DataFrame | None = None,
) -> Extraction:
    """Extract the given runs (all landed runs by default) and write their staging partitions.

    Rewriting a run replaces all of its earlier rows and no other run's, so a retry never duplicates
    staged rows and leaves none that the run no longer has.
    """
    run_ids = None if runs is None else (runs if not isinstance(runs, DataFrame) else _run_ids(runs))
    scoped = landed if run_ids is None else landed.only_runs(run_ids)
    scope = landed_batches(landed) if run_ids is None else runs_frame(spark, run_ids)
    ex = extract(scoped, run_log=run_log)
    # Videos are staged for the topic links as written, and channels for the videos as written, so that discovery runs
    # once and no landed details are kept in between.
    store.write_staging("queries", ex.pairs, scope)
    store.write_staging("videos", stage_videos(scoped.videos, store.read_staging("queries", run_ids)), scope)
    store.write_staging("channels", stage_channels(scoped.channels, store.read_staging("videos", run_ids)), scope)
    store.write_staging("rejects", ex.rejects, scope)
    return ex


def extract_json_to_staging(spark: SparkSession, topics: str, responses: dict[str, str], run_log: DataFrame, store: MartStore) -> DataFrame:
    """Extraction from JSON input to the staging tables; returns the documents that could not be read, as ``source, document``.

    They are kept beside the staging tables, under a folder for each table of responses.
    """
    extract_to_staging(spark, read_landed_json(spark, topics, responses, run_log), store)
    for name in RESPONSES:
        unreadable(spark, responses[name], name).write.mode("overwrite").parquet(store.path("unreadable", name))
    return spark.read.schema("source string, document string").parquet(*[store.path("unreadable", name) for name in RESPONSES])


def staging_counts(store: MartStore, runs: DataFrame) -> DataFrame:
    """Per run: staged videos, channels and topic links, and rejected rows (zeros included)."""

    def per_run(name: str, alias: str) -> DataFrame:
        return store.read_staging(name).groupBy("batch_id").agg(F.count(F.lit(1)).alias(alias))

    out = runs.select("batch_id")
    for name, alias in (("videos", "videos"), ("channels", "channels"), ("queries", "pairs"), ("rejects", "rejected")):
        out = out.join(per_run(name, alias), "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("videos", "channels", "pairs", "rejected")])


@dataclass
class RefreshReport:
    counts: DataFrame
    violations: DataFrame
    attempt: str


def fact_rows(store: MartStore, channels: DataFrame, dim_date: DataFrame, current: DataFrame, load_date) -> DataFrame:
    if store.channel_facts == "replace":
        return m.channel_fact_versions(channels, dim_date, load_date)
    return m.new_channel_facts(channels, dim_date, current, load_date)


def mart_refresh(
    spark: SparkSession,
    store: MartStore,
    runs=None,
    load_date: _dt.date | None = None,
    rebuild_from: int | None = None,
) -> RefreshReport:
    """Apply staged runs to the mart, in the original task order, check their rows, then make them visible.

    Applied are the staged runs after the last applied one, and those of ``runs`` that were not applied yet; of staging,
    only their partitions are read, and the rows that waited for a parent. Applying a run again, or no run, inserts and
    updates nothing. If a run comes after later ones, or with ``rebuild_from``, the mart is taken as it was before that run
    and every staged run from it on is applied again, which gives the mart of an uninterrupted history. Each dimension is
    read back before a later table uses its keys. A mart with a repeated key or a key without its row never becomes visible.
    """
    staged_ids = _run_ids(store.staged_runs())
    applied = store.applied_runs()
    last = max(applied, default=None)
    asked = [] if runs is None else _run_ids(runs) if isinstance(runs, DataFrame) else [int(b) for b in runs]
    # Runs whose refresh was lost after staging come along; one that stopped while it was staged waits until it is staged again.
    pending_ids = [b for b in staged_ids if b not in applied and (last is None or b > last or b in asked)]
    if rebuild_from is None and pending_ids and last is not None and pending_ids[0] < last:
        rebuild_from = pending_ids[0]
    if rebuild_from is not None:
        pending_ids = [b for b in staged_ids if b >= rebuild_from]
    attempt, commits = store.new_attempt(), store.commits()
    before = None if rebuild_from is None else rebuild_from - 1
    if not pending_ids and rebuild_from is None:
        counts = runs_frame(spark, asked).crossJoin(spark.createDataFrame([(n,) for n in schemas.MART_TABLES], "table_name string"))
        return RefreshReport(counts.select("*", F.lit(0).cast("long").alias("inserted"), F.lit(0).cast("long").alias("updated")), checked(spark, store), attempt)

    current = store.current(commits, before)
    this = Commit(attempt, rebuild_from, tuple(pending_ids), False)
    staged = m.Staged(*(store.read_staging(name, pending_ids) for name in ("videos", "channels", "queries")))

    def visible(name: str) -> DataFrame:
        return store.read_mart(name, [*commits, this])

    # channels
    store.write_mart("dim_channel", m.changed_channels(staged.channels, current["dim_channel"]), attempt)
    # channel days, then video days
    store.write_mart("dim_date", m.new_dates(staged.channels, staged.videos, current["dim_date"]), attempt)
    # languages and topics
    store.write_mart("dim_language", m.new_languages(staged.videos, current["dim_language"]), attempt)
    store.write_mart("dim_query", m.new_queries(staged.queries, current["dim_query"]), attempt)
    # videos (language keys read back), links, video facts, channel facts; facts wait for their channel's row
    store.write_mart("dim_video", m.new_videos(staged.videos, current["dim_video"], visible("dim_language")), attempt)
    waiting = {name: store.read_log(name, commits, before) for name in schemas.WAITING}
    queries = staged.queries.unionByName(waiting["waiting_links"].drop(LB))
    store.write_mart("dim_video_query", m.new_links(queries, visible("dim_query"), visible("dim_video"), current["dim_video_query"]), attempt)
    links = m.waiting_links(staged.queries, visible("dim_video"))
    store.write_mart("waiting_links", absent_rows(links, waiting["waiting_links"], ["query", "video_id"]), attempt)
    channel_log = store.read_log("dim_channel", [*commits, this])
    known = channel_log.select("channel_id", F.col(LB).alias("batch_id"))
    videos = staged.videos.unionByName(waiting["waiting_videos"].drop(LB))
    store.write_mart("fact_video_stat", m.new_video_facts(videos, known, visible("dim_date"), current["fact_video_stat"], load_date), attempt)
    fresh = absent_rows(staged.videos, current["dim_video"], "video_id")
    store.write_mart("waiting_videos", m.waiting_videos(fresh, channel_log), attempt)
    store.write_mart("fact_channel_stat", fact_rows(store, staged.channels, visible("dim_date"), current["fact_channel_stat"], load_date), attempt)

    violations = checked(spark, store, this)
    store.commit(attempt, pending_ids, rebuild_from)
    counted = runs_frame(spark, {*asked, *pending_ids})
    return RefreshReport(_refresh_counts(store, attempt, counted, staged.channels, current["dim_channel"]), violations, attempt)


def checked(spark: SparkSession, store: MartStore, new: Commit | None = None) -> DataFrame:
    """Violations of every declared rule, one row each: of the whole mart, or of what an attempt is about to bring.

    A repeated key or one that names no row stops the attempt; missing and over-long values are only reported.
    """
    if new is None:
        found = constraint_violations(store.current(), store.run_log())
    else:
        added = m.Mart({name: store.read_log(name, [new]) for name in schemas.MART_TABLES})
        found = constraint_violations(store.current([*store.commits(), new]), store.run_log(), added)
    rows = found.collect()
    broken = [r for r in rows if r["violations"] and r["rule"] in ("primary_key", "foreign_key")]
    if new is not None and broken:
        raise ValueError("the mart would have broken keys: " + ", ".join(f"{r['table_name']}.{r['column_name']} ({r['violations']})" for r in broken))
    return spark.createDataFrame(rows, found.schema)


def _refresh_counts(store: MartStore, attempt: str, pending: DataFrame, pending_channels: DataFrame, dim_before: DataFrame) -> DataFrame:
    """Rows that an attempt inserted and updated, per run and table."""
    changes = m.channel_versions(pending_channels, dim_before)
    parts = []
    for name in schemas.MART_TABLES:
        if name == "dim_channel":
            found = changes.groupBy("batch_id").agg(F.count_if("inserted").alias("inserted"), F.count_if("updated").alias("updated"))
        else:
            rows = store.read_log(name, [Commit(attempt, None, (), False)])
            found = rows.groupBy(F.col(LB).alias("batch_id")).agg(F.count(F.lit(1)).alias("inserted"), F.lit(0).alias("updated"))
        parts.append(
            pending.join(found, "batch_id", "left").select(
                "batch_id",
                F.lit(name).alias("table_name"),
                F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class RunReport:
    extraction: Extraction
    refresh: RefreshReport
    runs: DataFrame


def catch_up(
    spark: SparkSession,
    landed: Landed,
    store: MartStore,
    runs: DataFrame,
    load_date: _dt.date | None = None,
) -> RunReport:
    """The incremental job for a span of runs (``batch_id, start_date``), in one pass.

    Watermarks come from the run log as each run would have read it: the logged runs plus the
    earlier runs of this span that will be logged (a run with NULL ``start_date`` stopped before
    finishing and is processed but not logged). Extraction and refresh follow, and the runs are
    appended to the run log only after both succeeded.
    """
    span = runs.select(F.col("batch_id").cast("long"), F.col("start_date").cast("timestamp"))
    to_log = span.where(F.col("start_date").isNotNull()).select(F.col("batch_id").alias("run_id"), "start_date")
    log = store.run_log().unionByName(to_log)
    ex = extract_to_staging(spark, landed, store, runs=span, run_log=log)
    report = mart_refresh(spark, store, runs=span, load_date=load_date)
    store.log_runs(to_log)
    return RunReport(ex, report, span)


def daily_run(
    spark: SparkSession,
    landed: Landed,
    store: MartStore,
    batch_id: int,
    start_date: _dt.datetime,
    load_date: _dt.date | None = None,
) -> RunReport:
    """One scheduled run: watermark from the run log, extract, refresh, then log the run."""
    runs = spark.createDataFrame([(int(batch_id), start_date)], "batch_id long, start_date timestamp")
    return catch_up(spark, landed, store, runs, load_date)


def history_runs(landed: Landed) -> DataFrame:
    """Every run of the history: landed runs and logged runs, with the logged start.

    A landed run without a log row stopped before finishing (NULL ``start_date``); a logged run
    without landed rows completed with nothing to stage and still bounds later watermarks.
    """
    starts = landed.run_log.groupBy(F.col("run_id").alias("batch_id")).agg(F.max("start_date").alias("start_date"))
    return landed_batches(landed).join(starts, "batch_id", "full")


def stopped_runs(landed: Landed, run_log: DataFrame) -> DataFrame:
    """Landed runs without a run log row, with distinct landed responses per table."""
    logged = run_log.select(F.col("run_id").alias("batch_id")).distinct()

    def count(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("batch_id").agg(F.countDistinct("response_id").alias(alias))

    runs = landed_batches(landed).join(logged, "batch_id", "left_anti")
    out = runs
    for df, alias in ((landed.search, "search_rows"), (landed.videos, "video_rows"), (landed.channels, "channel_rows")):
        out = out.join(count(df, alias), "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("search_rows", "video_rows", "channel_rows")])


def resume_after_stop(
    spark: SparkSession,
    landed: Landed,
    store: MartStore,
    start_dates: DataFrame | None = None,
    load_date: _dt.date | None = None,
) -> DataFrame:
    """Redo landed runs missing from the store's run log; completed runs are not extracted again.

    The stopped runs' staging partitions are replaced. What the mart held before the earliest of them
    stays; later runs are applied again from their staging as written, so keys and first-seen rows
    come out as in an uninterrupted history. ``start_dates`` (``run_id, start_date``) supplies the start
    times to log; a run without one is logged at its earliest request time. Returns the redone runs.
    """
    todo = stopped_runs(landed, store.run_log())
    ids = _run_ids(todo)
    if not ids:
        return todo
    if start_dates is None:
        start_dates = landed.search.groupBy(F.col("batch_id").alias("run_id")).agg(F.min("requested_at").alias("start_date"))
    redo = runs_frame(spark, ids).join(start_dates.withColumnRenamed("run_id", "batch_id"), "batch_id", "left")
    to_log = redo.select(F.col("batch_id").alias("run_id"), "start_date")
    # Watermarks come from completed runs only: one redone run must not hide hits of the next.
    extract_to_staging(spark, landed, store, runs=ids, run_log=store.run_log())
    mart_refresh(spark, store, load_date=load_date, rebuild_from=ids[0])
    store.log_runs(to_log)
    return todo
