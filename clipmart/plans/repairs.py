"""Jobs that change runs which the mart already holds, and carry only the changes into it.

Staging of past runs can change: details land late, a stopped run is taken back, a channel has to be erased, a topic is
added. Each job names the keys whose staged rows change (videos, channels, and members of the language, day and topic
dimensions), rewrites these runs' staging, and ``correct`` then derives the rows of just these keys anew and writes those
that differ. Members that stay keep their surrogate keys. The keys are written down before staging changes, so a job that
dies half-way leaves the mart as it was, and the next correction carries its changes along.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.operators import mart as m
from clipmart.operators.merge import assign_keys
from clipmart.plans import jobs
from clipmart.plans.extract import extract
from clipmart.session import work_dir, written
from clipmart.sources.landed import Landed
from clipmart.sources.store import LAST_STAGED, Commit, MartStore

LB = schemas.LOADED_BATCH
LATE_HOURS = 24
TABLES = ("videos", "channels", "queries")


# ---- what changed -------------------------------------------------------------------------------


def touched_keys(videos: DataFrame, channels: DataFrame, queries: DataFrame) -> DataFrame:
    """``kind`` and ``id`` of everything that some staged rows say something about."""

    def keys(rows: DataFrame, kind: str, value: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), value.cast("string").alias("id"))

    day = F.to_date("published_at")
    found = keys(videos, "video", F.col("video_id"))
    for rows, kind, value in (
        (queries, "video", F.col("video_id")), (channels, "channel", F.col("channel_id")),
        (videos, "language", F.col("default_audio_language")), (videos, "day", day), (channels, "day", day), (queries, "topic", F.col("query")),
    ):
        found = found.union(keys(rows, kind, value))
    return found.distinct()


def differing_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per (run, key) whose staged row differs, the ``old`` and the ``new`` row, NULL where there is none. Two NULLs are equal."""
    old, new = (df.select("batch_id", key, F.struct(*df.columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    return old.join(new, ["batch_id", key], "full").where(~F.col("old").eqNullSafe(F.col("new")))


def restage(spark: SparkSession, landed: Landed, store: MartStore, runs: list[int]) -> DataFrame:
    """Extract runs anew and replace their staging; returns ``source, batch_id, id, change`` of videos and channels.

    The new rows are first written elsewhere and compared, each table once, so that the keys of all changed rows are known
    before any row is replaced. Other runs' staging stays as it is.
    """
    scratch = MartStore(spark, work_dir(spark, "restaged"))
    jobs.extract_to_staging(spark, landed, scratch, runs=runs, run_log=store.run_log())
    before, after = ({name: s.read_staging(name, runs) for name in TABLES} for s in (store, scratch))
    videos = written(differing_rows(before["videos"], after["videos"], "video_id"), "changes")
    channels = written(differing_rows(before["channels"], after["channels"], "channel_id"), "changes")
    links = {"old": before["queries"].exceptAll(after["queries"]), "new": after["queries"].exceptAll(before["queries"])}
    old, new = (touched_keys(*(df.where(F.col(side).isNotNull()).select(f"{side}.*") for df in (videos, channels)), links[side]) for side in links)
    store.note_restaged(old.union(new).distinct())
    scope = scratch.staged_runs()
    for name in (*TABLES, LAST_STAGED):
        store.write_staging(name, scratch.read_staging(name), scope)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change")
    return videos.select(F.lit("videos").alias("source"), "batch_id", F.col("video_id").alias("id"), change).union(
        channels.select(F.lit("channels").alias("source"), "batch_id", F.col("channel_id").alias("id"), change)
    )


# ---- the mart's rows of changed keys --------------------------------------------------------------


def _members(current: DataFrame, staged: DataFrame, touched: DataFrame, member: str, key: str) -> tuple[DataFrame, DataFrame]:
    """A dimension's rows of touched members as they are, and as staging has them: same keys, new ones for new members."""
    touched = touched.select(F.col("id").cast(current.schema[member].dataType).alias("_member")).distinct()
    have = current.join(touched, current[member].eqNullSafe(touched["_member"]), "left_semi")
    first = staged.join(touched, staged[member].eqNullSafe(touched["_member"]), "left_semi").groupBy(member).agg(F.min("batch_id").alias(LB))
    keys = have.select(F.col(member).alias("_known"), key)
    first = first.join(keys, F.col(member).eqNullSafe(F.col("_known")), "left").drop("_known")
    fresh = assign_keys(first.where(F.col(key).isNull()).drop(key), key, LB, [member], current.agg(F.max(key).alias("max_key")))
    return have, first.where(F.col(key).isNotNull()).unionByName(fresh)


def correct(spark: SparkSession, store: MartStore, load_date: _dt.date | None = None) -> bool:
    """Bring the mart's rows of all keys whose staging changed into line with staging; whether any row had to change.

    Values, first-seen facts, links and channel titles come out as if the runs had been staged like this from the start.
    """
    touched, notes = store.restaged_keys()
    if not notes:
        return False
    touched = written(touched, "touched")
    runs, commits = store.applied_runs(), store.commits()
    attempt = store.new_attempt()
    this = Commit(attempt, None, (), True)
    staged = {name: store.read_staging(name, runs) for name in TABLES}
    changed = []

    def of(kind: str) -> DataFrame:
        return touched.where(F.col("kind") == kind).select("id")

    def write(name: str, have: DataFrame, want: DataFrame) -> None:
        """Write the rows of keys for which the two differ in more than the day of loading."""
        unit = schemas.UNIT[name]
        columns = [c for c in [*schemas.columns(schemas.STORED[name]), LB] if c != "created_at"]
        want = written(want.select(*schemas.columns(schemas.STORED[name]), LB), name)
        a, b = have.select(*columns), want.select(*columns)
        keys = written(a.exceptAll(b).union(b.exceptAll(a)).select(unit).distinct(), name)
        if not keys.isEmpty():
            changed.append(name)
            store.write_corrected(name, keys, attempt)
            store.write_mart(name, want.join(keys, unit, "left_semi"), attempt)

    def now(name: str) -> DataFrame:
        """A table with what this correction wrote so far."""
        return store.read_log(name, [*commits, this])

    def empty(name: str) -> DataFrame:
        return store.read_log(name, [])

    days = staged["videos"].select("batch_id", "published_at").union(staged["channels"].select("batch_id", "published_at"))
    days = days.select("batch_id", F.to_date("published_at").alias("date")).where(F.col("date").isNotNull())
    have, want = _members(store.read_log("dim_date"), days, of("day").where("id is not null"), "date", "date_id")
    want = want.select("date_id", "date", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"), LB)
    write("dim_date", have, want)
    write("dim_language", *_members(store.read_log("dim_language"), staged["videos"], of("language"), "default_audio_language", "lang_id"))
    topics = staged["queries"].withColumnRenamed("query", "query_text")
    write("dim_query", *_members(store.read_log("dim_query"), topics, of("topic"), "query_text", "query_id"))

    channels = of("channel").withColumnRenamed("id", "channel_id")
    rows = staged["channels"].join(channels, "channel_id", "left_semi")
    have = store.read_log("dim_channel").join(channels, "channel_id", "left_semi")
    want = m.changed_channels(rows, empty("dim_channel"))
    write("dim_channel", have, want)
    have_facts = store.read_log("fact_channel_stat").join(channels, "channel_id", "left_semi")
    facts = jobs.fact_rows(store, rows, now("dim_date"), empty("fact_channel_stat"), load_date)
    write("fact_channel_stat", have_facts, facts)

    # A fact waits for its channel: where a channel's first run moved, so may its videos' facts.
    first = [df.groupBy("channel_id").agg(F.min(LB).alias(LB)) for df in (have, want)]
    moved = first[0].exceptAll(first[1]).union(first[1].exceptAll(first[0])).select("channel_id").distinct()
    of_moved = staged["videos"].join(moved, "channel_id", "left_semi").select("video_id")
    videos = written(of("video").withColumnRenamed("id", "video_id").union(of_moved).distinct(), "videos")
    rows = {name: staged[name].join(videos, "video_id", "left_semi") for name in ("videos", "queries")}
    log = now("dim_channel")
    fresh = m.new_videos(rows["videos"], empty("dim_video"), now("dim_language"))
    for name, want in (
        ("dim_video", fresh),
        ("dim_video_query", m.new_links(rows["queries"], now("dim_query"), fresh, empty("dim_video_query"))),
        ("fact_video_stat", m.new_video_facts(rows["videos"], log.withColumnRenamed(LB, "batch_id"), now("dim_date"), empty("fact_video_stat"), load_date)),
        ("waiting_links", m.waiting_links(rows["queries"], fresh)),
        ("waiting_videos", m.waiting_videos(rows["videos"], log)),
    ):
        write(name, store.read_log(name).join(videos, "video_id", "left_semi"), want)
    if changed:
        jobs.checked(spark, store, this)
        store.commit(attempt, corrects=True)
    store.settle_restaged(notes)
    return bool(changed)


# ---- jobs ---------------------------------------------------------------------------------------


def late_from(search: DataFrame) -> DataFrame:
    """Per run, the moment from which on its details are late: LATE_HOURS after its first request."""
    first = search.groupBy("batch_id").agg(F.min("requested_at").alias("_first"))
    return first.select("batch_id", (F.col("_first") + F.expr(f"interval {LATE_HOURS} hours")).alias("_late_from"))


def split_late(landed: Landed) -> tuple[Landed, DataFrame]:
    """The landed tables without late video and channel details, and the runs that have any."""
    limits = F.broadcast(late_from(landed.search))  # a row for each run
    late = F.coalesce(F.col("fetched_at") >= F.col("_late_from"), F.lit(False))
    marked = [df.join(limits, "batch_id", "left") for df in (landed.videos, landed.channels)]
    in_time = [df.where(~late).select(*source.columns) for df, source in zip(marked, (landed.videos, landed.channels))]
    runs = marked[0].where(late).select("batch_id").union(marked[1].where(late).select("batch_id")).distinct()
    return Landed(landed.run_log, landed.topics, landed.search, *in_time), runs


def repair_late_details(spark: SparkSession, landed: Landed, store: MartStore, load_date: _dt.date | None = None) -> DataFrame:
    """Restage the loaded runs that have late details and correct the mart for what changed.

    Returns ``source, batch_id, id, change`` for each staged video and channel that differs. A second repair finds no
    difference and changes nothing.
    """
    runs = sorted(store.applied_runs() & {int(r[0]) for r in split_late(landed)[1].collect()})
    changes = restage(spark, landed, store, runs)
    correct(spark, store, load_date)
    return changes


def rollback_stopped_runs(spark: SparkSession, store: MartStore, load_date: _dt.date | None = None) -> list[int]:
    """Take back what loaded runs without a row in the run log had staged, as if they had staged nothing.

    The other runs' staging is not computed anew. A video that a stopped run had staged first takes the values of the next
    run that staged it. Returns the runs.
    """
    logged = {int(r[0]) for r in store.run_log().select("run_id").collect()}
    runs = sorted(store.applied_runs() - logged)
    if runs:
        store.note_restaged(touched_keys(*(store.read_staging(name, runs) for name in TABLES)))
        scope = jobs.runs_frame(spark, runs)
        for name in (*TABLES, LAST_STAGED):
            store.write_staging(name, store.read_staging(name, []), scope)
    correct(spark, store, load_date)
    return runs


def take_down_channel(spark: SparkSession, landed: Landed, store: MartStore, channel_id: str) -> DataFrame:
    """Erase a channel and its videos from staging and mart; ``table_name, removed, remaining`` for each table.

    A video is the channel's if a staged row or a search hit that passed the subscriber gate says so. Languages, days and
    topics stay. Staging loses the rows at once. The mart hides them; files of its earlier attempts keep them until
    ``copy_to`` has written a store without them and the old one is deleted. Landed responses are not touched.
    """
    staged = {name: store.read_staging(name) for name in TABLES}
    hits = extract(landed, run_log=store.run_log()).gated.where(F.col("channel_id") == channel_id).select("video_id")
    videos = written(staged["videos"].where(F.col("channel_id") == channel_id).select("video_id").union(hits).distinct(), "erased")
    channels = spark.range(1).select(F.lit(channel_id).alias("channel_id"))
    units = {"video_id": videos, "channel_id": channels}

    def erased(rows: DataFrame) -> DataFrame:
        found = [rows.join(keys, unit, "left_semi") for unit, keys in units.items() if unit in rows.columns]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1].join(videos, "video_id", "left_anti"))

    def counts(name: str, rows: DataFrame) -> DataFrame:
        gone = erased(rows).agg(F.count("*").alias("removed"))
        return rows.agg(F.count("*").alias("n")).crossJoin(gone).select(F.lit(name).alias("table_name"), "removed", (F.col("n") - F.col("removed")).alias("remaining"))

    report = None
    tables = {f"staging.{name}": rows for name, rows in staged.items()}
    tables |= {name: store.public(name) for name in ("dim_video", "dim_channel", "dim_video_query", "fact_video_stat", "fact_channel_stat")}
    for name, rows in tables.items():
        report = counts(name, rows) if report is None else report.union(counts(name, rows))
    report = written(report, "takedown")

    keys = videos.select(F.lit("video").alias("kind"), F.col("video_id").alias("id"))
    store.note_restaged(keys.union(channels.select(F.lit("channel"), "channel_id")))
    scratch = MartStore(spark, work_dir(spark, "kept"))
    for name, rows in staged.items():
        hit = erased(rows).select("batch_id").distinct()
        runs = [int(r[0]) for r in hit.collect()]
        kept = rows.where(F.col("batch_id").isin(runs))
        for unit, gone in units.items():
            if unit in rows.columns:
                kept = kept.join(gone, unit, "left_anti")
        scope = jobs.runs_frame(spark, runs)
        scratch.write_staging(name, kept, scope)
        store.write_staging(name, scratch.read_staging(name), scope)
    correct(spark, store)
    return report


def load_days(store: MartStore, table: str) -> int:
    """Add the unseen publication days of any table or view of the session to the date dimension; how many.

    The table is taken by its name and needs a column ``published_at``. Days that are there keep their key.
    """
    last = store.last_applied()
    new = written(m.add_days(store.spark.table(table), store.public("dim_date"), last or 0), "days")
    added = new.count()
    if added:
        attempt = store.new_attempt()
        store.write_mart("dim_date", new, attempt)
        store.commit(attempt)
    return added
