"""A path-based store for staging and mart tables in Parquet.

* Staging tables are partitioned by run (``batch_id``) and written with dynamic partition
  overwrite, so rewriting a run replaces exactly that run's partition and never duplicates it.
* Mart tables are logs of changes. Each row carries ``loaded_batch``, the run that brought it, so
  every table can be read as it stood after any run without a copy of the table per run. A job
  writes its rows under an ``attempt`` of its own and, only after every table is written and
  checked, appends one row to ``_commits``. Readers see committed attempts only, so a job that
  dies half-way leaves nothing visible and is simply run again.
* A correction writes the keys that it changes, and their new rows if they have any; rows that
  earlier attempts wrote for these keys are hidden from then on. Replaying runs from one on hides
  what earlier attempts loaded from that run on.
* ``waiting_*`` tables hold staged rows whose parents were not loaded yet, so a load reads the new
  runs' staging only.
* ``dag_run`` is the run log, appended after a run succeeds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType
from pyspark.sql.utils import AnalysisException

from clipmart import schemas
from clipmart.operators.mart import Mart
from clipmart.operators.merge import pick_per_key

MARKER = "marks_run"
LAST_STAGED = "rejects"
REJECTS = schemas.StructType(
    [
        schemas.StructField("source", schemas.STR),
        schemas.StructField("response_id", schemas.LONG),
        schemas.StructField("batch_id", schemas.LONG),
        schemas.StructField("id", schemas.STR),
        schemas.StructField("reason", schemas.STR),
    ]
)
COMMITS = schemas.StructType(
    [
        schemas.StructField("attempt", schemas.STR),
        schemas.StructField("replayed_from", schemas.LONG),
        schemas.StructField("runs", ArrayType(schemas.LONG)),
        schemas.StructField("corrects", BooleanType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    """A visible attempt: the runs that it applied and, if it replayed, the run from which on it hides earlier rows."""

    attempt: str
    replayed_from: int | None
    runs: tuple[int, ...]
    corrects: bool


@dataclass
class MartStore:
    """Staging, mart and run log tables under one root folder (local, HDFS or object store)."""

    spark: SparkSession
    root: str
    channel_facts: str = "first"

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self._commits: list[Commit] | None = None

    # ---- paths ------------------------------------------------------------------------------

    def path(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    def _has_versions(self, name: str) -> bool:
        """Whether a key may have a row for each run, of which the latest counts."""
        return name == "dim_channel" or (name == "fact_channel_stat" and self.channel_facts == "replace")

    def _read(self, path: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._no_rows(schema)

    def _no_rows(self, schema) -> DataFrame:
        """An empty table that the optimizer knows to be empty, so that joins with it cost nothing."""
        fields = schemas.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields.fields])

    # ---- staging ----------------------------------------------------------------------------

    def write_staging(self, name: str, df: DataFrame, runs: DataFrame | None = None) -> None:
        """Write runs' staged rows; each run in ``df`` or ``runs`` replaces its own partition.

        Each of ``runs`` gets a marker row that readers do not see, so a run that stages nothing
        any more replaces its earlier rows too. Large runs are split over several tasks by size.
        """
        schema = schemas.STAGING[name] if name in schemas.STAGING else REJECTS
        rows = df.select(*[f.name for f in schema.fields], F.lit(None).cast("boolean").alias(MARKER))
        if runs is not None:
            markers = runs.select(F.col("batch_id").cast("long")).distinct().withColumn(MARKER, F.lit(True))
            rows = rows.unionByName(markers, allowMissingColumns=True)
        (
            rows.hint("rebalance", F.col("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path("staging", name))
        )

    def _staging(self, name: str) -> DataFrame:
        schema = schemas.STAGING[name] if name in schemas.STAGING else REJECTS
        return self._read(self.path("staging", name), schemas.extended(schema, (MARKER, BooleanType())))

    def read_staging(self, name: str, runs: Iterable[int] | None = None) -> DataFrame:
        """Staged rows of all runs, or of some; the scan then opens only their partitions."""
        rows = self._staging(name)
        if runs is not None:
            rows = rows.where(F.col("batch_id").isin(sorted(int(b) for b in runs)))
        return rows.where(F.col(MARKER).isNull()).drop(MARKER)

    def staged_runs(self) -> DataFrame:
        """Runs whose staging is complete: those marked in the table that is written last."""
        return self._staging(LAST_STAGED).where(MARKER).select("batch_id").distinct()

    # ---- commits ----------------------------------------------------------------------------

    def commits(self) -> list[Commit]:
        """Committed attempts, oldest first; one small row for each apply or correction."""
        if self._commits is None:
            rows = self._read(self.path("mart", "_commits"), COMMITS).collect()
            self._commits = sorted((Commit(r["attempt"], r["replayed_from"], tuple(r["runs"]), r["corrects"]) for r in rows), key=lambda c: c.attempt)
        return list(self._commits)

    def applied_runs(self) -> set[int]:
        """Runs that the visible mart holds."""
        runs: set[int] = set()
        for c in self.commits():
            if c.replayed_from is not None:
                runs = {r for r in runs if r < c.replayed_from}
            runs |= set(c.runs)
        return runs

    def last_applied(self) -> int | None:
        return max(self.applied_runs(), default=None)

    def new_attempt(self) -> str:
        """A name for the next attempt; names sort in the order of their commits."""
        return f"{len(self.commits()) + 1:09d}-{uuid.uuid4().hex[:12]}"

    def commit(self, attempt: str, runs: Iterable[int] = (), replayed_from: int | None = None, corrects: bool = False) -> None:
        """Make an attempt visible, all its tables at once."""
        row = (attempt, replayed_from, sorted(int(r) for r in runs), corrects)
        self.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(self.path("mart", "_commits"))
        self._commits = None

    # ---- mart -------------------------------------------------------------------------------

    def _visible(self, commits: list[Commit], as_of: int | None) -> Column:
        """Rows of these commits that no later replay hides, up to a run. Attempts and runs prune partitions at the scan."""
        by_bound: dict[int | None, list[str]] = {}
        bound = None
        for c in reversed(commits):
            by_bound.setdefault(bound, []).append(c.attempt)
            if c.replayed_from is not None:
                bound = c.replayed_from if bound is None else min(bound, c.replayed_from)
        seen = F.lit(False)
        for bound, attempts in by_bound.items():
            some = F.col("attempt").isin(attempts)
            seen = seen | (some if bound is None else some & (F.col(schemas.LOADED_BATCH) < bound))
        return seen if as_of is None else seen & (F.col(schemas.LOADED_BATCH) <= as_of)

    def read_log(self, name: str, commits: list[Commit] | None = None, as_of: int | None = None) -> DataFrame:
        """Every visible row of a mart table with ``loaded_batch``; tables with versions give one row per change."""
        commits = self.commits() if commits is None else commits
        schema = schemas.extended(schemas.STORED[name], (schemas.LOADED_BATCH, schemas.LONG), ("attempt", schemas.STR))
        if not commits:
            return self._no_rows(schema).drop("attempt")
        rows = self._read(self.path("mart", name), schema).where(self._visible(commits, as_of))
        corrections = [c.attempt for c in commits if c.corrects]
        if corrections:
            unit = schemas.UNIT[name]
            keys = self._read(self.path("corrected", name), schemas.corrected(name)).where(F.col("attempt").isin(corrections))
            keys = keys.groupBy(unit).agg(F.max("attempt").alias("_corrected"))
            rows = rows.join(keys, unit, "left").where(F.col("_corrected").isNull() | (F.col("attempt") >= F.col("_corrected")))
        return rows.select(*schemas.columns(schemas.STORED[name]), schemas.LOADED_BATCH)

    def read_mart(self, name: str, commits: list[Commit] | None = None, as_of: int | None = None) -> DataFrame:
        """A mart table now, or as it stood after the run ``as_of``, with the ``loaded_batch`` storage column."""
        rows = self.read_log(name, commits, as_of)
        return pick_per_key(rows, schemas.UNIT[name], [schemas.LOADED_BATCH]) if self._has_versions(name) else rows

    def current(self, commits: list[Commit] | None = None, as_of: int | None = None) -> Mart:
        return Mart({name: self.read_mart(name, commits, as_of) for name in schemas.MART_TABLES})

    def write_mart(self, name: str, df: DataFrame, attempt: str) -> None:
        """Append an attempt's rows to the log of one table."""
        cols = schemas.columns(schemas.STORED[name]) + [schemas.LOADED_BATCH]
        df.select(*cols).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(self.path("mart", name))

    def write_corrected(self, name: str, keys: DataFrame, attempt: str) -> None:
        """Name the keys whose earlier rows an attempt replaces or takes out."""
        keys.select(schemas.UNIT[name]).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(self.path("corrected", name))

    def public(self, name: str, as_of: int | None = None) -> DataFrame:
        """A mart table with its declared columns only, now or as it stood after a run."""
        return self.read_mart(name, as_of=as_of).select(*schemas.columns(schemas.MART[name]))

    # ---- changed staging ----------------------------------------------------------------------

    def note_restaged(self, keys: DataFrame) -> None:
        """Keep the keys (``kind``, ``id``) whose staging is about to change until the mart is corrected for them."""
        keys.select("kind", "id").withColumn("note", F.lit(uuid.uuid4().hex)).write.mode("append").partitionBy("note").parquet(self.path("restaged", "keys"))

    def restaged_keys(self) -> tuple[DataFrame, list[str]]:
        """Keys that the mart was not corrected for yet, and the notes that name them."""
        done = self._read(self.path("restaged", "done"), "note string")
        keys = self._read(self.path("restaged", "keys"), "kind string, id string, note string").join(F.broadcast(done), "note", "left_anti")
        return keys.select("kind", "id").distinct(), [r[0] for r in keys.select("note").distinct().collect()]

    def settle_restaged(self, notes: list[str]) -> None:
        self.spark.createDataFrame([(n,) for n in notes], "note string").coalesce(1).write.mode("append").parquet(self.path("restaged", "done"))

    # ---- run log ----------------------------------------------------------------------------

    def run_log(self) -> DataFrame:
        """Logged runs as ``run_id, start_date``; a run logged twice counts once."""
        df = self._read(self.path("log", "dag_run"), schemas.MART["dag_run"])
        return df.select(F.col("id").alias("run_id"), "start_date").dropDuplicates(["run_id"])

    def log_runs(self, runs: DataFrame) -> None:
        """Append ``run_id, start_date`` rows to the run log after the runs succeeded."""
        runs.select(F.col("run_id").cast("long").alias("id"), F.col("start_date").cast("timestamp")).coalesce(1).write.mode(
            "append"
        ).parquet(self.path("log", "dag_run"))

    # ---- copies -------------------------------------------------------------------------------

    def copy_to(self, root: str) -> "MartStore":
        """A store of its own under ``root`` with the same staging, run log and current mart, for trials and repairs.

        Runs, ``loaded_batch`` and keys stay, so the copy can be read as of any run too.
        """
        copy = MartStore(self.spark, root, self.channel_facts)
        staged = self.staged_runs()
        for name in (*schemas.STAGING, LAST_STAGED):
            copy.write_staging(name, self.read_staging(name), staged)
        attempt = copy.new_attempt()
        for name in schemas.STORED:
            copy.write_mart(name, self.read_log(name), attempt)
        copy.commit(attempt, self.applied_runs())
        copy.log_runs(self.run_log())
        return copy
