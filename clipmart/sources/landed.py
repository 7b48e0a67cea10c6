"""Readers of the landed tables: the run log, the topic list and the three response tables.

Each table is read with its declared schema, so the Parquet scan only decodes the (nested)
fields a plan uses and a file that lacks a field reads it as NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas


@dataclass(frozen=True)
class Landed:
    """The landed inputs of the pipeline as DataFrames (raw, copies included)."""

    run_log: DataFrame
    topics: DataFrame
    search: DataFrame
    videos: DataFrame
    channels: DataFrame

    def only_runs(self, batch_ids: Iterable[int]) -> "Landed":
        """The response tables restricted to some runs; the filter reaches the Parquet scan."""
        ids = sorted({int(b) for b in batch_ids})
        cond = F.col("batch_id").isin(ids)
        return replace(
            self,
            search=self.search.where(cond),
            videos=self.videos.where(cond),
            channels=self.channels.where(cond),
        )

    def up_to_run(self, batch_id: int) -> "Landed":
        cond = F.col("batch_id") <= F.lit(int(batch_id))
        return replace(
            self,
            search=self.search.where(cond),
            videos=self.videos.where(cond),
            channels=self.channels.where(cond),
        )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table by name from a Parquet path with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(path)


def read_landed(spark: SparkSession, data_dir: str) -> Landed:
    """Read the five landed tables from ``<data_dir>/<name>.parquet``."""
    base = data_dir.rstrip("/")

    def rd(name: str) -> DataFrame:
        return read_table(spark, f"{base}/{name}.parquet", name)

    return Landed(
        run_log=rd("run_log"),
        topics=rd("topics"),
        search=rd("search_responses"),
        videos=rd("video_responses"),
        channels=rd("channel_responses"),
    )


def landed_batches(landed: Landed) -> DataFrame:
    """Distinct runs that have landed rows in any response table (``batch_id``)."""
    return (
        landed.search.select("batch_id")
        .unionByName(landed.videos.select("batch_id"))
        .unionByName(landed.channels.select("batch_id"))
        .where(F.col("batch_id").isNotNull())
        .distinct()
    )


def landed_state(spark: SparkSession, data_dir: str) -> tuple:
    """Size, number of files and time of change of each landed table, from the file system alone; it changes when a table does."""
    state = []
    for name in schemas.LANDED:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        summary = files.getContentSummary(path)
        state.append((summary.getLength(), summary.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)
