"""Named queries of the jobs that look after a loaded mart: earlier states, late details, stopped runs, erasure, more dates.

Each takes ``(spark, data_dir)`` as those of ``catalog`` do. Jobs that change a mart work on a copy of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipmart.operators import discovery, reports, staging
from clipmart.plans import jobs, repairs
from clipmart.plans.catalog import Context
from clipmart.session import configure, work_dir
from clipmart.sources.landed import read_landed
from clipmart.sources.store import MartStore

EARLIER_RUN = 88
ERASED_CHANNEL = "UCq7Zr0xWm4Kd2Hv9Lb3TnYe"


def _copy(spark: SparkSession, data_dir: str) -> MartStore:
    return Context(spark, data_dir).store.copy_to(work_dir(spark, "mart"))


def mart_as_of_run(spark: SparkSession, data_dir: str, run: int = EARLIER_RUN) -> DataFrame:
    """Every video fact with its details as the mart stood after a past run, whatever later runs changed."""
    return reports.described_facts(Context(spark, data_dir).store.current(as_of=run))


def late_details_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history as it was before late details arrived, then repair it for them; what the repair restaged."""
    landed = read_landed(configure(spark), data_dir)
    in_time, _ = repairs.split_late(landed)
    store = MartStore(spark, work_dir(spark, "mart"))
    jobs.catch_up(spark, in_time, store, jobs.history_runs(landed))
    return repairs.repair_late_details(spark, landed, store)


def rollback_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video fact with its details after the runs that never completed were taken back."""
    store = _copy(spark, data_dir)
    repairs.rollback_stopped_runs(spark, store)
    return reports.described_facts(store.current())


def channel_takedown(spark: SparkSession, data_dir: str, channel_id: str = ERASED_CHANNEL) -> DataFrame:
    """Erase a channel and its videos; how many rows of each table went and stayed."""
    return repairs.take_down_channel(spark, read_landed(configure(spark), data_dir), _copy(spark, data_dir), channel_id)


def load_dates_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension after the days of all search hits, video details and channel details were added to it."""
    landed, store = read_landed(configure(spark), data_dir), _copy(spark, data_dir)
    tables = {
        "every_search_hit": discovery.search_hits(landed.search),
        "every_video_detail": staging.videos_flatten(landed.videos),
        "every_channel_detail": staging.channels_flatten(landed.channels),
    }
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
        repairs.load_days(store, name)
    return store.public("dim_date")
