"""Extraction: landed responses and the topic list to the three staging tables of each run.

Runs are independent except through the watermark, so any set of runs is extracted in one pass;
the daily job passes a single run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.operators import discovery as d
from clipmart.operators import staging as s
from clipmart.sources.landed import Landed


@dataclass
class Extraction:
    """Every intermediate of discovery and staging, as lazy DataFrames."""

    watermarks: DataFrame
    in_scope_answers: DataFrame
    scope_hits: DataFrame
    after_watermark: DataFrame
    top_hits: DataFrame
    gated: DataFrame
    pairs: DataFrame
    wanted_videos: DataFrame
    videos: DataFrame
    channels: DataFrame
    rejects: DataFrame


def extract(
    landed: Landed,
    run_log: DataFrame | None = None,
    k: int = d.TOP_K,
    min_subscribers: int = d.MIN_SUBSCRIBERS,
) -> Extraction:
    """Discovery in order (scope, watermark, top k, subscriber gate), then staged details.

    ``run_log`` (``run_id, start_date``) bounds each run's search; it defaults to the landed log.
    """
    log = landed.run_log if run_log is None else run_log
    in_scope = d.in_scope_answers(landed.search, landed.topics)
    hits = d.flatten_hits(in_scope).where((F.col("kind") == "video") & F.col("video_id").isNotNull()).select(*d.HIT_COLUMNS)
    wm = d.run_watermarks(log, landed.search.select("batch_id").distinct())
    after = d.after_watermark(hits, wm)
    top = d.top_hits(after, k)
    gated = d.subscriber_gate(top, landed.channels, min_subscribers)
    wanted = d.distinct_video_ids(gated)
    videos = s.stage_videos(landed.videos, wanted)
    channels = s.stage_channels(landed.channels, videos)
    return Extraction(
        watermarks=wm,
        in_scope_answers=in_scope,
        scope_hits=hits,
        after_watermark=after,
        top_hits=top,
        gated=gated,
        pairs=d.query_pairs(gated),
        wanted_videos=wanted,
        videos=videos,
        channels=channels,
        rejects=s.staging_rejects(landed.videos, landed.channels),
    )
