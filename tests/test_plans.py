"""Plan checks: no Python UDFs or cartesian products; filters and columns reach the scan."""

import re

import pytest

from clipmart.plans import catalog
from clipmart.plans.extract import extract
from clipmart.sources.landed import read_landed

PLAN_QUERIES = [
    "search_scope_filter", "top_hits_per_topic", "subscriber_gate", "stage_videos", "stage_channels", "videos_flatten",
    "staging_rejects", "topic_overlap", "channel_title_history", "rank_history", "video_view_growth", "channel_reach",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark):
    return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_udf_or_cartesian(spark, small_dir, name):
    text = plan(getattr(catalog, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_run_filter_and_pruning_reach_the_scan(spark, small_dir):
    landed = read_landed(spark, small_dir).only_runs([3, 4])
    text = plan(extract(landed).videos)
    assert "PushedFilters: [In(batch_id, [3,4])" in text or "In(batch_id" in text
    flat = read_landed(spark, small_dir).videos.select("response_id", "statistics.viewCount")
    assert "ReadSchema: struct<response_id:bigint,statistics:struct<viewCount:string>>" in plan(flat)


@pytest.mark.parametrize(
    "name, used, unused",
    [
        ("tags_array", "tags", ("title", "description", "statistics")),
        ("optional_field_defaults", "defaultAudioLanguage", ("title", "description")),
        ("video_stat_snapshots", "viewCount", ("description", "defaultAudioLanguage", "tags")),
        ("channel_stat_snapshots", "subscriberCount", ("description",)),
    ],
)
def test_only_needed_fields_are_read(spark, small_dir, name, used, unused):
    schemas = re.findall("ReadSchema: .*", getattr(catalog, name)(spark, small_dir)._jdf.queryExecution().explainString(formatted(spark)))
    assert schemas and all(used in s and not any(f"{u}:" in s for u in unused) for s in schemas), schemas


def test_top_k_is_a_group_limit(spark, small_dir):
    text = plan(catalog.top_hits_per_topic(spark, small_dir))
    assert "WindowGroupLimit" in text
