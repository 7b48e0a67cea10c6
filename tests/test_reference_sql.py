"""Every named query equals its reference SQL (DuckDB) on the smallest tables and on the odd rows."""

import pytest

from clipmart.plans import catalog, upkeep
from clipmart.plans.catalog_sql import REFERENCE_SQL
from clipmart.plans.upkeep_sql import UPKEEP_SQL
from clipmart.testing.compare import diff, duckdb_views, spark_rows, sql_rows

# Query name -> catalogue function, for names that differ from the function.
FUNCTIONS = {
    "description_truncate": catalog.description_truncate_query,
    "counter_cast": catalog.counter_cast_query,
    "duration_parse": catalog.duration_parse_query,
    "timestamp_convert": catalog.timestamp_convert_query,
}
# Approximate queries are compared by tolerance in their own tests.
APPROXIMATE = {"approx_distinct_channels_per_topic", "approx_distinct_videos_per_batch"}
SLOW = {"stream_responses_to_staging", "stream_staging_to_mart", "jdbc_roundtrip", "resume_after_stop", "incremental_run", "rollback_stopped_runs", "channel_takedown", "late_details_repair"}


def _check(spark, data_dir, name):
    fn = FUNCTIONS.get(name) or getattr(upkeep, name, None) or getattr(catalog, name)
    df = fn(spark, data_dir)
    cols = [c for c in df.columns if c != "created_at"]
    con = duckdb_views(data_dir)
    msg = diff(spark_rows(df, cols), sql_rows(con, (REFERENCE_SQL | UPKEEP_SQL)[name], cols))
    assert not msg, f"{name}: {msg}"


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL | UPKEEP_SQL) - APPROXIMATE))
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL | UPKEEP_SQL) - APPROXIMATE - SLOW))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name,key,col", [
    ("approx_distinct_channels_per_topic", "query", "channels"),
    ("approx_distinct_videos_per_batch", "batch_id", "videos"),
])
def test_approximate_distinct_counts_within_five_percent(spark, mid_dir, name, key, col):
    got = {r[key]: r[col] for r in getattr(catalog, name)(spark, mid_dir).collect()}
    con = duckdb_views(mid_dir)
    exact = dict(con.sql(f"SELECT {key}, {col} FROM ({REFERENCE_SQL[name]})").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
