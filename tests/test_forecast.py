"""Forecasts of view counts, on counts made up for the tests and on held-out runs of the small tables."""

import datetime as dt

import pytest
from clipmart.plans import catalog

SNAPSHOT = "video_id string, batch_id long, fetched_at timestamp, published_at timestamp, viewcount long"
DAY = dt.datetime(2026, 1, 1)


def snapshots(spark, rows):
    return spark.createDataFrame([(v, b, DAY + dt.timedelta(days=day), p, n) for v, b, day, p, n in rows], SNAPSHOT)


def test_error_on_held_out_runs(spark, mid_dir):
    found = catalog.view_forecast(spark, mid_dir)
    rows = found.collect()
    errors = sorted(abs(r["predicted"] - r["views"]) / max(r["views"], 1) for r in rows)
    assert found.columns == ["video_id", "batch_id", "views", "predicted"] and min(r["batch_id"] for r in rows) > 120
    assert len(rows) > 50 and errors[len(errors) // 2] <= 0.1
