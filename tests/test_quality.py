"""Integrity checks count each declared rule, zeros included (the rows are made up for the tests)."""

import datetime as dt

from clipmart import schemas
from clipmart.operators.mart import Mart, empty_mart
from clipmart.operators.quality import constraint_violations


def test_violations(spark):
    m = empty_mart(spark)
    t = dict(m.tables)

    def frame(name, rows):
        return spark.createDataFrame(rows, schemas.extended(schemas.MART[name], (schemas.LOADED_BATCH, schemas.LONG)))

    t["dim_language"] = frame("dim_language", [(1, None, 1), (1, "en", 1), (2, "x" * 11, 1)])
    t["dim_video"] = frame("dim_video", [("v1", None, None, 9, None, None, 1), ("v2", "t" * 256, None, 1, dt.timedelta(seconds=5), [], 1)])
    t["dim_video_query"] = frame("dim_video_query", [("v3", 1, 1)])
    run_log = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (1, dt.datetime(2026, 1, 1))], schemas.RUN_LOG)
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in constraint_violations(Mart(t), run_log).collect()}
    assert len(got) == 41
    nonzero = {k: v for k, v in got.items() if v}
    assert nonzero == {
        ("dim_language", "lang_id", "primary_key"): 2,
        ("run_log", "run_id", "primary_key"): 2,
        ("dim_language", "default_audio_language", "max_length"): 1,
        ("dim_video", "lang_id", "foreign_key"): 1,
        ("dim_video", "video_title", "not_null"): 1,
        ("dim_video", "video_duration", "not_null"): 1,
        ("dim_video", "video_title", "max_length"): 1,
        ("dim_video_query", "video_id", "foreign_key"): 1,
        ("dim_video_query", "query_id", "foreign_key"): 1,
    }
