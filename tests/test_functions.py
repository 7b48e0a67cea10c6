"""Scalar conversions on hand-written edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from clipmart.functions import counter_cast, description_truncate, duration_parse, duration_seconds, second_text, tags_state, timestamp_convert


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_counter_cast(spark):
    vals = ["12", "007", "3000000000", "9223372036854775807", "9223372036854775808", "-7", "12,345", "1e3", " 12", "12\n", "", "n/a", None]
    got = [r[0] for r in one_col(spark, vals).select(counter_cast("v")).collect()]
    assert got == [12, 7, 3000000000, 9223372036854775807, None, None, None, None, None, None, None, None, None]


def test_duration_seconds(spark):
    vals = ["PT1H2M3S", "PT15M", "P1DT2H", "P0D", "P1W", "P", "PT", "P1Y2M", "PT1.5S", "pt1s", "", "junk", "P1DT", None, "P2W3DT4H5M6S"]
    got = [r[0] for r in one_col(spark, vals).select(duration_seconds("v")).collect()]
    assert got == [3723, 900, 93600, 0, 604800, None, None, None, None, None, None, None, None, None, 2 * 604800 + 3 * 86400 + 4 * 3600 + 5 * 60 + 6]


def test_very_long_durations(spark):
    vals = ["P12000000D", "PT99999999999999999999S", "P106751991D", "P106751992D", "PT9223372036854775807H"]
    rows = one_col(spark, vals).select(duration_seconds("v"), duration_parse("v").isNull()).collect()
    assert [tuple(r) for r in rows] == [(12000000 * 86400, False), (None, True), (106751991 * 86400, False), (None, True), (None, True)]


def test_timestamp_convert(spark):
    vals = [
        "2026-02-01T11:01:25Z", "2026-02-01T11:01:25.5Z", "2026-02-01T11:01:25.123456789Z", "2026-02-30T11:01:25Z",
        "2026-02-01T24:00:00Z", "2026-02-01T11:01:25+01:00", "2026-02-01 11:01:25Z", "2026-02-01T11:01:25.Z", "", "junk", None,
    ]
    rows = one_col(spark, vals).select(timestamp_convert("v").alias("t")).select("t", second_text("t").alias("s")).collect()
    got = [r["t"] for r in rows]
    assert got[0] == dt.datetime(2026, 2, 1, 11, 1, 25)
    assert got[1] == dt.datetime(2026, 2, 1, 11, 1, 25, 500000)
    assert got[2] == dt.datetime(2026, 2, 1, 11, 1, 25, 123456)
    assert got[3:] == [None] * 8
    assert rows[2]["s"] == "2026-02-01T11:01:25Z"


def test_description_truncate_counts_code_points(spark):
    emoji = "\U0001F600"
    df = one_col(spark, [emoji * 250, emoji * 251, "short", None]).select(description_truncate("v", 250).alias("d"))
    got = [r[0] for r in df.collect()]
    assert got[0] == emoji * 250 and got[1] == emoji * 250 and got[2] == "short" and got[3] is None


def test_tags_state(spark):
    df = spark.createDataFrame([(None,), ([],), (["a", "a"],)], "v array<string>")
    assert [r[0] for r in df.select(tags_state("v")).collect()] == ["missing", "empty", "present"]
    assert [r[0] for r in df.select(F.col("v")).collect()] == [None, [], ["a", "a"]]
