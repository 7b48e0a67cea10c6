"""Scalar conversions of landed text fields.

Everything here is a Column expression, so it stays inside whole-stage code generation. ANSI mode
is on in Spark 4, so every conversion that may fail uses a ``try_`` form or is guarded by a
pattern and yields NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else (\A and \z, so a trailing newline does not match).
DIGITS = r"\A[0-9]+\z"

# ISO-8601 durations P[nW][nD][T[nH][nM][nS]]: at least one number, and a T part that is not empty.
DURATION_PATTERN = r"\AP(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"

# 'YYYY-MM-DDTHH:MM:SSZ', optionally with '.' and 1 to 9 fraction digits before the Z.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"
SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Most whole seconds in a day-to-second interval, which counts microseconds in 64 bits.
MAX_INTERVAL_SECONDS = (2**63 - 1) // 10**6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter_cast(c: str | Column) -> Column:
    """Text counter to bigint: digits only and within 64 bits, else NULL.

    Signs, separators ('12,345'), spaces, exponents and words ('n/a') give NULL; leading zeros are fine.
    """
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def duration_seconds(c: str | Column) -> Column:
    """ISO-8601 duration text to whole seconds (bigint), NULL when it does not parse or no interval can hold it."""
    c = _col(c)
    total = _try_duration_total(c)
    return F.when(c.rlike(DURATION_PATTERN) & (total <= F.lit(MAX_INTERVAL_SECONDS)), total)


def _try_duration_total(c: Column) -> Column:
    # An absent part is 0; numbers beyond 64 bits, and sums beyond them, are NULL.
    def part(i: int) -> Column:
        digits = F.regexp_extract(c, DURATION_PATTERN, i)
        return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))

    total = F.try_multiply(part(1), F.lit(604800))
    total = F.try_add(total, F.try_multiply(part(2), F.lit(86400)))
    total = F.try_add(total, F.try_multiply(part(3), F.lit(3600)))
    total = F.try_add(total, F.try_multiply(part(4), F.lit(60)))
    total = F.try_add(total, part(5))
    return total


def duration_parse(c: str | Column) -> Column:
    """ISO-8601 duration text to ``interval day to second``, NULL when it does not parse."""
    return seconds_interval(duration_seconds(c))


def seconds_interval(secs: Column) -> Column:
    """Whole seconds as an interval, built from days and the rest so that its whole range can be reached."""
    days, rest = (secs / 86400).cast("int"), (secs % 86400).cast("decimal(18,6)")
    return F.when(secs.isNotNull(), F.make_dt_interval(days, F.lit(0), F.lit(0), rest))


def timestamp_convert(c: str | Column) -> Column:
    """Publication time text to a UTC instant; NULL for other layouts, zones or impossible dates."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def second_text(c: str | Column) -> Column:
    """An instant formatted to whole seconds as 'YYYY-MM-DDTHH:MM:SSZ' (fractions dropped)."""
    return F.date_format(_col(c), SECOND_FORMAT)


def description_truncate(c: str | Column, n: int = 250) -> Column:
    """The first ``n`` code points of a text; NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def tags_state(c: str | Column) -> Column:
    """'missing' for a NULL tag list, 'empty' for [], else 'present'."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("missing")).when(F.size(c) == 0, F.lit("empty")).otherwise(F.lit("present"))


def date_parts(ts: str | Column) -> list[Column]:
    """The UTC day of an instant with its year, month and day of month."""
    d = F.to_date(_col(ts))
    return [
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]
