"""Integrity checks of the mart: declared primary keys, foreign keys, NOT NULLs and lengths.

Parquet enforces none of the declared constraints, so they are counted after each load. Every
rule is one aggregate or one anti join, and all rules come back as one frame, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmart.operators.mart import Mart

# Declared rules of the mart, as (table, column[, parent table]).
PRIMARY_KEYS = [
    ("dim_language", "lang_id"),
    ("dim_video", "video_id"),
    ("dim_date", "date_id"),
    ("dim_query", "query_id"),
    ("dim_channel", "channel_id"),
    ("run_log", "run_id"),
]
FOREIGN_KEYS = [
    ("dim_video", "lang_id", "dim_language"),
    ("fact_channel_stat", "channel_id", "dim_channel"),
    ("fact_channel_stat", "date_id", "dim_date"),
    ("fact_video_stat", "video_id", "dim_video"),
    ("fact_video_stat", "channel_id", "dim_channel"),
    ("fact_video_stat", "date_id", "dim_date"),
    ("dim_video_query", "video_id", "dim_video"),
    ("dim_video_query", "query_id", "dim_query"),
]
NOT_NULL = [
    ("dim_video", "video_title"),
    ("dim_video", "lang_id"),
    ("dim_video", "video_duration"),
    ("dim_date", "date"),
    ("dim_date", "year"),
    ("dim_date", "month"),
    ("dim_date", "day"),
    ("dim_query", "query_text"),
    ("fact_channel_stat", "channel_id"),
    ("fact_channel_stat", "date_id"),
    ("fact_video_stat", "video_id"),
    ("fact_video_stat", "channel_id"),
    ("fact_video_stat", "date_id"),
    ("fact_video_stat", "viewcount"),
    ("fact_video_stat", "likecount"),
    ("dim_video_query", "video_id"),
    ("dim_video_query", "query_id"),
    ("run_log", "start_date"),
]
MAX_LENGTH = [
    ("dim_language", "default_audio_language", 10),
    ("dim_video", "video_id", 255),
    ("dim_video", "video_title", 255),
    ("dim_channel", "channel_id", 255),
    ("dim_channel", "channel_title", 255),
    ("fact_channel_stat", "channel_id", 255),
    ("fact_video_stat", "video_id", 255),
    ("fact_video_stat", "channel_id", 255),
    ("dim_video_query", "video_id", 255),
]


def _row(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.sum(bad).alias("violations"))


def foreign_key_violations(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values with no parent row."""
    p = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = df.where(F.col(column).isNotNull()).join(p, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


def constraint_violations(mart: Mart, run_log: DataFrame, added: Mart | None = None) -> DataFrame:
    """One row per declared rule: ``table_name, column_name, rule, violations``.

    With ``added``, rows that a load is about to bring into ``mart``, only these rows, the rows that share their keys and
    their parents are looked at.
    """
    tables = {name: mart.public(name) for name in mart.tables} | {"run_log": run_log}
    rows = tables if added is None else {name: added.public(name) for name in added.tables} | {"run_log": run_log}
    parts = []
    for table, col in PRIMARY_KEYS:
        keyed = tables[table].select(col)
        if added is not None and table != "run_log":
            new = rows[table].select(col)
            keyed = keyed.join(new, col, "left_semi").union(new.where(F.col(col).isNull()))
        parts.append(_row(primary_key_violations(keyed, col), table, col, "primary_key"))
    for table, col, parent in FOREIGN_KEYS:
        parts.append(_row(foreign_key_violations(rows[table], col, tables[parent], col), table, col, "foreign_key"))
    # NOT NULL and length rules of one table share a single pass over it.
    by_table: dict[str, list] = {}
    for table, col in NOT_NULL:
        by_table.setdefault(table, []).append(("not_null", col, F.count_if(F.col(col).isNull())))
    for table, col, n in MAX_LENGTH:
        by_table.setdefault(table, []).append(("max_length", col, F.count_if(F.length(F.col(col)) > n)))
    for table, rules in by_table.items():
        counts = [F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), n.alias("violations")) for rule, col, n in rules]
        parts.append(rows[table].agg(F.array(*counts).alias("rules")).select(F.lit(table).alias("table_name"), F.inline("rules")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
