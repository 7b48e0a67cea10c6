"""Topics and responses as JSON, the way the search service returns them.

The topic list is one JSON object, ``{"queries": [...]}``. Responses are files with one JSON object a line, with the fields
of the landed tables. A missing field and an explicit null mean the same, and unknown fields are passed over. Lines that
are no JSON, or whose values don't fit their fields, are set aside, and all others load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart import schemas
from clipmart.sources.landed import Landed

UNREADABLE = "_unreadable"
RESPONSES = ("search_responses", "video_responses", "channel_responses")


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """The listed topic texts as the topics table, numbered in the order of the list."""
    listed = spark.read.text(path, wholetext=True).select(F.from_json("value", "queries array<string>").alias("topics"))
    return listed.select(F.posexplode("topics.queries").alias("n", "query")).select(F.col("n").cast("long").alias("topic_id"), "query")


def _parsed(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = schemas.extended(schemas.LANDED[name], (UNREADABLE, schemas.STR))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE}
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select("value", F.from_json("value", schema, options).alias("row"))


def read_responses(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One landed table from JSON lines, without those that can't be read."""
    return _parsed(spark, path, name).where(F.col(f"row.{UNREADABLE}").isNull() & F.col("row").isNotNull()).select("row.*").drop(UNREADABLE)


def unreadable(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lines of a table that were set aside, as ``source, document``."""
    bad = F.col("row").isNull() | F.col(f"row.{UNREADABLE}").isNotNull()
    return _parsed(spark, path, name).where(bad).select(F.lit(name).alias("source"), F.col("value").alias("document"))


def read_landed_json(spark: SparkSession, topics: str, responses: dict[str, str], run_log: DataFrame) -> Landed:
    """The inputs of the extraction job from JSON: the topic list's file and a path for each table of responses."""
    search, videos, channels = (read_responses(spark, responses[name], name) for name in RESPONSES)
    return Landed(run_log, read_topics(spark, topics), search, videos, channels)
