"""From raw documents to token ids: what cannot be read, repeats itself or gives away a benchmark goes.

Each stage takes the session, the documents that the stage before it kept, and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart.llm import bpe, decontaminate, language, line_dedup, ngram_join
from clipmart.session import work_dir


LEAST_SCORE = 0.5  # mean chance of a document's language over its words


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are in one known language for the most part, and name it where the document doesn't.

    Documents without letters or text go. Where no document names its language, all with a letter stay.
    """
    model = language.fit_from(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Columns get names of their own, so that none of docs meets those that identify() adds.
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    found = language.identify(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), model, text=names["text"])
    found = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return found.select(*[(F.coalesce(n, "lang_pred") if c == "lang" else F.col(n)).alias(c) for c, n in names.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier line repeats; documents with no other lines go."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return bpe.encode(docs.select("doc_id", "source", "text"), decodes="decodes")


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each one's result is written to the shared folder of the session."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
