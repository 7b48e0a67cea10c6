"""The corpus operators applied to whole tables; each query takes a session and the folder of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmart.llm import bpe, decontaminate, language, licences, line_dedup, ngram_join, passages, pii, quality, ranked_search, vectors


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text, of every document."""
    tokens = bpe.encode(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "n_tokens", "token_ids")
    tokens = tokens.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return bpe.decode(tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    fitted = language.fit_from(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs.select("doc_id", "text"), fitted)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts by base kind and a digest of their spans."""
    found = pii.find(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "found")
    base = [k.name for k in pii.BASE_KINDS]
    return found.select(
        "doc_id",
        *(pii.count_of(F.col("found"), k).alias(f"n_{k}") for k in base),
        F.sha2(pii.listed(F.filter("found", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        pii.listed(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items' ids and coverage."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where(F.size("leaks") > 0)
    return found.select("doc_id", F.transform("leaks", lambda x: x["item_id"]).alias("item_ids"), F.array_max(F.transform("leaks", lambda x: x["coverage"])).alias("coverage"), "leaks")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or reproduced in documents, one row for each passage."""
    found = licences.scan(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licences")
    return found.select("doc_id", F.inline("licences"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings, one row for each vector."""
    return vectors.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents with similar sets of word shingles, one row for each document."""
    return ngram_join.near_duplicates(documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, or differ from one in a single word."""
    return line_dedup.repeated_lines(documents(spark, data_dir)).select("doc_id", "n", "near")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere, as counts and a digest."""
    kept = passages.without_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model fitted on two thirds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where(~quality.held_out(F.col("doc_id")))
    fitted = quality.fit_from(docs, labels, "quality", metadata=["n_chars"])
    found = quality.score(docs, fitted).withColumnRenamed("quality_score", "score")
    return found.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
