"""The operators of this package as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.llm import (
    decontamination,
    example_packing,
    hidden_markov,
    jaccard_join,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    surrogates,
    vector_codes,
    warc,
)
from omzet.session import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line holds."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of passwords, keys and tokens in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str, key: str = "replace-me") -> DataFrame:
    """Every document with personal data replaced; pass a secret ``key`` of your own."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pages as web archives and report what reading them back gives."""
    archives = job_folder(spark, "archives")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    page = lambda name: F.nullif(F.regexp_extract(name, "<urn:page:(.*)>", 1), F.lit(""))
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archives).select(
        page("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").cast(id_type).alias("refers_to"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept failed_rules".split()
    return quality_rules.quality_verdicts(_table(spark, folder, "documents")).select(columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document is in, and its number of links."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands verbatim in the benchmark."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document under a model of the whole corpus."""
    return hidden_markov.score_texts(_table(spark, folder, "documents"))


def vector_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a short code, with the error that it brings."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def packed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in short training sequences without padding."""
    return example_packing.pack_for_training(_table(spark, folder, "documents"), cut=True)
