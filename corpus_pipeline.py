"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``folder`` holds
the source tables, and returns what it keeps with the columns of ``documents``; the last one
returns the packed pieces. ``run`` writes each step's result and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omzet.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from omzet.session import job_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out repeated lines; a document left without a word goes."""
    # The other columns come along as one, so that their names can't clash.
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    left = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")), carried=("row",))
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return left.filter(F.col("text").rlike(r"\S")).select(columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return jaccard_join.drop_similar(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), job_folder(spark, "corpus-pipeline")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{step}")
        docs = spark.read.parquet(f"{results}/{step}")
    return docs
