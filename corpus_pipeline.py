"""Prepare a document table for training: drop junk, near-duplicates and benchmark passages, mask
personal data, and pack what is left into sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with all their
columns; the last one returns packed pieces. ``run`` writes each stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble.llm.benchmark_overlap import benchmark_passages
from grumble.llm.jobs import LEAST_QUALITY
from grumble.llm.near_text import near_duplicates
from grumble.llm.packing import pack_documents
from grumble.llm.private_data import mask_private_data
from grumble.llm.quality import fit_quality, is_abusive, quality_of
from grumble.sources.store import snapshot


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the same documents, takes for junk, and
    abusive ones. Null and empty texts show no sign of junk and are kept, as far as the classifier
    finds most texts good."""
    return docs.where((quality_of("text", fit_quality(docs)) >= LEAST_QUALITY) & ~is_abusive("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates. Documents
    without doc_id are kept; rows that repeat a doc_id are kept or dropped together."""
    others = near_duplicates(_texts(docs)).where("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark in ``data_dir``."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = benchmark_passages(_texts(docs), benchmark).select(F.col("id").alias("doc_id"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = docs.withColumn("text", mask_private_data("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return pack_documents(_texts(docs)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
