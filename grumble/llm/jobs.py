"""Corpus jobs: each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grumble.llm.benchmark_overlap import benchmark_passages
from grumble.llm.centroids import cluster_vectors
from grumble.llm.language_id import fit_languages, identify_languages
from grumble.llm.language_model import score_texts
from grumble.llm.licenses import scan_licenses
from grumble.llm.mixing import mix_sources
from grumble.llm.near_text import near_duplicates
from grumble.llm.near_vectors import near_vectors
from grumble.llm.packing import pack_documents
from grumble.llm.private_data import BASE_KINDS, private_spans
from grumble.llm.quality import fit_quality, score_quality
from grumble.llm.search import search

#: Documents that score lower are junk.
LEAST_QUALITY = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and the class of near-duplicates it
    belongs to, named after the smallest doc_id."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1024 tokens."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return pack_documents(docs).withColumnRenamed("id", "doc_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group")


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, numbers and identifiers of persons in every document, with their positions."""
    found = _documents(spark, data_dir).select("doc_id", private_spans("text").alias("found"))
    return found.select(
        "doc_id", *(f"found.n_{x}" for x in BASE_KINDS), F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model learnt from six sevenths of them."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return score_texts(docs).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to nearly equal ones of its label, its group, and whether it is the
    one of the group to keep."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_vectors(vectors).withColumnRenamed("id", "vec_id")


def license_notices_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their wording's differences from the usual one."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return scan_licenses(docs).withColumnRenamed("id", "doc_id")


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and where."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, by its text, markup and host."""
    tables = fit_languages(_documents(spark, data_dir).select("text", F.col("lang").alias("language")))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("id"), "url", "html")
    return identify_languages(pages, tables).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being prose rather than junk, whether it is abusive, and whether
    to keep it."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select(
        F.col("id").alias("doc_id"), "score", "abusive", ((F.col("score") >= LEAST_QUALITY) & ~F.col("abusive")).alias("keep"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return search(docs, items).withColumnRenamed("id", "doc_id")


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    docs = _documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text", "source")
    return mix_sources(docs).withColumnRenamed("id", "doc_id")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among 16, its distance to the centroid, and how tight clusters are."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return cluster_vectors(vectors).withColumnRenamed("id", "vec_id")
