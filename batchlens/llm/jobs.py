"""Corpus jobs: each reads its tables from a folder and runs one operator.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
operators hold the production parameters as defaults.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import (
    best_fit,
    decontaminate,
    line_rules,
    lz_dedup,
    near_dedup,
    packing,
    page_text,
    quality,
    secret_scan,
    sharding,
    suffix_dedup,
    vector_codes,
)
from batchlens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    documents = _read(spark, data_dir, "documents")
    model = quality.train_quality_model(documents, _read(spark, data_dir, "labels"))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents placed in training sequences of 2048 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its place."""
    return decontaminate.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by kind, with their places."""
    found, _ = secret_scan.scan_versions(_read(spark, data_dir, "documents"))
    kinds = secret_scan.BASE_KINDS
    found_kinds = F.col("findings.kind")
    counts = [F.size(F.array_remove(found_kinds, k)) for k in kinds]
    counts = [(F.size("findings") - n).cast("bigint").alias(f"n_{k}") for k, n in zip(kinds, counts, strict=True)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.spans_text(F.col("findings"), kinds), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by extendible hashing under a byte limit."""
    return sharding.assign_shards(_read(spark, data_dir, "documents"))


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level cleaning figures and the verdict on every document."""
    return line_rules.clean_lines(_read(spark, data_dir, "documents")).drop("clean_text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicate_groups(_read(spark, data_dir, "documents"), width=4)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, data_dir, "pages")
    return page_text.extract_main_text(pages, page_text.fit_on_sample(pages))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that stand earlier in the corpus."""
    left = lz_dedup.remove_repeated_words(_read(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that documents with smaller ids hold."""
    left = suffix_dedup.remove_repeated_strings(_read(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def code_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with their errors and the codebooks' digest."""
    codes, codebooks = vector_codes.compress_vectors(_read(spark, data_dir, "embeddings"))
    digest = F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)


def pack_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best fit finds, cut only where longer."""
    return best_fit.pack_best_fit(_read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")
