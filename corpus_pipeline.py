"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns what it keeps of ``docs``, with the same columns; the last one
returns the packed pieces.  ``run`` writes each step's result to the shared
checkpoint folder, so a lost executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import decontaminate, near_dedup, packing, quality, secret_scan
from batchlens.session import scratch_path, written_table
from batchlens.sources.tables import table_path

ROW = "_row_number"


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The model learns from the labels of documents still in ``docs``.
    """
    model = quality.train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality.quality_scorer(spark, model)("text") >= quality.THRESHOLD)


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for every row, and each number as doc_id beside its text.

    Rows are searched and removed by that number, so it does not matter
    whether doc_id is missing or repeated.  The numbers are written down:
    they stay the same when a task is repeated.
    """
    docs = written_table(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    return docs, docs.select(F.col(ROW).alias("doc_id"), "text")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The numbered ``docs`` but for those whose numbers ``rows`` holds as doc_id.

    The numbers are written first: few of them are then broadcast, and the texts are not shuffled.
    """
    dropped = written_table(rows.select(F.col("doc_id").alias(ROW)).distinct(), "dropped-rows")
    return docs.join(dropped, ROW, "left_anti").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of every near-duplicate group; repeated rows are one group."""
    docs, texts = numbered(docs)
    return without(docs, near_dedup.near_duplicate_groups(texts).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every row whose text holds a benchmark item."""
    docs, texts = numbered(docs)
    return without(docs, decontaminate.find_leaks(texts, spark.read.parquet(table_path(data_dir, "benchmark"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    findings, _ = secret_scan.scan_versions(docs)
    findings = (
        findings.where(F.size("findings") > 0)
        .dropDuplicates(["doc_id", "blob_id"])
        .select(F.col("doc_id").alias("found_in"), F.col("blob_id").alias("found_blob"), F.col("findings").alias("found"))
    )
    same = F.col("found_in").eqNullSafe(docs["doc_id"]) & (F.col("found_blob") == F.sha2(docs["text"], 256))
    text = F.when(F.col("found").isNull(), docs["text"]).otherwise(secret_scan.mask_secrets(docs["text"], F.col("found")))
    masked = docs.join(findings, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("found").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
