"""The corpus pipeline on planted rows, and the columns of every corpus job.

All planted texts and credentials are made up for the test.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchlens.llm import jobs
from batchlens.sources.tables import table_path

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(table_path(small_dir, "documents"))


def _planted(spark, documents, rows):
    """Rows (doc_id, text) with all columns of the documents."""
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    others = [F.lit(None).cast(documents.schema[c].dataType).alias(c) for c in documents.columns if c not in ("doc_id", "text", "n_chars")]
    return made.select("*", F.length("text").cast(documents.schema["n_chars"].dataType).alias("n_chars"), *others).select(*documents.columns)


def _sentence(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_one_row_of_every_group_stays(spark, documents, small_dir):
    rng = random.Random(1)
    text, other = _sentence(rng, 300), _sentence(rng, 300)
    near = text.replace(text.split()[100], "changed")
    rows = [(5, text), (5, text), (None, text), (None, near), (6, near), (7, other), (None, None), (8, None), (9, "")]
    kept = STAGES["near-duplicate removal"](spark, _planted(spark, documents, rows), small_dir)
    assert kept.columns == documents.columns
    texts = [r.text for r in kept.collect()]
    assert sum(t in (text, near) for t in texts) == 1 and texts.count(other) == 1
    assert sum(not t for t in texts) == 3


def test_rows_with_benchmark_items_go(spark, documents, small_dir):
    item = max((r.text for r in spark.read.parquet(table_path(small_dir, "benchmark")).collect()), key=len)
    rng = random.Random(2)
    clean = [(1, _sentence(rng, 80)), (None, _sentence(rng, 80)), (3, None)]
    leaks = [(1, f"{_sentence(rng, 40)} {item}"), (None, f"{item} {_sentence(rng, 40)}")]
    kept = STAGES["benchmark decontamination"](spark, _planted(spark, documents, clean + leaks), small_dir)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(clean)


def test_dropping_few_rows_shuffles_no_texts(spark):
    docs = spark.range(50_000_000).selectExpr("id AS _row_number", "CAST(id AS STRING) AS text")
    few = spark.range(50_000_000).where("id IN (3, 4)").withColumnRenamed("id", "doc_id")
    kept = corpus_pipeline.without(docs.where("_row_number < 6"), few)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.text for r in kept.collect()) == ["0", "1", "2", "5"]


def test_secrets_are_masked_and_all_rows_stay(spark, documents, small_dir):
    rows = [(1, "the password: hunter2hunter2 is out"), (1, "nothing here"), (None, "token=abcdef123456"), (None, None)]
    masked = STAGES["secret masking"](spark, _planted(spark, documents, rows), small_dir).collect()
    assert len(masked) == 4
    texts = " ".join(r.text or "" for r in masked)
    assert "hunter2" not in texts and "abcdef123456" not in texts and "nothing here" in texts


def test_whole_run(spark, documents, small_dir, tmp_path):
    good = STAGES["quality classifier"](spark, documents, small_dir)
    assert 0 < good.count() < documents.count() and good.columns == documents.columns
    text = good.where("lang = 'en'").orderBy(F.desc("n_chars")).first().text
    item = max((r.text for r in spark.read.parquet(table_path(small_dir, "benchmark")).collect()), key=len)
    planted = _planted(spark, documents, [(900_001, text), (900_002, text + " more"), (900_003, f"{text[: len(text) // 3]} {item}")])
    documents.unionByName(planted).write.parquet(table_path(str(tmp_path), "documents"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(table_path(small_dir, name)).write.parquet(table_path(str(tmp_path), name))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 900_003 not in ids and len(ids & {900_001, 900_002}) < 2
    assert ids <= {r.doc_id for r in good.select("doc_id").collect()} | {900_001, 900_002}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


PIECE = ["start", "length", "ids_crc32"]


@pytest.mark.parametrize(
    "job, table, columns",
    [
        (jobs.score_document_quality, "documents", ["doc_id", "held_out", "score", "predicted"]),
        (jobs.remove_repeated_passages, "documents", ["doc_id", "n_words", "n_removed", "kept_sha256"]),
        (jobs.pack_documents, None, ["doc_id", *PIECE, "doc_tokens", "sequence_id", "offset"]),
        (jobs.find_benchmark_leaks, None, ["doc_id", "item_id", "first_word", "n_words", "overlap"]),
        (jobs.scan_document_secrets, "documents", ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]),
        (jobs.shard_documents, "documents", ["doc_id"]),
        (jobs.clean_document_lines, "documents", ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
        (jobs.group_near_duplicates, "documents", ["doc_id", "n_shingles", "component_id", "kept"]),
        (jobs.remove_repeated_bytes, "documents", ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
        (jobs.extract_page_text, "pages", ["page_id", "url", "text", "n_chars"]),
        (jobs.code_vectors, "embeddings", ["vec_id", "code", "error", "label_error", "codebooks_sha256"]),
        (jobs.pack_whole_documents, None, ["doc_id", "piece", *PIECE, "sequence_id", "offset"]),
    ],
)
def test_jobs_return_their_columns_for_every_row(spark, small_dir, job, table, columns):
    result = job(spark, small_dir)
    assert result.columns[: len(columns)] == columns
    key = columns[0]
    ids = Counter(r[0] for r in result.select(key).collect())
    if table:
        assert ids == Counter(r[0] for r in spark.read.parquet(table_path(small_dir, table)).select(key).collect())
    else:
        assert ids
