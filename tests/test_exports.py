"""Export parsing, quarantine and merging."""

import duckdb
import pytest
from pyspark.sql import functions as F

from batchlens.operators import exports as ops
from batchlens.plans import exports
from batchlens.schema import BATCH_COLUMNS
from tests.support import same_rows

# A made-up export line used to build valid and broken variants.
GOOD = "1,2021-01-01 08:00:00,IPA,Kegs,North,12,18.5,4.8,1.05,5.1,30,10,1:0.3:0.2,100,100.0,8.99,80.0,2.0,2.5,1.5"

CASES = [
    (GOOD, None, {"location": "North"}),
    (GOOD + "\r", None, {"location": "North"}),
    (GOOD.replace("North", '"North, Stall 4"'), None, {"location": "North, Stall 4"}),
    (GOOD.replace("IPA", '"Say ""hi"""'), None, {"beer_style": 'Say "hi"'}),
    (GOOD.replace("IPA", ""), None, {"beer_style": None}),
    (GOOD.replace("8.99", "NaN"), None, {}),
    ("", "empty line", {}),
    ("#### export interrupted, resend requested ####", "expected 20 fields, found 2", {}),
    (GOOD + ",extra", "expected 20 fields, found 21", {}),
    (GOOD.replace("North", '"North'), "malformed csv record", {}),
    (GOOD.replace(",100,", ",1506.0,"), "invalid volume_produced", {}),
    (GOOD.replace("8.99", "n/a"), "invalid quality_score", {}),
    (GOOD + "\r\r", "invalid loss_during_bottling_kegging", {}),
    ("99999999999999999999" + GOOD[1:], "invalid batch_id", {}),
]


def test_line_parsing(spark):
    rows = [("f", i + 2, line) for i, (line, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn(
        "arrived_at", F.lit(None).cast("timestamp_ntz")
    )
    out = {r["line_no"]: r for r in ops.parse_lines(df).collect()}
    for i, (_, reason, values) in enumerate(CASES):
        r = out[i + 2]
        assert r["reject_reason"] == reason, (i, r["reject_reason"])
        for k, v in values.items():
            assert r[k] == v
    assert out[7]["quality_score"] != out[7]["quality_score"]  # NaN kept as a value


def _first_delivery_lines(base):
    con = duckdb.connect()
    return con.execute(
        f"""
        WITH l AS (SELECT * FROM read_parquet('{base}/landing_lines.parquet')),
        f AS (SELECT file_name, min(arrived_at) AS first FROM l GROUP BY file_name)
        SELECT l.file_name, l.line_no FROM l JOIN f ON l.file_name = f.file_name AND l.arrived_at = f.first
        WHERE l.line_no <> 1
        """
    ).fetchall()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_valid_and_rejected_cover_first_deliveries(spark, request, folder):
    base = request.getfixturevalue(folder)
    valid = exports.ingest_batch_exports(spark, base).select("file_name", "line_no").collect()
    bad = exports.quarantine_bad_lines(spark, base).select("file_name", "line_no").collect()
    got = sorted(tuple(r) for r in valid + bad)
    assert got == sorted(_first_delivery_lines(base))
    assert exports.ingest_batch_exports(spark, base).columns == [*BATCH_COLUMNS, "file_name", "line_no", "arrived_at"]


def test_delivery_summary_adds_up(spark, odd_dir):
    summary = exports.ingest_delivery_summary(spark, odd_dir).collect()
    valid = exports.ingest_batch_exports(spark, odd_dir).count()
    bad = exports.quarantine_bad_lines(spark, odd_dir).count()
    assert sum(r["n_valid"] for r in summary) == valid
    assert sum(r["n_rejected"] for r in summary) == bad
    for r in summary:
        if r["redelivery"]:
            assert r["n_valid"] == 0 and r["n_rejected"] == 0
        else:
            assert r["n_valid"] + r["n_rejected"] == r["n_lines"] - 1


def test_upsert_replaces_inserts_and_is_idempotent(spark, small_dir):
    merged = exports.upsert_batch_revisions(spark, small_dir)
    versions = exports.source_versions(spark, small_dir)
    keys = [r["batch_id"] for r in versions.select("batch_id").collect()]
    counts = {r["batch_id"]: r["count"] for r in merged.filter(F.col("batch_id").isin(keys)).groupBy("batch_id").count().collect()}
    assert all(counts[k] == 1 for k in keys)
    again = ops.upsert(merged, versions.select(*BATCH_COLUMNS))
    ok, why = same_rows(again.collect(), merged.collect(), rel=0.0)
    assert ok, why


def test_schema_inference(spark, small_dir):
    inferred = {r["column"]: r for r in exports.infer_export_schema(spark, small_dir).collect()}
    assert len(inferred) == 20
    assert inferred["beer_style"]["inferred_type"] == "STRING"
    assert inferred["temperature"]["inferred_type"] == "DOUBLE"
    assert inferred["fermentation_time"]["inferred_type"] in ("INT", "DOUBLE", "STRING")
    assert inferred["batch_id"]["declared_type"] == "BIGINT"


def test_revision_changes_match_versions(spark, small_dir):
    changes = exports.revision_changes(spark, small_dir).collect()
    batches = spark.read.parquet(f"{small_dir}/brew_batches.parquet")
    old_keys = {r["batch_id"] for r in batches.select("batch_id").distinct().collect()}
    assert all(r["batch_id"] in old_keys for r in changes)
    assert all(r["n_old_rows"] >= 1 for r in changes)


def test_numbers_at_the_edge_of_their_types_are_judged_one_by_one(spark):
    lines = {
        GOOD.replace(",12,", ',"12",'): None,
        GOOD.replace(",12,", ",2147483647,"): None,
        GOOD.replace(",12,", ",2147483648,"): "invalid fermentation_time",
        GOOD.replace(",12,", ", 12,"): "invalid fermentation_time",
        GOOD.replace("18.5", "+.5e-3"): None,
        GOOD.replace("18.5", '"n/a"'): "invalid temperature",
        "9223372036854775807" + GOOD[1:]: None,
        "9223372036854775808" + GOOD[1:]: "invalid batch_id",
    }
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.reject_reason for r in ops.parse_lines(frame).collect()} == lines
