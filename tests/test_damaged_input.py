"""Damaged and extreme input: long lines, large ids, constant columns, tables without charted months."""

import datetime

from batchlens.operators import clean, exports
from batchlens.plans import batch
from batchlens.schema import BATCH_SCHEMA


def _lines(spark, lines):
    at = datetime.datetime(2024, 1, 1)
    rows = [("f.csv", n + 2, line, at) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp_ntz")


def test_long_lines_do_not_stop_the_parser(spark):
    style = "x" * 100_000
    good = f'1,2024-01-01,"{style}",Kegs,Bar,3,20.5,5.2,1.05,5.0,30,10,1:0.3:0.2,100,50.5,8.1,80.0,1.0,1.0,1.0'
    empty = '2,2024-01-01,"",Kegs,Bar,"",20.5,5.2,1.05,5.0,30,10,1:0.3:0.2,100,50.5,8.1,80.0,1.0,1.0,1.0'
    parsed = exports.parse_lines(_lines(spark, [good, "," * 20_000, empty])).orderBy("line_no").collect()
    assert parsed[0].reject_reason is None and parsed[0].beer_style == style
    assert parsed[1].reject_reason == "expected 20 fields, found 20001"
    assert parsed[2].reject_reason is None and parsed[2].beer_style is None and parsed[2].fermentation_time is None


def test_large_ids_keep_every_digit(spark):
    rows = spark.createDataFrame([(str(2**53 + 1),), ("8.7",), ("x",)], "id string")
    assert [r.id for r in clean.cast_columns(rows, {"id": "bigint"}).collect()] == [2**53 + 1, 8, None]


def test_status_has_every_metric_without_any_month(spark, tmp_path):
    spark.createDataFrame([], BATCH_SCHEMA).write.parquet(str(tmp_path / "brew_batches.parquet"))
    status = batch.control_status(spark, str(tmp_path)).collect()
    assert len(status) == 2
    assert all((r.n_months, r.n_violations, r.in_control) == (0, 0, True) for r in status)
