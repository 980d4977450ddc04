"""Deliveries are ingested and merged once, whatever is repeated or breaks off."""

import pytest
from pyspark.sql import functions as F

from batchlens.plans import exports
from batchlens.sources.export_store import ExportStore
from batchlens.sources.tables import read_batches, read_landing_lines


def _equal(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_deliveries_twice_change_nothing(spark, request, folder, tmp_path):
    base, store = request.getfixturevalue(folder), str(tmp_path / "store")
    once = exports.upsert_batch_revisions(spark, base, store)
    twice = exports.upsert_batch_revisions(spark, base, store)
    assert once.inputFiles() == twice.inputFiles()
    assert _equal(once, exports.upsert_batch_revisions(spark, base))


def test_files_arriving_in_turns_give_the_same_rows(spark, small_dir, tmp_path):
    lines = read_landing_lines(spark, small_dir)
    arrivals = sorted(r["arrived_at"] for r in lines.select("arrived_at").distinct().collect())
    middle = arrivals[len(arrivals) // 2]
    store = ExportStore(spark, str(tmp_path / "store"), base=read_batches(spark, small_dir))
    store.ingest(lines.where(F.col("arrived_at") <= F.lit(middle)))
    store.ingest(lines)
    assert _equal(store.rows(), exports.valid_export_rows(spark, small_dir))
    assert _equal(store.quarantine(), exports.quarantine_bad_lines(spark, small_dir))


def test_leftovers_of_a_broken_run_are_not_read(spark, small_dir, tmp_path):
    store = ExportStore(spark, str(tmp_path / "store"))
    rows = exports.valid_export_rows(spark, small_dir)
    rows.write.parquet(f"{store.path}/rows/run=broken")
    assert store.rows().isEmpty()
    store.ingest(read_landing_lines(spark, small_dir))
    assert _equal(store.rows(), rows)
