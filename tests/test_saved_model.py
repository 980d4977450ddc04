"""The saved quality model: loaded by another application, and unchanged by what it scores."""

import json
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchlens.ml import forest
from batchlens.ml.saved import ModelStore
from batchlens.plans import batch, models, saved_model
from batchlens.schema import BATCH_COLUMNS

SECOND_APPLICATION = """
import json, sys
from pyspark.sql import SparkSession
from batchlens.ml import forest
from batchlens.plans import saved_model

def no_fit(*args, **more):
    raise AssertionError("a saved model must not be fitted again")

forest.RandomForestRegressor.fit = forest.tune_forest = no_fit
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
scored = saved_model.score_pending_with_saved_model(spark, *sys.argv[1:])
print(json.dumps([[r.batch_id, r.brew_date, r.predicted_quality] for r in scored.collect()]))
"""


@pytest.fixture(scope="module")
def store_dir(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    saved_model.save_quality_model(spark, small_dir, path)
    return path


def test_another_application_scores_without_fitting(spark, small_dir, store_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run(
        [sys.executable, "-c", SECOND_APPLICATION, small_dir, store_dir], capture_output=True, text=True, timeout=300, env={**os.environ, "PYTHONPATH": root}
    )
    assert run.returncode == 0, run.stderr[-2000:]
    scored = [tuple(r) for r in json.loads(run.stdout.splitlines()[-1])]
    expected = models.score_pending_batches(spark, small_dir).select("batch_id", "brew_date", "predicted_quality").collect()
    assert len(scored) > 0 and Counter(scored) == Counter(tuple(r) for r in expected)


def test_a_table_version_is_saved_once(spark, small_dir, store_dir):
    saved_model.save_quality_model(spark, small_dir, store_dir)
    saved = ModelStore(spark, store_dir).saved().collect()
    assert len(saved) == 1
    best = models.best_forest_params(spark, small_dir).first()
    assert (saved[0].num_trees, saved[0].max_depth, saved[0].train_rows) == (best.num_trees, best.max_depth, best.train_rows)


def test_monitoring_counts_every_new_batch_by_month(spark, small_dir, store_dir):
    months = {r.month: r for r in saved_model.monitor_saved_model(spark, small_dir, store_dir).collect()}
    from batchlens.plans.exports import valid_export_rows
    from batchlens.sources.tables import read_batches

    known = {r[0] for r in read_batches(spark, small_dir).select("batch_id").collect()}
    new = [r for r in valid_export_rows(spark, small_dir).collect() if r.batch_id is not None and r.batch_id not in known]
    counted = Counter(r.arrived_at.date().replace(day=1) for r in new)
    assert {m: r.n_rows for m, r in months.items()} == counted
    complete = Counter(
        r.arrived_at.date().replace(day=1) for r in new if all(r[c] is not None and r[c] == r[c] for c in BATCH_COLUMNS)
    )
    for month, r in months.items():
        assert r.n_scored <= complete[month]
        if r.n_scored:
            assert r.rmse >= r.mae >= 0 and r.base_rmse >= 0 and 1 <= r.mean_prediction <= 10
        else:
            assert r.rmse is r.mae is r.mean_label is r.base_rmse is None
    assert sum(r.n_scored for r in months.values()) > 0


def test_left_out_rows_are_counted(spark, small_dir):
    stored = batch.model_rows(spark, small_dir)
    enriched = batch.prepare_batches(spark, small_dir).count()
    assert stored.n_left_out == batch.invalid_feature_rows(spark, small_dir).count() > 0
    assert (stored.n_rows, stored.rows.count()) == (enriched, enriched - stored.n_left_out)
    pending = models.pending_model_rows(spark, small_dir)
    written = spark.read.parquet(f"{pending.path}/counts").first()
    assert written.n_left_out == pending.n_left_out == pending.n_rows - pending.rows.count() > 0


def test_copies_of_one_record_are_spread_over_tasks(spark):
    one = spark.range(100_000).select(F.lit(1).alias("batch_id"), F.lit(7).alias("label"), F.array(F.lit(1.0), F.lit(2.0)).alias("features"))
    other = spark.createDataFrame([(2, 8, [3.0, 4.0]), (None, None, [5.0, 6.0])], "batch_id int, label int, features array<double>")
    rows = one.unionByName(other)
    laid_out = forest.training_frame(rows)
    sizes = [r["count"] for r in laid_out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_002 and len(sizes) > 3 and max(sizes) < 50_000
    assert laid_out.select("batch_id", "label", "features").exceptAll(rows).isEmpty()
    # The layout follows from the rows, not from how they came or how the session is set.
    place = lambda df: Counter(df.select(F.spark_partition_id(), "batch_id").collect())
    assert place(forest.training_frame(rows.repartition(5))) == place(laid_out)
