"""Laws that the learned models must satisfy (their values are learned, not fixed)."""

import math

import pytest
from pyspark.sql import functions as F

from batchlens.ml import forest
from batchlens.plans import batch, models


@pytest.fixture(scope="module")
def folder(small_dir):
    return small_dir


def test_split_is_keyed_and_balanced(spark, folder):
    sides = batch.train_test_split(spark, folder)
    again = batch.train_test_split(spark, folder).repartition(3)
    a = sorted(map(tuple, sides.collect()))
    b = sorted(map(tuple, again.collect()))
    assert a == b
    share = sum(1 for r in a if r[2] == "train") / len(a)
    assert abs(share - 0.8) <= 0.05
    assert batch.feature_vectors(spark, folder).count() == len(a)


def test_mean_predictor(spark, folder):
    e = batch.mean_predictor_errors(spark, folder).first()
    assert e["rmse"] >= e["mae"] >= 0
    assert e["train_rows"] + e["test_rows"] == batch.feature_vectors(spark, folder).count()


def test_forest_grid_and_best(spark, folder):
    grid = models.quality_forest_grid_search(spark, folder).collect()
    assert len(grid) == 6
    for g in grid:
        assert len(g["fold_rmse"]) == 3 and all(v > 0 for v in g["fold_rmse"])
        assert math.isclose(g["cv_rmse"], sum(g["fold_rmse"]) / 3)
    best = models.best_forest_params(spark, folder).first()
    lowest = min(grid, key=lambda g: (g["cv_rmse"], g["num_trees"], g["max_depth"]))
    assert (best["num_trees"], best["max_depth"]) == (lowest["num_trees"], lowest["max_depth"])
    train = batch.train_test_split(spark, folder).filter(F.col("side") == "train").count()
    assert best["train_rows"] == train
    training = models.quality_forest_training(spark, folder).collect()
    assert sum(r["is_best"] for r in training) == 1
    top = [r for r in training if r["is_best"]][0]
    assert top["test_rmse"] >= top["test_mae"] >= 0


def test_predictions_and_errors(spark, folder):
    preds = models.predict_test_quality(spark, folder)
    sides = batch.train_test_split(spark, folder)
    labels = sides.filter(F.col("side") == "train").agg(F.min("label"), F.max("label")).first()
    assert preds.count() == sides.filter(F.col("side") == "test").count()
    lo, hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert labels[0] <= lo and hi <= labels[1]
    errs = {r["model"]: r for r in models.quality_model_errors(spark, folder).collect()}
    base = batch.mean_predictor_errors(spark, folder).first()
    assert math.isclose(errs["train_mean"]["rmse"], base["rmse"]) and math.isclose(errs["train_mean"]["mae"], base["mae"])
    assert errs["forest"]["rmse"] >= errs["forest"]["mae"]


def test_importances(spark, folder):
    imp = models.forest_feature_importance(spark, folder).collect()
    assert [r["position"] for r in imp] == list(range(16))
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(0 <= r["importance"] <= 1 for r in imp)


def test_pending_batches(spark, folder):
    scored = models.score_pending_batches(spark, folder)
    clustered = models.cluster_pending_batches(spark, folder)
    assert scored.count() == clustered.count() > 0
    assert scored.filter(F.col("predicted_quality").isNull()).count() == 0


def _noisy_rows(spark, n=600):
    values = F.array(*[F.rand(seed=i) for i in range(4)])
    rows = spark.range(n).withColumnRenamed("id", "batch_id").withColumn("features", values)
    return rows.select("batch_id", F.lit("2021-01-01").alias("brew_date"), (F.col("features")[0] * 9).cast("int").alias("label"), "features").localCheckpoint()


def test_one_fit_for_each_depth_and_fold_gives_forests_of_every_size(spark, monkeypatch):
    fits, fit = [], forest.RandomForestRegressor.fit
    monkeypatch.setattr(forest.RandomForestRegressor, "fit", lambda self, data: fits.append(self.getNumTrees()) or fit(self, data))
    tuned = forest.tune_forest(_noisy_rows(spark), trees=(3, 5), depths=(2, 4))
    assert len(fits) == 2 * 3 + 1 and fits[-1] == tuned.best.num_trees
    assert [(g.num_trees, g.max_depth) for g in tuned.grid] == [(3, 2), (3, 4), (5, 2), (5, 4)]
    assert tuned.train_rows == 600


def test_errors_of_all_trees_are_those_of_the_forest(spark):
    data = forest.training_frame(_noisy_rows(spark))
    model = forest.forest(5, 4).fit(data)
    own = model.transform(data).agg(F.sqrt(F.avg((F.col("label_d") - F.col("prediction")) ** 2))).first()[0]
    smaller, whole = forest.errors_by_size(model, data, [2, 5])
    assert math.isclose(whole, own, rel_tol=1e-9) and smaller != whole


def test_training_tasks_are_few_for_large_tables():
    assert [forest.training_tasks(n) for n in (0, 100_000, 1_440_000, 14_400_000)] == [1, 7, 48, 55]
