"""Random-forest regression tuned by a keyed three-fold grid search.

The folds come from a hash of each row's key, so a rerun gives the same
folds whatever the partitioning.  Each grid setting is fitted on two folds
and scored on the third.  The trees of a forest are drawn independently, so
the first ten of thirty are a forest of ten: one fit for each depth and fold
gives the forests of every size.  Fits run concurrently from a small thread
pool, each one a distributed MLlib job.  The best setting (lowest mean RMSE, ties
to fewer trees then smaller depth) is refitted on the whole training side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.ml.features import fold_of
from batchlens.ml.metrics import error_columns
from batchlens.session import written_table


#: Training rows that a task holds, where that takes no more than ``FEW_TASKS``.  Every task sends
#: statistics of all open nodes at each level of the trees, so tasks of larger tables hold ``MANY_ROWS``.
ROWS_PER_TASK, FEW_TASKS, MANY_ROWS = 16_384, 48, 262_144
#: Training rows that fits running at the same time keep in memory.
ROWS_AT_ONCE = 32_000_000
#: Copies of one row that stay in one task.
COPIES_TOGETHER = 1024


@dataclass
class GridResult:
    num_trees: int
    max_depth: int
    fold_rmse: list[float]

    @property
    def cv_rmse(self) -> float:
        return sum(self.fold_rmse) / len(self.fold_rmse)


@dataclass
class TunedForest:
    grid: list[GridResult]
    best: GridResult
    model: RandomForestRegressionModel
    train_rows: int
    feature_names: list[str] = field(default_factory=list)


def forest(num_trees: int, max_depth: int, seed: int = 42) -> RandomForestRegressor:
    """The regressor: variance impurity, 32 bins, bootstrap, default feature subsets."""
    return RandomForestRegressor(
        featuresCol="vec",
        labelCol="label_d",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        impurity="variance",
        bootstrap=True,
        featureSubsetStrategy="auto",
        seed=seed,
    )


def training_tasks(rows: int) -> int:
    """The number of partitions for so many training rows."""
    return max(1, min(math.ceil(rows / ROWS_PER_TASK), max(FEW_TASKS, math.ceil(rows / MANY_ROWS))))


def training_frame(rows: DataFrame) -> DataFrame:
    """Model rows laid out by their values alone, with ``vec`` and ``label_d`` for MLlib.

    MLlib seeds each partition's bootstrap from its index.  Here the number
    of partitions follows from the number of rows, and a row's partition and
    place from its values, so a fit depends on nothing but the data and the
    seed.  Copies of a row are counted first and travel as one row for every
    ``COPIES_TOGETHER`` of them, so even a record that makes up a third of
    the table is spread over many tasks.
    """
    columns = rows.columns
    counted = written_table(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")), "training-rows")
    total = counted.agg(F.sum("_n")).first()[0] or 0
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES_TOGETHER))))
    placed = blocks.repartition(training_tasks(total), *columns, "_block").sortWithinPartitions(*columns, "_block")
    copies = F.least(F.lit(COPIES_TOGETHER), F.col("_n") - F.col("_block") * COPIES_TOGETHER)
    placed = placed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return placed.select(*columns, array_to_vector(F.col("features")).alias("vec"), F.col("label").cast("double").alias("label_d"))


def best_of(grid: Sequence[GridResult]) -> GridResult:
    return min(grid, key=lambda g: (g.cv_rmse, g.num_trees, g.max_depth))


def errors_by_size(model: RandomForestRegressionModel, rows: DataFrame, sizes: Sequence[int]) -> list[float]:
    """RMSE on ``rows`` of the forests made of the model's first trees, for each number of trees."""
    trees = []
    for i, tree in enumerate(model.trees):
        trees.append(f"_tree{i}")
        rows = tree.setFeaturesCol("vec").setPredictionCol(trees[-1]).transform(rows)
    forests = [reduce(Column.__add__, [F.col(t) for t in trees[:n]]) / n for n in sizes]
    rows = rows.select("label_d", *[x.alias(f"_{n}") for n, x in zip(sizes, forests, strict=True)])
    return list(rows.agg(*[error_columns(F.col("label_d"), F.col(f"_{n}"))[0].alias(f"_{n}") for n in sizes]).first())


def tune_forest(
    train: DataFrame,
    key: Sequence[str] = ("batch_id", "brew_date"),
    trees: Sequence[int] = (10, 20, 30),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
    seed: int = 42,
    parallelism: int = 4,
    feature_names: Sequence[str] = (),
) -> TunedForest:
    """Grid search over ``trees x depths`` with ``folds`` keyed folds, then refit the best."""
    # Only what the fits read is laid out and kept.
    rows = train.select(fold_of(seed, list(key), folds).alias("_fold"), "label", "features")
    data = training_frame(rows).select("_fold", "vec", "label_d").persist()
    try:
        train_rows = data.count()

        def score(job):
            d, f = job
            model = forest(max(trees), d, seed).fit(data.filter(F.col("_fold") != f))
            return job, errors_by_size(model, data.filter(F.col("_fold") == f), trees)

        at_once = max(1, min(parallelism, ROWS_AT_ONCE // max(1, train_rows)))
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            results = dict(pool.map(score, [(d, f) for d in sorted(depths, reverse=True) for f in range(folds)]))
        grid = [GridResult(t, d, [float(results[d, f][i]) for f in range(folds)]) for i, t in enumerate(trees) for d in depths]
        best = best_of(grid)
        model = forest(best.num_trees, best.max_depth, seed).fit(data)
    finally:
        data.unpersist()
    return TunedForest(grid, best, model, train_rows, list(feature_names))


def fit_pipeline(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    num_trees: int = 20,
    max_depth: int = 5,
    seed: int = 42,
) -> PipelineModel:
    """Assembler and forest fitted together, so the model scores plain tables with the feature columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="vec", handleInvalid="error")
    regressor = forest(num_trees, max_depth, seed).setLabelCol("label_d")
    prepared = train.withColumn("label_d", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, regressor]).fit(prepared)


def predict(model: RandomForestRegressionModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the model's unrounded prediction for rows with an ``ARRAY<DOUBLE>`` ``features`` column."""
    scored = model.transform(rows.withColumn("vec", array_to_vector(F.col("features"))))
    return scored.drop("vec").withColumnRenamed("prediction", out) if out != "prediction" else scored.drop("vec")
