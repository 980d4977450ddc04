"""Model jobs: quality forest, k-means segments, and scoring of pending batches.

Tuning needs seven forest fits, so the tuned forest (and each k-means fit) is
kept per Spark application and data folder and shared by every job that
uses it: grid search, best setting, test predictions, errors, importances
and pending-batch scores all come from one tuning run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.ml.clustering import Segmentation, assign_clusters, fit_kmeans, fit_laid_out, laid_out
from batchlens.ml.features import feature_valid, model_columns, scale_by_stddev
from batchlens.ml.forest import TunedForest, predict, tune_forest
from batchlens.ml.metrics import mean_predictor, regression_errors
from batchlens.operators import clean
from batchlens.plans.batch import feature_vectors, split_model_rows
from batchlens.plans.stored import Selection, once, store_selection
from batchlens.schema import FEATURE_COLUMNS
from batchlens.sources.tables import read_pending


def tuned_forest(spark: SparkSession, base_dir: str, seed: int = 42) -> TunedForest:
    """The forest tuned on the training side of the keyed split (fitted once per folder)."""

    def make() -> TunedForest:
        train = split_model_rows(spark, base_dir, seed=seed).filter(F.col("side") == "train").drop("side")
        return tune_forest(train, seed=seed, feature_names=FEATURE_COLUMNS)

    return once(spark, base_dir, ("forest", seed), make)


def segmentation(
    spark: SparkSession, base_dir: str, k: int = 3, scaled: bool = False, seed: int = 42, data: DataFrame | None = None
) -> Segmentation:
    """K-means on all model rows (scaled by standard deviation when asked), fitted once per folder.

    ``data`` are the unscaled rows, if they are laid out already.
    """

    def make() -> Segmentation:
        if data is not None and not scaled:
            return fit_laid_out(data, k=k, seed=seed)
        rows = feature_vectors(spark, base_dir)
        if scaled:
            rows = scale_by_stddev(rows).drop("features").withColumnRenamed("scaled", "features")
        return fit_kmeans(rows, k=k, seed=seed)

    return once(spark, base_dir, ("segments", k, scaled, seed), make)


# --- forest -------------------------------------------------------------------


def quality_forest_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean three-fold validation RMSE (and each fold's) for every tree-count and depth setting."""
    tuned = tuned_forest(spark, base_dir)
    rows = [(g.num_trees, g.max_depth, g.cv_rmse, g.fold_rmse) for g in tuned.grid]
    return spark.createDataFrame(rows, "num_trees INT, max_depth INT, cv_rmse DOUBLE, fold_rmse ARRAY<DOUBLE>")


def best_forest_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The setting with the lowest cross-validated RMSE and the training rows it was refitted on."""
    t = tuned_forest(spark, base_dir)
    return spark.createDataFrame(
        [(t.best.num_trees, t.best.max_depth, t.best.cv_rmse, t.train_rows)],
        "num_trees INT, max_depth INT, cv_rmse DOUBLE, train_rows BIGINT",
    )


def predict_test_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned forest's prediction for every test-side batch, beside its truncated score."""
    model = tuned_forest(spark, base_dir).model
    test = split_model_rows(spark, base_dir).filter(F.col("side") == "test")
    return predict(model, test).select("batch_id", "label", "prediction")


def quality_model_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE and MAE of the tuned forest beside those of the training-mean predictor."""
    forest_errs = regression_errors(predict_test_quality(spark, base_dir)).select(
        F.lit("forest").alias("model"), F.col("n").cast("bigint").alias("n"), "rmse", "mae"
    )
    base = mean_predictor(split_model_rows(spark, base_dir)).select(
        F.lit("train_mean").alias("model"), F.col("test_rows").alias("n"), "rmse", "mae"
    )
    return forest_errs.unionByName(base)


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised impurity importance of each feature in the tuned forest, in feature order."""
    t = tuned_forest(spark, base_dir)
    imp = t.model.featureImportances.toArray().tolist()
    rows = [(i, name, float(imp[i])) for i, name in enumerate(t.feature_names)]
    return spark.createDataFrame(rows, "position INT, feature STRING, importance DOUBLE")


def quality_forest_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid setting's CV RMSE; the best one also carries its test RMSE and MAE."""
    t = tuned_forest(spark, base_dir)
    errs = regression_errors(predict_test_quality(spark, base_dir)).first()
    rows = []
    for g in t.grid:
        best = g is t.best
        rows.append(
            (g.num_trees, g.max_depth, g.cv_rmse, best, errs["rmse"] if best else None, errs["mae"] if best else None)
        )
    return spark.createDataFrame(
        rows,
        "num_trees INT, max_depth INT, cv_rmse DOUBLE, is_best BOOLEAN, test_rmse DOUBLE, test_mae DOUBLE",
    )


def pending_model_rows(spark: SparkSession, base_dir: str) -> Selection:
    """Pending batches that can be scored (complete, enriched, with valid features), and how many cannot."""
    pending = read_pending(spark, base_dir)
    rows = clean.enrich_batches(pending.withColumn("_complete", clean.completeness(pending)))
    columns = model_columns(["batch_id", "brew_date", "beer_style"], label=None)
    return store_selection(rows, F.col("_complete") & feature_valid(), columns, "pending-vectors")


def score_pending_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted quality of every scorable pending batch from the tuned forest."""
    model = tuned_forest(spark, base_dir).model
    scored = predict(model, pending_model_rows(spark, base_dir).rows, out="predicted_quality")
    return scored.select("batch_id", "brew_date", "beer_style", "predicted_quality")


# --- k-means ----------------------------------------------------------------


def kmeans_cluster_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three unscaled k-means centres with the rows assigned to each."""
    seg = segmentation(spark, base_dir)
    rows = [(i, c, seg.sizes[i]) for i, c in enumerate(seg.centers)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>, n_rows BIGINT")


def assign_batch_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model row's nearest k-means centre and its Euclidean distance."""
    seg = segmentation(spark, base_dir)
    return assign_clusters(feature_vectors(spark, base_dir), seg.centers).select("batch_id", "cluster", "distance")


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the k-means assignment."""
    seg = segmentation(spark, base_dir)
    return spark.createDataFrame([(seg.silhouette, sum(seg.sizes))], "silhouette DOUBLE, n_rows BIGINT")


def kmeans_batch_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre coordinates per cluster and feature, with cluster sizes and the silhouette."""
    seg = segmentation(spark, base_dir)
    rows = [
        (i, j, FEATURE_COLUMNS[j], float(v), seg.sizes[i], seg.silhouette)
        for i, c in enumerate(seg.centers)
        for j, v in enumerate(c)
    ]
    return spark.createDataFrame(
        rows, "cluster INT, position INT, feature STRING, center DOUBLE, n_rows BIGINT, silhouette DOUBLE"
    )


def scaled_kmeans_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means on standard-deviation-scaled features: centres, sizes and silhouette."""
    seg = segmentation(spark, base_dir, scaled=True)
    rows = [(i, c, seg.sizes[i], seg.silhouette) for i, c in enumerate(seg.centers)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>, n_rows BIGINT, silhouette DOUBLE")


def kmeans_k_sweep(spark: SparkSession, base_dir: str, ks=range(2, 9), parallelism: int = 4) -> DataFrame:
    """Cost, silhouette and smallest cluster of k-means for each k, to choose the number of segments.

    The fits are independent Spark jobs, run a few at a time and share one copy of the rows.
    """
    with laid_out(feature_vectors(spark, base_dir)) as data:

        def one(k: int):
            seg = segmentation(spark, base_dir, k=k, data=data)
            return (k, seg.cost, seg.silhouette, min(seg.sizes))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, ks))
    return spark.createDataFrame(rows, "k INT, cost DOUBLE, silhouette DOUBLE, smallest_cluster BIGINT")


def cluster_pending_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scorable pending batch placed in its nearest production segment."""
    seg = segmentation(spark, base_dir)
    return assign_clusters(pending_model_rows(spark, base_dir).rows, seg.centers).select("batch_id", "cluster", "distance")
