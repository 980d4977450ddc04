"""Jobs around the saved quality model: save it once, score with it later, watch how it does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.ml.metrics import error_columns
from batchlens.ml.saved import ModelStore, scoring_pipeline
from batchlens.plans.batch import feature_vectors
from batchlens.plans.exports import valid_export_rows
from batchlens.plans.models import tuned_forest
from batchlens.schema import BATCH_COLUMNS
from batchlens.session import scratch_path, written_table
from batchlens.sources.tables import read_batches, read_pending, table_path, table_version


def save_quality_model(spark: SparkSession, base_dir: str, store_dir: str) -> None:
    """Tune the quality forest and save it whole, unless one of the same batch table is saved already."""
    store, version = ModelStore(spark, store_dir), table_version(spark, table_path(base_dir, "brew_batches"))
    if store.latest(version) is None:
        tuned = tuned_forest(spark, base_dir)
        store.save(
            scoring_pipeline(tuned.model),
            table_bytes=version[0],
            table_modified=version[1],
            num_trees=tuned.best.num_trees,
            max_depth=tuned.best.max_depth,
            cv_rmse=tuned.best.cv_rmse,
            train_rows=tuned.train_rows,
            mean_label=feature_vectors(spark, base_dir).agg(F.avg("label")).first()[0],
        )


def score_pending_with_saved_model(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """``score_pending_batches`` by the model saved last; nothing is fitted."""
    store = ModelStore(spark, store_dir)
    scored = store.load(store.latest()).transform(read_pending(spark, base_dir))
    return scored.select("batch_id", "brew_date", "beer_style", F.col("prediction").alias("predicted_quality"))


def monitor_saved_model(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """Per month of delivery, how well the model saved last predicts the batches that were new to the table.

    Batches that the model cannot use count in ``n_rows`` only.  ``base_rmse``
    is the error of always predicting the mean label the model was saved with.
    """
    store = ModelStore(spark, store_dir)
    saved = store.latest()
    known = read_batches(spark, base_dir).select("batch_id")
    delivered = valid_export_rows(spark, base_dir).where("batch_id IS NOT NULL").join(known, "batch_id", "left_anti")
    # Parsed once, for the count and for the scores.
    delivered = written_table(delivered.select(*BATCH_COLUMNS, F.trunc("arrived_at", "month").alias("month")), "new-batches")
    label = F.col("quality_score").cast("double")
    scored = store.load(saved).transform(delivered).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(label).alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        *error_columns(label, F.col("prediction")),
        F.sqrt(F.avg((label - saved["mean_label"]) ** 2)).alias("base_rmse"),
    )
    months = delivered.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))
    return months.join(scored, "month", "left").select(
        "month", "n_rows", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "mean_label", "mean_prediction", "rmse", "mae", "base_rmse"
    )


def saved_model_monitoring(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Save the model if this version of the batch table has none yet, then monitor it on the deliveries."""
    store_dir = store_dir or scratch_path(spark, "saved-models")
    save_quality_model(spark, base_dir, store_dir)
    return monitor_saved_model(spark, base_dir, store_dir)
