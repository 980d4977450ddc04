"""A folder of saved quality models, each with the version of the table it learned from.

A saved model takes plain batch records and does every step up to the
prediction itself, so a later application loads it and fits nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row, SparkSession

from batchlens.ml.features import feature_valid
from batchlens.operators import clean
from batchlens.schema import BATCH_COLUMNS, FEATURE_COLUMNS
from batchlens.sources.tables import read_if_written

#: One row for each saved model, written when all its files are there.
SAVED = (
    "model string, saved_at bigint, table_bytes bigint, table_modified bigint, "
    "num_trees int, max_depth int, cv_rmse double, train_rows bigint, mean_label double"
)


class BatchFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the model's feature columns to plain batch records.

    Records with a missing value or an invalid feature are left out; the
    quality column may be absent, and columns of other names stay as they are.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        present = [c for c in BATCH_COLUMNS if c in dataset.columns]
        return clean.enrich_batches(clean.drop_incomplete(dataset, present)).where(feature_valid())


def scoring_pipeline(forest: RandomForestRegressionModel) -> PipelineModel:
    """All steps from plain batch columns to ``prediction``."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=forest.getFeaturesCol())
    return PipelineModel([BatchFeatures(), assembler, forest])


class ModelStore:
    """Saves models under ``path`` and loads them again, also from another application.

    A model counts as saved once its row in the list is written, so one that
    broke off half-way is never loaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def saved(self) -> DataFrame:
        """The saved models with what is known of them, as ``SAVED``."""
        return read_if_written(self.spark, f"{self.path}/saved", SAVED)

    def latest(self, table_version: tuple[int, int] | None = None) -> Row | None:
        """The model saved last, of those that learned from this version of the table if one is given."""
        saved = self.saved()
        if table_version:
            saved = saved.where((saved.table_bytes == table_version[0]) & (saved.table_modified == table_version[1]))
        return saved.orderBy(saved.saved_at.desc()).first()

    def save(self, model: PipelineModel, **known: object) -> Row:
        """Save a model with the further columns of ``SAVED``."""
        name = uuid.uuid4().hex
        model.save(f"{self.path}/models/{name}")
        row = {"model": name, "saved_at": time.time_ns(), **known}
        self.spark.createDataFrame([row], SAVED).coalesce(1).write.mode("append").parquet(f"{self.path}/saved")
        return self.latest()

    def load(self, saved: Row) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/models/{saved['model']}")
