"""Reading the tables of a data folder.

Parquet reads keep Spark's column pruning and filter push-down: a query
that needs two columns only reads two columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """(bytes, modification time) of a file or folder, to tell table versions apart."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getContentSummary(jpath).getLength(), fs.getFileStatus(jpath).getModificationTime()


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; one without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch records (``brew_batches``) of a data folder."""
    return read_table(spark, base_dir, "brew_batches")


def read_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brewed but not yet scored batches (``pending_batches``)."""
    return read_table(spark, base_dir, "pending_batches")


def read_landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of the delivered CSV export files (``landing_lines``)."""
    return read_table(spark, base_dir, "landing_lines")
