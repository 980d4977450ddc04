"""Eight-batch rolling sales statistics kept current as export rows stream in.

Rows are complete valid export rows, ordered as in the batch job (parsed
brew time, batch number, sales, date text; NULLs first).  A micro-batch
appends its rows to the row table and recomputes the statistics of every
row whose frame it can change: the rows from the earliest new row onwards.
Their frames reach back seven rows, so the recomputation reads the suffix
starting seven rows before that point, with the parallel block window.
Each row's current statistics are those of the newest micro-batch that
wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.dates import brew_timestamp
from batchlens.operators import clean, exports, timeseries
from batchlens.schema import BATCH_COLUMNS
from batchlens.streaming.ingest import run_on_deliveries, write_epoch

ORDER_COLUMNS = ["brew_ts", "batch_id", "total_sales", "brew_date"]
ROW_COLUMNS = ["file_name", "line_no", "batch_id", "brew_date", "total_sales", "brew_ts"]

ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("brew_date", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("brew_ts", T.TimestampNTZType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _key() -> F.Column:
    # Struct comparison orders NULL fields first, as the rolling order does.
    return F.struct(*ORDER_COLUMNS)


def _order():
    return [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]


def rolling_update(spark: SparkSession, new_rows: DataFrame, rows_dir: str, stats_dir: str, epoch_id: int) -> None:
    """Append ``new_rows`` and rewrite the statistics of the rows they affect."""
    write_epoch(new_rows, rows_dir, epoch_id)
    rows = spark.read.schema(ROW_SCHEMA).parquet(rows_dir).filter(F.col("epoch") <= epoch_id).drop("epoch")
    first = new_rows.select(_key().alias("k")).agg(F.min("k").alias("k")).first()["k"]
    if first is None:
        return
    first_lit = F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(ORDER_COLUMNS, first)])
    before = rows.filter(_key() < first_lit).select(_key().alias("k")).orderBy(F.col("k").desc()).limit(7)
    start = before.agg(F.min("k").alias("k")).first()["k"]
    suffix = rows
    if start is not None:
        start_lit = F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(ORDER_COLUMNS, start)])
        suffix = rows.filter(_key() >= start_lit)
    stats = timeseries.rolling_rows(suffix, "total_sales", _order(), preceding=7)
    write_epoch(stats.filter(_key() >= first_lit), stats_dir, epoch_id)


def rolling_sales_stream(
    spark: SparkSession, lines: DataFrame, rows_dir: str, stats_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run the rolling statistics over a stream of export lines."""

    def work(parsed: DataFrame, epoch_id: int) -> None:
        valid = exports.valid_rows(parsed).select(*BATCH_COLUMNS, "file_name", "line_no")
        complete = clean.drop_incomplete(valid, BATCH_COLUMNS)
        new_rows = complete.withColumn("brew_ts", brew_timestamp(F.col("brew_date"))).select(*ROW_COLUMNS).persist()
        try:
            rolling_update(spark, new_rows, rows_dir, stats_dir, epoch_id)
        finally:
            new_rows.unpersist()

    return run_on_deliveries(lines, work, checkpoint_dir, available_now)


def current_rolling(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Each row's newest statistics: ``(batch_id, brew_date, total_sales, rolling_mean, rolling_stddev)``."""
    stats = spark.read.parquet(stats_dir)
    newest = stats.groupBy("file_name", "line_no").agg(
        F.max(F.struct("epoch", "batch_id", "brew_date", "total_sales", "rolling_mean", "rolling_stddev")).alias("_v")
    )
    return newest.select("_v.batch_id", "_v.brew_date", "_v.total_sales", "_v.rolling_mean", "_v.rolling_stddev")
