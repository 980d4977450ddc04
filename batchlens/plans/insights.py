"""Further views of the enriched batches: packaging mix, process losses, outlet quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.plans.batch import enriched


def style_packaging_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches, sales, litres and sales per litre for each beer style and packaging."""
    rows = enriched(spark, base_dir)
    agg = rows.groupBy("beer_style", "sku").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_sales").alias("total_sales"),
        F.sum(F.col("volume_produced").cast("bigint")).alias("total_volume"),
    )
    return agg.withColumn("sales_per_litre", F.try_divide(F.col("total_sales"), F.col("total_volume").cast("double")))


def style_loss_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean brewhouse efficiency and mean loss in each process step, per beer style."""
    rows = enriched(spark, base_dir)
    return rows.groupBy("beer_style").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("brewhouse_efficiency").alias("mean_efficiency"),
        F.avg("loss_during_brewing").alias("mean_loss_brewing"),
        F.avg("loss_during_fermentation").alias("mean_loss_fermentation"),
        F.avg("loss_during_bottling_kegging").alias("mean_loss_packaging"),
        (F.avg("loss_during_brewing") + F.avg("loss_during_fermentation") + F.avg("loss_during_bottling_kegging")).alias(
            "mean_total_loss"
        ),
    )


def outlet_quality_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales outlets ranked by mean truncated quality (ties share a rank), with sales per batch.

    The ranking window runs over the per-outlet table, one row per outlet.
    """
    rows = enriched(spark, base_dir)
    per_outlet = rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("quality_score").cast("double")).alias("mean_quality"),
        F.avg("total_sales").alias("mean_sales"),
    )
    rank = F.rank().over(Window.orderBy(F.col("mean_quality").desc())).cast("int")
    return per_outlet.withColumn("rank", rank).select("rank", "location", "n_rows", "mean_quality", "mean_sales")
