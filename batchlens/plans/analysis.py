"""The whole brewery job, from batch records or CSV exports to the written model report.

Every analysis is the job of that name over the same data folder, written as
a table under the output folder; the tuned forest and the segments are
fitted once and shared.  Nothing but model-sized results reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.text import format_fixed, format_vector
from batchlens.operators import exports, profile
from batchlens.plans import batch, models
from batchlens.schema import BATCH_COLUMNS
from batchlens.session import scratch_path
from batchlens.sources.csv_folder import merge_csv_folder
from batchlens.sources.tables import read_landing_lines, table_path

#: The tables that a run writes, each named for what it holds.
RESULTS = {
    "row_counts": batch.stage_row_counts,
    "duplicate_count": batch.duplicate_batch_count,
    "distinct_counts": batch.style_distinct_count,
    "style_frequency": batch.style_frequency,
    "summary_stats": batch.brewing_summary_stats,
    "style_means": batch.style_group_means,
    "top_styles": batch.top5_styles_by_quality,
    "sales_trend": batch.sales_trend_by_brew_date,
    "rolling_sales": batch.rolling_sales_stats,
    "correlations": batch.ingredient_efficiency_correlations,
    "control_chart": batch.batch_control_chart,
    "out_of_control_months": batch.out_of_control_months,
    "control_status": batch.control_status,
    "split_counts": lambda spark, data_dir: profile.row_count(batch.train_test_split(spark, data_dir), ["side"]),
    "first_predictions": lambda spark, data_dir: profile.first_rows(
        models.predict_test_quality(spark, data_dir), 10, [F.col("batch_id"), F.col("label"), F.col("prediction")]
    ),
    "model_errors": models.quality_model_errors,
    "feature_importance": models.forest_feature_importance,
    "silhouette": models.cluster_silhouette,
}


def model_report(spark: SparkSession, rmse: float, mae: float, centers: list[list[float]]) -> DataFrame:
    """``(line_no, line)``: title, test errors, a heading and one line per cluster centre (from 1)."""
    rows = [(rmse, mae, centers)]
    m = spark.createDataFrame(rows, "rmse DOUBLE, mae DOUBLE, centers ARRAY<ARRAY<DOUBLE>>")
    def line(no: int, text):
        return F.struct(F.lit(no).alias("line_no"), text.alias("line"))

    head = m.select(
        F.inline(
            F.array(
                line(1, F.lit("Model Output")),
                line(2, F.concat(F.lit("Test RMSE: "), format_fixed(F.col("rmse")))),
                line(3, F.concat(F.lit("Test MAE: "), format_fixed(F.col("mae")))),
                line(4, F.lit("Cluster Centers:")),
            )
        )
    )
    lines = m.select(F.posexplode("centers").alias("i", "center")).select(
        (F.col("i") + 5).alias("line_no"),
        F.concat(
            F.lit("Cluster "), (F.col("i") + 1).cast("string"), F.lit(" Center: "), format_vector(F.col("center"))
        ).alias("line"),
    )
    return head.unionByName(lines).select(F.col("line_no").cast("int"), "line")


def write_report(report: DataFrame, path: str) -> None:
    """One ordered text file in ``path``; fails if the folder exists."""
    report.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)


def run_analysis(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write every table of ``RESULTS`` and the report under ``output_dir``; returns the report's lines.

    ``data_dir`` holds the batch records.  ``row_counts`` tells how many rows
    each step left out, invalid features included.
    """
    out = output_dir.rstrip("/")
    for name, job in RESULTS.items():
        job(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/{name}")
    errors = spark.read.parquet(f"{out}/model_errors").where("model = 'forest'").first()
    report = model_report(spark, errors["rmse"], errors["mae"], models.segmentation(spark, data_dir).centers)
    write_report(report, f"{out}/report")
    return report


def brewery_analysis_run(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job over a data folder's batch records; returns the written report's lines."""
    return run_analysis(spark, base_dir, output_dir or scratch_path(spark, "analysis"))


def analyse_csv_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """The whole job over a folder of CSV files with header lines; returns the written report's lines.

    The files may differ in columns, their order and header case.  The loaded
    records and the quarantine of damaged ones stay in ``output_dir``/loaded.
    """
    loaded = f"{output_dir.rstrip('/')}/loaded"
    merge_csv_folder(spark, csv_dir, loaded).select(*BATCH_COLUMNS).write.parquet(table_path(loaded, "brew_batches"))
    return run_analysis(spark, loaded, output_dir)


def store_exports(spark: SparkSession, lines: DataFrame, data_dir: str) -> None:
    """Parse delivered CSV lines into a new data folder: its batch records, and a quarantine of bad lines."""
    parsed = exports.export_rows(lines).persist()
    try:
        exports.valid_rows(parsed).select(*BATCH_COLUMNS).write.parquet(table_path(data_dir, "brew_batches"))
        exports.rejected_lines(parsed).write.parquet(table_path(data_dir, "quarantine"))
    finally:
        parsed.unpersist()


def csv_analysis_run(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job over the delivered CSV exports, with its headline results as one table.

    ``(section, position, item, value, estimate)``: results of models and
    random splits are estimates, all others values.
    """
    data_dir = scratch_path(spark, "exports")
    store_exports(spark, read_landing_lines(spark, base_dir), data_dir)
    out = (output_dir or scratch_path(spark, "analysis")).rstrip("/")
    run_analysis(spark, data_dir, out)

    def section(table: str, name: str, position, item, value=None, estimate=None) -> DataFrame:
        number = lambda x: F.lit(None).cast("double") if x is None else F.expr(x).cast("double")
        return spark.read.parquet(f"{out}/{table}").select(
            F.lit(name).alias("section"), position.cast("int").alias("position"), F.expr(item).alias("item"), number(value).alias("value"), number(estimate).alias("estimate")
        )

    charted = F.when(F.col("metric") == "quality", 1).otherwise(2)
    side = F.when(F.col("side") == "train", 1).otherwise(2)
    errors = spark.read.parquet(f"{out}/model_errors").where("model = 'forest'")
    errors = errors.select(F.inline(F.array(*[F.struct(F.lit("error").alias("section"), F.lit(i).alias("position"), F.lit(e).alias("item"), F.lit(None).cast("double").alias("value"), F.col(e).alias("estimate")) for i, e in ((1, "rmse"), (2, "mae"))])))
    parts = [
        section("top_styles", "top_style", F.col("rank"), "beer_style", "mean_quality_score"),
        section("control_status", "control", charted, "metric", "n_violations"),
        section(
            "out_of_control_months",
            "out_of_control",
            F.row_number().over(Window.orderBy(charted, "month")),
            "concat(metric, ' ', date_format(month, 'yyyy-MM'))",
            "value",
        ),
        section("split_counts", "split", side, "side", estimate="n"),
        errors,
        section("feature_importance", "importance", F.col("position"), "feature", estimate="importance"),
        section("silhouette", "silhouette", F.lit(1), "'silhouette'", estimate="silhouette"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
