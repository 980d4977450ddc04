"""Cleaning, profiling, trend, rolling, correlation and control-chart jobs.

Profiles of the raw records read every row (incomplete rows and copies
included); the analyses of cleaned data read the enriched table of
:func:`prepare_batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.dates import brew_day, brew_timestamp, month_start
from batchlens.ml.features import (
    feature_valid,
    invalid_features,
    model_columns,
    scale_by_stddev,
    split_sides,
)
from batchlens.ml.metrics import mean_predictor
from batchlens.operators import approx, clean, control, correlation, profile, timeseries
from batchlens.plans.stored import Selection, is_stored, once, store_selection
from batchlens.schema import (
    BATCH_COLUMNS,
    BREWING_PARAMETERS,
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
)
from batchlens.sources.tables import read_batches

# The two monitored process metrics and the enriched columns they average.
CHART_METRICS = {"quality": "quality_score", "efficiency": "brewhouse_efficiency"}

# Global brew order used by the rolling statistics: parsed time, then batch
# number (NULLs first), then sales and the stored date text.
BREW_ORDER_COLUMNS = ["brew_ts", "batch_id", "total_sales", "brew_date"]


def brew_order():
    return [F.col(c).asc_nulls_first() for c in BREW_ORDER_COLUMNS]


def with_brew_dates(df: DataFrame, text: str = "brew_date") -> DataFrame:
    """Add ``brew_ts``, ``brew_day`` and ``brew_month`` parsed from the date text."""
    ts = brew_timestamp(F.col(text))
    return df.withColumns({"brew_ts": ts}).withColumns(
        {"brew_day": brew_day(F.col("brew_ts")), "brew_month": month_start(F.col("brew_ts"))}
    )


def enriched(spark: SparkSession, base_dir: str, dedupe: bool = False) -> DataFrame:
    return clean.prepare_batches(read_batches(spark, base_dir), dedupe=dedupe)


# --- cleaning ---------------------------------------------------------------


def complete_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch records with every field present (no NULL, no NaN); copies kept."""
    return clean.drop_incomplete(read_batches(spark, base_dir))


def duplicate_batch_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus exact copies among the complete records."""
    return clean.duplicate_count(complete_batches(spark, base_dir))


def dedupe_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct batch record (all 20 columns compared)."""
    return clean.drop_duplicates(read_batches(spark, base_dir))


def prepare_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table: complete rows, INT quality, ingredient parts, brew_ratio, sales_efficiency."""
    return enriched(spark, base_dir)


def split_ingredient_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record's packed ratio split into three numbers, their count and the brew ratio."""
    raw = read_batches(spark, base_dir).select("batch_id", "ingredient_ratio")
    parts = clean.split_ratio(raw, "ingredient_ratio", count_col="n_parts")
    return clean.component_ratio(parts, "ingredient1", ["ingredient2", "ingredient3"], "brew_ratio")


def parse_brew_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record's brew date text as timestamp, day and month, with a parsed flag."""
    raw = read_batches(spark, base_dir).select("batch_id", "brew_date")
    return with_brew_dates(raw).withColumn("parsed", F.col("brew_ts").isNotNull())


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of each stage from raw records to model rows.

    One scan counts raw, complete, dated, model and invalid rows with
    conditional counts; distinct complete rows need one grouping.
    """
    raw = read_batches(spark, base_dir)
    ok = clean.completeness(raw)
    rows = with_brew_dates(clean.enrich_batches(raw.withColumn("_complete", ok)))
    valid = feature_valid()
    counts = rows.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("_complete")).alias("complete"),
        F.count_if(F.col("_complete")).alias("enriched"),
        F.count_if(F.col("_complete") & F.col("brew_ts").isNotNull()).alias("dated"),
        F.count_if(F.col("_complete") & valid).alias("model"),
        F.count_if(F.col("_complete") & ~valid).alias("invalid_features"),
    )
    distinct = clean.drop_incomplete(raw).distinct().agg(F.count(F.lit(1)).alias("distinct_complete"))
    stages = ["raw", "complete", "distinct_complete", "enriched", "dated", "model", "invalid_features"]
    both = counts.unionByName(distinct, allowMissingColumns=True).agg(
        *[F.max(s).alias(s) for s in stages]
    )
    rows_out = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n")) for s in stages]
    )
    return both.select(F.inline(rows_out))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, NaN and empty-text counts per column of the raw records."""
    return profile.null_profile(read_batches(spark, base_dir).select(*BATCH_COLUMNS))


def batch_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch numbers recorded with different contents, and which columns differ."""
    return profile.key_conflicts(read_batches(spark, base_dir).select(*BATCH_COLUMNS), "batch_id")


# --- profiles -------------------------------------------------------------


def style_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored values of each category column in the enriched table."""
    return profile.distinct_counts(enriched(spark, base_dir), CATEGORY_COLUMNS)


def style_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per beer style in the enriched table, most frequent first."""
    return profile.frequency(enriched(spark, base_dir), "beer_style")


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of every value of style, packaging and outlet in the enriched table."""
    return profile.category_frequencies(enriched(spark, base_dir), CATEGORY_COLUMNS)


def brewing_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the four brewing parameters (raw rows)."""
    return profile.summary_stats(read_batches(spark, base_dir), BREWING_PARAMETERS)


GROUP_MEAN_COLUMNS = [*BREWING_PARAMETERS, "quality_score", "total_sales"]


def style_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored beer style (NULL a group), the means of the brewing parameters, quality and sales."""
    return profile.group_means(read_batches(spark, base_dir), ["beer_style"], GROUP_MEAN_COLUMNS)


def top5_styles_by_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five styles with the highest mean quality (NaN highest, NULL means last)."""
    means = style_group_means(spark, base_dir)
    order = [F.col("mean_quality_score").desc_nulls_last(), F.col("beer_style").asc_nulls_first()]
    return profile.top_k(means, order, k=5)


def style_monthly_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean truncated quality, mean efficiency and rows per beer style."""
    dated = with_brew_dates(enriched(spark, base_dir))
    wide = control.monthly_means(
        dated, "brew_month", CHART_METRICS, keys=["beer_style"], metric_col=None
    )
    return wide.select("beer_style", "month", "mean_quality", "mean_efficiency", "n_rows")


def location_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales, volume and rows per sales outlet over all raw records."""
    dated = with_brew_dates(read_batches(spark, base_dir).select("location", "brew_date", "total_sales", "volume_produced"))
    return timeseries.sum_by(
        dated,
        ["location", "brew_month"],
        {"total_sales": "total_sales", "total_volume": F.col("volume_produced").cast("bigint")},
    )


# --- trends and rolling statistics ------------------------------------------


def sales_trend_by_brew_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales per distinct stored brew date text, oldest first."""
    raw = read_batches(spark, base_dir)
    return timeseries.sum_by(
        raw, ["brew_date"], {"total_sales": "total_sales"}, order=[F.col("brew_date").asc_nulls_first()]
    )


def sales_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales and rows per parsed brew day; unparseable dates form one NULL day."""
    dated = with_brew_dates(read_batches(spark, base_dir).select("brew_date", "total_sales"))
    return timeseries.sum_by(
        dated, ["brew_day"], {"total_sales": "total_sales"}, order=[F.col("brew_day").asc_nulls_first()]
    )


def sales_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales, rows and volume per parsed brew month."""
    dated = with_brew_dates(read_batches(spark, base_dir).select("brew_date", "total_sales", "volume_produced"))
    out = timeseries.sum_by(
        dated,
        ["brew_month"],
        {"total_sales": "total_sales", "total_volume": F.col("volume_produced").cast("bigint")},
        order=[F.col("brew_month").asc_nulls_first()],
    )
    return out.select("brew_month", "total_sales", "total_volume", "n_rows")


def rolling_sales_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of sales over each batch and the seven before it, in global brew order."""
    rows = with_brew_dates(enriched(spark, base_dir).select("batch_id", "brew_date", "total_sales"))
    out = timeseries.rolling_rows(rows, "total_sales", brew_order(), preceding=7)
    return out.select("batch_id", "brew_date", "total_sales", "rolling_mean", "rolling_stddev")


def style_rolling_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-batch rolling mean and deviation of sales within each beer style, in brew order."""
    rows = with_brew_dates(enriched(spark, base_dir).select("beer_style", "batch_id", "brew_date", "total_sales"))
    out = timeseries.rolling_rows(rows, "total_sales", brew_order(), preceding=7, partition_by=["beer_style"])
    return out.select("beer_style", "batch_id", "brew_date", "total_sales", "rolling_mean", "rolling_stddev")


def rolling_sales_7day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of sales over the seven calendar days ending on each batch's brew day."""
    rows = with_brew_dates(enriched(spark, base_dir).select("batch_id", "brew_date", "total_sales"))
    rows = rows.filter(F.col("brew_day").isNotNull()).select("batch_id", "brew_day", "total_sales")
    out = timeseries.rolling_days(rows, "total_sales", "brew_day", days=7)
    return out.select(
        "batch_id", "brew_day", "total_sales", "rolling_mean", "rolling_stddev",
        F.col("frame_rows").cast("bigint").alias("frame_rows"),
    )


# --- correlations ----------------------------------------------------------


def ingredient_efficiency_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r among ingredient2, ingredient3 and brewhouse efficiency (enriched rows)."""
    pairs = [
        ("ingredient2", "ingredient3"),
        ("ingredient2", "brewhouse_efficiency"),
        ("ingredient3", "brewhouse_efficiency"),
    ]
    return correlation.correlations(enriched(spark, base_dir), pairs)


def feature_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of every ordered pair among the 16 features and the truncated quality label."""
    names = [*FEATURE_COLUMNS, "quality_score"]
    return correlation.correlation_matrix(enriched(spark, base_dir), names)


# --- control charts -------------------------------------------------------


def _monthly_points(spark: SparkSession, base_dir: str, dedupe: bool = False) -> DataFrame:
    dated = with_brew_dates(enriched(spark, base_dir, dedupe=dedupe))
    return control.monthly_means(dated, "brew_month", CHART_METRICS)


def monthly_quality_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month means of truncated quality and of efficiency, with row counts."""
    return _monthly_points(spark, base_dir)


def process_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre, sample spread and number of the monthly means, per metric."""
    return control.process_baseline(_monthly_points(spark, base_dir))


def control_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-sigma control limits of the monthly means, per metric."""
    return control.control_limits(process_baseline(spark, base_dir))


def batch_control_chart(spark: SparkSession, base_dir: str, dedupe: bool = False) -> DataFrame:
    """Every month of both metrics with centre, three-sigma limits and out-of-control flag."""
    chart = control.control_chart(_monthly_points(spark, base_dir, dedupe=dedupe))
    return chart.select("metric", "month", "value", "center", "lcl", "ucl", "out_of_control")


def deduplicated_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The control chart after removing exact duplicate records."""
    return batch_control_chart(spark, base_dir, dedupe=True)


def out_of_control_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose mean lies strictly outside proper three-sigma limits."""
    chart = control.out_of_control(batch_control_chart(spark, base_dir))
    return chart.select("metric", "month", "value", "lcl", "ucl")


def control_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric, months charted, violations and whether it stayed in control.

    A metric without a charted month has a row too: no month, no violation.
    """
    metrics = spark.createDataFrame([(name,) for name in CHART_METRICS], "metric string")
    found = metrics.join(control.control_status(batch_control_chart(spark, base_dir)), "metric", "left")
    return found.fillna(0, ["n_months", "n_violations"]).fillna(True, ["in_control"])


def _grouped_chart(spark: SparkSession, base_dir: str, key: str, metric: str) -> DataFrame:
    dated = with_brew_dates(enriched(spark, base_dir))
    points = control.monthly_means(dated, "brew_month", {"v": metric}, keys=[key], metric_col=None)
    points = points.withColumnRenamed("mean_v", "value")
    chart = control.control_chart(points, keys=[key])
    return chart.select(key, "month", "value", "n_rows", "center", "lcl", "ucl", "out_of_control")


def style_quality_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A monthly three-sigma chart of truncated quality for each beer style."""
    return _grouped_chart(spark, base_dir, "beer_style", "quality_score")


def location_efficiency_control_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A monthly three-sigma chart of brewhouse efficiency for each sales outlet."""
    return _grouped_chart(spark, base_dir, "location", "brewhouse_efficiency")


# --- approximate profiles -------------------------------------------------


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the id and category columns of the raw records."""
    cols = ["batch_id", "brew_date", "beer_style", "sku", "location", "ingredient_ratio"]
    return approx.approx_distinct_counts(read_batches(spark, base_dir), cols)


def approx_brewing_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles, median and 99th percentile of brewing parameters and sales."""
    cols = [*BREWING_PARAMETERS, "total_sales", "quality_score", "brewhouse_efficiency"]
    return approx.approx_quantiles(read_batches(spark, base_dir), cols, [0.25, 0.5, 0.75, 0.99])


def approx_style_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per style, approximate median and 90th percentile of sales and of sales per litre."""
    return approx.approx_group_quantiles(
        enriched(spark, base_dir),
        ["beer_style"],
        {"sales": "total_sales", "efficiency": "sales_efficiency"},
        {"median": 0.5, "p90": 0.9},
    )


def approx_top_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten outlets with the most records, from one bounded-memory sketch pass."""
    return approx.approx_top_values(read_batches(spark, base_dir), "location", k=10)


# --- model rows -------------------------------------------------------------


def model_rows(spark: SparkSession, base_dir: str) -> Selection:
    """The stored rows of :func:`feature_vectors`, with how many enriched rows were left out."""

    def make() -> Selection:
        return store_selection(enriched(spark, base_dir), feature_valid(), model_columns(), "feature-vectors")

    return once(spark, base_dir, ("feature vectors",), make, is_stored(spark))


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 features of every usable enriched batch, with its truncated quality as label.

    Rows with a NULL or NaN feature are left out and counted.  The rows are
    parsed and stored once; all models learn from that table.
    """
    return model_rows(spark, base_dir).rows


def invalid_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows that cannot be assembled, naming the NULL or NaN features."""
    raw = read_batches(spark, base_dir)
    rows = clean.drop_incomplete(raw).withColumn("_ratio", F.col("ingredient_ratio"))
    rows = clean.enrich_batches(rows).withColumnRenamed("_ratio", "ingredient_ratio")
    return invalid_features(rows, keep=["batch_id", "ingredient_ratio", "volume_produced"])


def scaled_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features divided by their sample standard deviation (0.0 for a constant position)."""
    rows = feature_vectors(spark, base_dir)
    return scale_by_stddev(rows).select("batch_id", "label", "scaled")


def split_model_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Model rows with their side ('train' 80 %, 'test' 20 %), decided by a keyed hash."""
    return split_sides(feature_vectors(spark, base_dir), (0.8, 0.2), seed=seed)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model row's side, repeatable and independent of partitioning."""
    return split_model_rows(spark, base_dir).select("batch_id", "label", "side")


def mean_predictor_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of always predicting the training mean label: the baseline to beat."""
    return mean_predictor(train_test_split(spark, base_dir))
