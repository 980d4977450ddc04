"""Bounded-memory approximate aggregates: distinct counts, quantiles, heavy hitters.

All three are mergeable sketches aggregated partially on each map task, so
their cost does not depend on how skewed the keys are and their memory
does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.numeric import nan_to_null


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(column, approx_distinct)``: HLL sketch estimates of non-NULL distinct values.

    With ``lg_k = 14`` the relative standard error is about 0.8 %.  Small
    sets stay in the sketch's exact coupon-list mode.  Text is prefixed
    before hashing because the sketch skips empty strings, which are real
    values here.
    """
    aggs = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        x = F.col(c)
        if isinstance(dtype, T.StringType):
            x = F.concat(F.lit("#"), x)
        elif not isinstance(dtype, (T.LongType, T.IntegerType, T.BinaryType)):
            x = F.concat(F.lit("#"), x.cast("string"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_k)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``(column, p, n, value)``: approximate quantiles over non-NULL, non-NaN values.

    ``percentile_approx`` keeps a Greenwald-Khanna summary with rank error
    at most ``n / accuracy``; ``n`` is exact.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.count(x).alias(f"n{i}"))
        aggs.append(F.percentile_approx(x, list(probs), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            rows.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(float(p)).alias("p"),
                    F.col(f"n{i}").cast("bigint").alias("n"),
                    F.get(F.col(f"q{i}"), j).alias("value"),
                )
            )
    return wide.select(F.inline(F.array(*rows)))


def approx_group_quantiles(
    df: DataFrame, keys: Sequence[str], cols: dict[str, str], probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, approximate quantiles ``<name>_<label>`` of each column (NULL and NaN skipped)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, c in cols.items():
        x = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.percentile_approx(x, list(probs.values()), accuracy).alias(f"_q_{name}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    outs = [
        F.get(F.col(f"_q_{name}"), j).alias(f"{name}_{label}")
        for name in cols
        for j, label in enumerate(probs)
    ]
    return grouped.select(*keys, "n_rows", *outs)


def approx_top_values(df: DataFrame, col: str, k: int = 10, max_tracked: int = 10_000) -> DataFrame:
    """``(rank, <col>, approx_n)``: the ``k`` most frequent non-NULL values.

    One pass with a frequent-items sketch tracking at most ``max_tracked``
    values per task; counts are within about ``3.5 n / max_tracked`` of the
    truth.  Ranks follow the estimated counts, ties by value.
    """
    top = df.filter(F.col(col).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(max_tracked)).alias("_top")
    )
    items = top.select(F.inline("_top")).select(F.col("item").alias(col), F.col("count").alias("approx_n"))
    order = [F.col("approx_n").desc(), F.col(col).asc()]
    return items.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", col, F.col("approx_n").cast("bigint").alias("approx_n")
    )
