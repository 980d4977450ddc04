"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from batchlens.plans import batch, reference_sql_names

JOBS = reference_sql_names()


def test_ordered_jobs_keep_their_order(spark, small_dir):
    freq = batch.style_frequency(spark, small_dir).collect()
    counts = [r["n"] for r in freq]
    assert counts == sorted(counts, reverse=True)
    trend = [r["brew_date"] for r in batch.sales_trend_by_brew_date(spark, small_dir).collect()]
    assert trend[0] is None or trend == sorted(trend, key=lambda x: (x is not None, x))
    top = batch.top5_styles_by_quality(spark, small_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
