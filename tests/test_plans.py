"""Physical plans: JVM-only expressions, pushed filters, pruned columns."""

import pytest

from batchlens.operators import clean
from batchlens.plans import batch, exports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        batch.prepare_batches,
        batch.batch_control_chart,
        batch.style_group_means,
        batch.rolling_sales_7day,
        batch.batch_id_conflicts,
        batch.feature_vectors,
        exports.valid_export_rows,
        exports.upsert_batch_revisions,
    ],
)
def test_no_python_in_relational_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _parquet(spark, folder):
    return spark.read.parquet(f"{folder}/brew_batches.parquet")


def test_null_checks_reach_the_scan(spark, small_dir):
    plan = _plan(clean.drop_incomplete(_parquet(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(batch_id)" in plan


@pytest.mark.parametrize("job", [batch.rolling_sales_7day, batch.rolling_sales_stats, batch.style_rolling_sales])
def test_window_joins_do_not_shuffle_the_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
