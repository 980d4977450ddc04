"""The whole analysis run, its tables and report, and the yearly backtest."""

import pytest
from pyspark.errors import AnalysisException
from batchlens.plans import analysis, batch, models


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("analysis") / "out")
    return out, analysis.csv_analysis_run(spark, small_dir, out).collect()


def test_run_returns_every_section(run):
    sections = {}
    for r in run[1]:
        sections.setdefault(r["section"], []).append(r)
        assert (r["value"] is None) != (r["estimate"] is None)
    assert {"top_style", "control", "split", "error", "importance", "silhouette"} <= set(sections)
    assert len(sections["importance"]) == 16
    assert abs(sum(r["estimate"] for r in sections["importance"]) - 1) < 1e-9
    assert [r["item"] for r in sorted(sections["error"], key=lambda r: r["position"])] == ["rmse", "mae"]


def test_run_writes_tables_and_report(spark, run):
    out, _ = run
    for name in analysis.RESULTS:
        assert spark.read.parquet(f"{out}/{name}").columns
    lines = [r["value"] for r in spark.read.text(f"{out}/report").collect()]
    assert len(lines) == 7
    assert lines[0] == "Model Output"
    assert lines[3] == "Cluster Centers:"
    assert all(line.startswith(f"Cluster {i} Center: [") for i, line in enumerate(lines[4:], 1))


def test_report_numbers_have_four_decimals(spark):
    report = analysis.model_report(spark, 1.23456, 0.5, [[1.0, -2.00004], [1234567.891, 3.0]]).orderBy("line_no")
    assert [tuple(r) for r in report.collect()] == [
        (1, "Model Output"),
        (2, "Test RMSE: 1.2346"),
        (3, "Test MAE: 0.5000"),
        (4, "Cluster Centers:"),
        (5, "Cluster 1 Center: [1.0000, -2.0000]"),
        (6, "Cluster 2 Center: [1234567.8910, 3.0000]"),
    ]


def test_csv_folder_is_analysed_like_the_table_it_holds(spark, small_dir, tmp_path, monkeypatch):
    names = ["row_counts", "first_predictions", "model_errors"]
    monkeypatch.setattr(analysis, "RESULTS", {n: analysis.RESULTS[n] for n in names})
    batches = batch.read_batches(spark, small_dir)
    batches.repartition(3).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "csv"))
    report = analysis.analyse_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "out")).collect()
    expected = analysis.run_analysis(spark, small_dir, str(tmp_path / "direct")).collect()
    assert report == expected
    for name in names[:2]:  # the errors agree as the report prints them; their last digits depend on the order of sums
        assert sorted(spark.read.parquet(str(tmp_path / "out" / name)).collect()) == sorted(spark.read.parquet(str(tmp_path / "direct" / name)).collect())
    assert spark.read.parquet(str(tmp_path / "out" / "first_predictions")).count() == 10


def test_report_is_never_overwritten(spark, run):
    report = analysis.model_report(spark, 1.0, 0.5, [[1.0], [2.0]])
    with pytest.raises(AnalysisException):
        analysis.write_report(report, f"{run[0]}/report")


def test_segments_are_the_nearest_centres(spark, small_dir):
    centers = [r["center"] for r in models.kmeans_cluster_centers(spark, small_dir).orderBy("cluster").collect()]
    vectors = batch.feature_vectors(spark, small_dir).select("batch_id", "features").collect()
    assigned = models.assign_batch_clusters(spark, small_dir).collect()
    assert len(assigned) == len(vectors)
    nearest = sorted((v["batch_id"], round(min(sum((a - b) ** 2 for a, b in zip(v["features"], c)) ** 0.5 for c in centers), 4)) for v in vectors)
    assert sorted((r["batch_id"], round(r["distance"], 4)) for r in assigned) == nearest
