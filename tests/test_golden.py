"""Golden cases on a small hand-written batch export and tiny numeric series."""

import math

import pytest

from batchlens.operators import clean
from batchlens.sources.csv_folder import read_csv_typed

# Invented batch records covering ties, short and malformed ratios, zero
# volume, an exact copy, a missing style, a missing date and a NaN.
GOLDEN_CSV = """Batch_ID,Brew_Date,Beer_Style,SKU,Location,Fermentation_Time,Temperature,pH_Level,Gravity,Alcohol_Content,Bitterness,Color,Ingredient_Ratio,Volume_Produced,Total_Sales,Quality_Score,Brewhouse_Efficiency,Loss_During_Brewing,Loss_During_Fermentation,Loss_During_Bottling_Kegging
1,2021-01-01 08:00:00,IPA,Kegs,North,12,18.5,4.8,1.05,5.1,30,10,1:0.3:0.2,100,100.0,8.99,80.0,2.0,2.5,1.5
2,2021-01-01 08:00:00,Stout,Cans,South,14,20.0,5.0,1.06,5.5,35,18,1:0.25:0.25,100,200.0,7.5,82.0,3.0,1.5,2.0
3,2021-01-01 17:30:00,Lager,Pints,North,16,15.5,4.6,1.04,4.6,22,6,1:0.4:0.1,100,300.0,6.2,78.0,1.5,2.0,3.0
4,2021-01-31 23:59:59,IPA,Bottles,South,11,21.0,5.2,1.07,5.9,38,12,1:0.5,100,400.0,9.1,84.0,2.5,3.5,1.0
5,2021-02-01 00:00:00,Stout,Kegs,North,15,19.0,4.9,1.06,5.4,33,19,1:0:0,100,500.0,7.9,75.0,4.0,2.0,2.5
6,2021-02-10 09:00:00,Lager,Cans,South,18,16.0,4.7,1.03,4.5,21,5,1:x:0.2,100,600.0,6.8,77.0,1.0,1.0,4.0
7,2021-02-20 09:00:00,IPA,Pints,North,13,22.0,5.1,1.05,5.6,36,11,1:0.3:0.2,0,700.0,8.4,79.0,2.0,4.5,1.5
8,2021-03-05 09:00:00,Stout,Bottles,South,17,19.5,5.3,1.07,5.8,34,17,2:0.3:0.2:9,100,800.0,9.9,88.0,3.5,2.5,2.0
9,2021-03-06 09:00:00,Lager,Kegs,North,19,15.0,4.5,1.04,4.7,20,7,1:0.1:0.15,100,900.0,6.0,73.0,1.5,3.0,3.5
9,2021-03-06 09:00:00,Lager,Kegs,North,19,15.0,4.5,1.04,4.7,20,7,1:0.1:0.15,100,900.0,6.0,73.0,1.5,3.0,3.5
10,2021-03-07 09:00:00,,Cans,South,12,18.0,4.8,1.05,5.0,28,9,1:0.3:0.2,100,1000.0,9.5,81.0,2.0,2.0,2.0
11,,IPA,Kegs,North,12,18.0,4.8,1.05,5.0,28,9,1:0.3:0.2,100,1100.0,7.0,81.0,2.0,2.0,2.0
12,2021-03-09 09:00:00,Stout,Pints,South,12,18.0,4.8,1.05,NaN,28,9,1:0.3:0.2,100,1200.0,8.0,81.0,2.0,2.0,2.0
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "batches.csv"
    path.write_text(GOLDEN_CSV)
    df = read_csv_typed(spark, str(path))
    return df.toDF(*[c.lower() for c in df.columns]).cache()


def approx(a, b, tol=1e-4):
    return a is not None and b is not None and abs(a - b) <= tol


def test_row_counts(raw):
    complete = clean.drop_incomplete(raw)
    assert raw.count() == 13
    assert complete.count() == 10
    counts = clean.duplicate_count(complete).first()
    assert (counts["n_rows"], counts["n_distinct"], counts["n_duplicates"]) == (10, 9, 1)


def test_enrichment(raw):
    rows = {r["batch_id"]: r for r in clean.prepare_batches(raw).collect()}
    assert rows[1]["quality_score"] == 8
    assert approx(rows[1]["brew_ratio"], 2.0) and approx(rows[1]["sales_efficiency"], 1.0)
    assert rows[4]["brew_ratio"] is None  # two parts
    assert rows[5]["brew_ratio"] is None  # zero divisor
    assert rows[6]["brew_ratio"] is None  # non-numeric part
    assert rows[7]["sales_efficiency"] is None  # zero volume
    assert approx(rows[8]["brew_ratio"], 4.0)  # extra part ignored
    assert "ingredient_ratio" not in clean.prepare_batches(raw).columns


def _points(spark, values):
    rows = [("m", i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, month int, value double")


def test_pipeline_scores_plain_tables(raw):
    from batchlens.ml.forest import fit_pipeline

    rows = clean.prepare_batches(raw).na.drop(subset=["brew_ratio", "sales_efficiency"])
    feats = ["fermentation_time", "temperature", "ph_level", "bitterness"]
    model = fit_pipeline(rows, feats, "quality_score", num_trees=5, max_depth=3)
    scored = model.transform(rows).select("prediction").collect()
    assert len(scored) == rows.count() and all(r["prediction"] is not None for r in scored)


def test_inferred_read_types_the_date_column(spark, tmp_path):
    from pyspark.sql import types as T

    from batchlens.sources.csv_folder import read_csv_inferred

    path = tmp_path / "batches.csv"
    path.write_text(GOLDEN_CSV)
    inferred = read_csv_inferred(spark, str(path))
    assert inferred.columns[:3] == ["batch_id", "brew_date", "beer_style"]
    assert isinstance(inferred.schema["brew_date"].dataType, T.TimestampType)
    assert isinstance(inferred.schema["quality_score"].dataType, T.DoubleType)
    typed = read_csv_typed(spark, str(path))
    assert isinstance(typed.schema["brew_date"].dataType, T.StringType)
    assert inferred.count() == typed.count() == 13
