"""Approximate profiles stay within their stated error bounds."""

import duckdb

from batchlens.plans import batch


def _con(base):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW b AS SELECT * FROM read_parquet('{base}/brew_batches.parquet')")
    return con


def test_distinct_counts(spark, odd_dir):
    con = _con(odd_dir)
    for r in batch.approx_category_cardinality(spark, odd_dir).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column']}) FROM b").fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
        if exact < 100:
            assert r["approx_distinct"] == exact


def test_quantile_ranks(spark, odd_dir):
    con = _con(odd_dir)
    rows = batch.approx_brewing_quantiles(spark, odd_dir).collect()
    assert len(rows) == 28
    for r in rows:
        c = r["column"]
        vals = [v for (v,) in con.execute(f"SELECT CAST({c} AS DOUBLE) FROM b WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) ORDER BY 1").fetchall()]
        n = len(vals)
        assert r["n"] == n
        below = sum(1 for v in vals if v < r["value"])
        upto = sum(1 for v in vals if v <= r["value"])
        assert below + 1 <= r["p"] * n + 0.01 * n and upto >= r["p"] * n - 0.01 * n


def test_top_locations(spark, odd_dir):
    con = _con(odd_dir)
    exact = con.execute("SELECT location, count(*) FROM b WHERE location IS NOT NULL GROUP BY 1 ORDER BY 2 DESC").fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    tenth = exact[9][1]
    top = batch.approx_top_locations(spark, odd_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[0]["location"] == exact[0][0]
    for r in top:
        assert abs(r["approx_n"] - counts[r["location"]]) <= 0.001 * n
        assert counts[r["location"]] >= tenth - 0.002 * n


def test_style_quantiles_ordered(spark, small_dir):
    for r in batch.approx_style_sales_quantiles(spark, small_dir).collect():
        assert r["sales_median"] <= r["sales_p90"]
        if r["efficiency_median"] is not None:
            assert r["efficiency_median"] <= r["efficiency_p90"]
