"""Sketch-based reports stay within their error bounds, checked against exact counts."""

import math
import os

import duckdb

from tables import data_root
from demandgrid.plans import quality


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_products_estimate(spark):
    root = _root()
    exact = dict(duckdb.sql(f"SELECT Loc, COUNT(DISTINCT Sku) FROM '{root}/unit_sales.parquet' GROUP BY 1").fetchall())
    est = {r["Loc"]: r["products_est"] for r in quality.approx_distinct_products_by_store(spark, root).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est[k] == v for k, v in exact.items() if v <= 100)


def test_unit_quantiles_ranks(spark):
    root = _root()
    rows = quality.approx_unit_quantiles_by_product(spark, root).collect()
    values = {}
    for sku, uni in duckdb.sql(f"SELECT Sku, Uni FROM '{root}/unit_sales.parquet' WHERE Sku IS NOT NULL AND Uni IS NOT NULL").fetchall():
        values.setdefault(sku, []).append(uni)
    for r in rows:
        vals = sorted(values.get(r["Sku"], []))
        assert r["n"] == len(vals)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not vals:
                assert v is None
                continue
            target, tol = math.ceil(p * len(vals)), max(1, 0.01 * len(vals))
            assert any(abs(i + 1 - target) <= tol for i, x in enumerate(vals) if x == v)


def test_heavy_products(spark):
    root = _root()
    total = duckdb.sql(f"SELECT COUNT(*) FROM '{root}/unit_sales.parquet'").fetchall()[0][0]
    share = {k: n / total for k, n in duckdb.sql(
        f"SELECT Sku, COUNT(*) FROM '{root}/unit_sales.parquet' WHERE Sku IS NOT NULL GROUP BY 1").fetchall()}
    got = {r["Sku"]: r["share_est"] for r in quality.approx_heavy_products(spark, root).collect()}
    assert all(k in got for k, s in share.items() if s >= 0.011)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.001 for k, v in got.items())


def test_series_sample_size_and_repeatability(spark):
    from demandgrid.plans import matrices as matrix_jobs

    root = os.path.join(data_root(), "sf0.1")
    population = duckdb.sql(
        f"SELECT COUNT(*) FROM (SELECT DISTINCT Loc, Sku FROM '{root}/unit_sales.parquet' "
        "WHERE Fecha BETWEEN DATE '2023-02-20' AND DATE '2024-02-18')"
    ).fetchall()[0][0]
    first = sorted((r["Loc"], r["Sku"] if r["Sku"] is not None else -1) for r in matrix_jobs.sample_series_keys(spark, root).collect())
    again = sorted((r["Loc"], r["Sku"] if r["Sku"] is not None else -1) for r in matrix_jobs.sample_series_keys(spark, root).collect())
    expected = 0.01 * population
    assert abs(len(first) - expected) <= 4 * math.sqrt(expected) + 1
    assert first == again and len(set(first)) == len(first)
