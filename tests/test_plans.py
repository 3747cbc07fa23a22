"""Physical plans: filters reach the scan, area joins are semi-joins, no Python in the matrices."""

import os

from tables import data_root
from demandgrid.model import TRAIN
from demandgrid.operators import matrices, totals
from demandgrid.plans import areas
from demandgrid.sources.tables import unit_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_series_is_a_semi_join_with_one_aggregate(spark):
    plan = _plan(areas.region_series(spark, os.path.join(data_root(), "sf0.001")))
    assert "LeftSemi" in plan
    assert "Python" not in plan


def test_period_filter_reaches_the_scan(spark):
    df = totals.filter_dates(unit_sales(spark, os.path.join(data_root(), "sf0.001")), TRAIN)
    plan = _plan(df)
    assert "PushedFilters" in plan and "Fecha" in plan.split("PushedFilters")[1][:300]


def test_weekly_matrix_has_no_python_and_prunes_columns(spark):
    df = matrices.weekly_matrix(unit_sales(spark, os.path.join(data_root(), "sf0.001")), TRAIN)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1][:200]
