"""Whole jobs that write: exports refuse to overwrite, samples overwrite, merges are idempotent."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tables import data_root
from demandgrid.operators import merge
from demandgrid.plans.feed import YEAR_END
from demandgrid.sources.tables import sales_feed, unit_sales
from demandgrid.sources.workbooks import STORE_SHEET, read_sheet


def _root():
    return os.path.join(data_root(), "sf0.001")


def test_merge_is_idempotent_and_refresh_equals_rebuild(spark, scratch_dir):
    sales, feed = unit_sales(spark, _root()), sales_feed(spark, _root())
    day_totals = os.path.join(scratch_dir, "day_totals")
    cells = os.path.join(scratch_dir, "cells")
    merge.write_day_totals(merge.history_day_totals(sales), day_totals)
    merge.write_week_cells(merge.week_cells(merge.read_day_totals(spark, day_totals), YEAR_END), cells)
    touched = merge.merge_day_totals(spark, day_totals, merge.feed_day_totals(feed))
    merge.refresh_weeks(spark, day_totals, cells, touched, YEAR_END)
    first = sorted(tuple((v is None, v) for v in r) for r in merge.read_day_totals(spark, day_totals).collect())
    merge.merge_day_totals(spark, day_totals, merge.feed_day_totals(feed))
    second = sorted(tuple((v is None, v) for v in r) for r in merge.read_day_totals(spark, day_totals).collect())
    assert first == second
    assert merge.read_day_totals(spark, day_totals).where(F.col("source") == "feed").count() > 0
    rebuilt = merge.week_cells(merge.read_day_totals(spark, day_totals), YEAR_END)
    refreshed = merge.read_week_cells(spark, cells)
    assert sorted(map(_cell, refreshed.collect())) == sorted(map(_cell, rebuilt.collect()))


def test_a_merge_that_breaks_off_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "day_totals")
    monday, friday, later = date(2024, 12, 9), date(2024, 12, 13), date(2024, 12, 16)
    schema = "Loc long, Sku long, Fecha date, units long"
    history = spark.createDataFrame([(1, 7, monday, 5), (1, 7, friday, 2), (2, 7, later, 1)], schema)
    merge.write_day_totals(history.withColumn("source", F.lit("history")), path)
    feed = spark.createDataFrame([(1, 7, friday, None), (3, 8, monday, 4)], schema)

    def table():
        return {tuple(r) for r in merge.read_day_totals(spark, path).collect()}

    old = {(1, 7, monday, 5, "history"), (1, 7, friday, 2, "history"), (2, 7, later, 1, "history")}
    with monkeypatch.context() as patch:
        patch.setattr(merge, "_make_current", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.merge_day_totals(spark, path, feed)
    assert table() == old
    merge.merge_day_totals(spark, path, feed)
    assert table() == old - {(1, 7, friday, 2, "history")} | {(1, 7, friday, None, "feed"), (3, 8, monday, 4, "feed")}


def _cell(row):
    return row["Loc"], row["Sku"], row["week"], row["units"]
