"""The steps shared by all matrices: how sales are dealt to tasks, and how wide rows become long."""

import pathlib
from datetime import date, datetime, timedelta

from demandgrid.model import TRAIN
from demandgrid.operators import matrices, ordering
from demandgrid.plans import history, series
from demandgrid.plans import matrices as jobs

SALES_SCHEMA = "Loc bigint, Sku bigint, Fecha date, Uni bigint, loaded_at timestamp_ntz"


def test_partitions_follow_the_number_of_rows(spark, monkeypatch):
    rows = spark.range(1000)
    assert ordering.partitions_for(rows, 10) == 100
    assert ordering.partitions_for(rows) == spark.sparkContext.defaultParallelism
    assert ordering.partitions_for(rows.limit(0)) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(matrices, "partitions_for", lambda sales: ordering.partitions_for(sales, 20))
    sales = spark.range(1000).selectExpr("id AS Loc", "id % 7 AS Sku", "DATE '2023-03-01' AS Fecha", "1L AS Uni")
    assert matrices.weekly_matrix(sales, TRAIN).rdd.getNumPartitions() == 50


def test_week_features_come_from_the_row_of_weeks(spark, tmp_path, capsys):
    days = [TRAIN.start + timedelta(days=7 * i) for i in (0, 1, 2, 3, 4, 51)]
    rows = [(1, None, day, 10**i, None) for i, day in enumerate(days)] + [(2, 5, date(2023, 2, 20), None, None)]
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(str(tmp_path / "unit_sales.parquet"))
    found = {}
    for job, name in [
        (jobs.rolling_4_week_units, "rolling_4"),
        (jobs.week_over_week_change, "change"),
        (jobs.cumulative_units, "cumulative"),
    ]:
        result = job(spark, str(tmp_path))
        result.explain()
        assert "Window" not in capsys.readouterr().out
        found[name] = {(r.Loc, r.Sku, r.week): r[name] for r in result.collect()}
        assert len(found[name]) == 2 * 52
    first, fifth, last = ((1, None, f"Semana_{w}") for w in ("8_2023", "12_2023", "7_2024"))
    assert [found["rolling_4"][k] for k in (first, fifth, last)] == [1, 11110, 100000]
    assert [found["change"][k] for k in (first, fifth, last)] == [None, 9000, 100000]
    assert [found["cumulative"][k] for k in (first, fifth, last)] == [1, 11111, 111111]
    assert found["cumulative"][(2, 5, "Semana_7_2024")] == 0


def test_days_of_the_whole_history_are_pivoted_in_small_tasks(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(series, "HISTORY_TASK_ROWS", 10, raising=False)
    sales = spark.range(200).selectExpr("id AS Loc", "id % 7 AS Sku", "DATE '2023-03-01' + CAST(id % 3 AS INT) AS Fecha", "2L AS Uni")
    sales.write.parquet(f"{scratch_dir}/unit_sales.parquet")
    wide = series.pivot_daily(spark, scratch_dir)
    assert wide.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, wide.where("Loc < 2").collect())) == [(0, 0, 2, 0, 0), (1, 1, 0, 2, 0)]


def test_a_task_groups_a_bounded_number_of_rows(spark):
    """Each row may be a pair of its own, and then takes a matrix row in memory."""
    assert ordering.partitions_for(spark.range(3_000_000)) >= 30


def test_training_table_leaves_wide_rows_in_place(spark, capsys):
    """Even if catalogues count as large: only the sales are dealt out, never the matrix rows made from them."""
    sales = spark.createDataFrame([(1, 5, TRAIN.start + timedelta(days=7 * i), 10**i, None) for i in range(6)] + [(2, None, TRAIN.start, 3, None)], SALES_SCHEMA)
    issued = [(5, date(2023, 1, 1), 2.5, datetime(2023, 1, 1)), (5, date(2023, 3, 6), 4.0, datetime(2023, 3, 1)), (5, date(2023, 3, 20), None, datetime(2023, 3, 1))]
    listings = spark.createDataFrame(issued, "SKU long, VIGENTE_DESDE date, PRECIO double, PUBLICADO timestamp_ntz")
    stores = spark.createDataFrame([(1, 3, "Norte", "b"), (1, 3, "Norte", "a")], "LOC long, REGION long, PLAZA string, FORMATO string")
    products = spark.createDataFrame([(5, "x"), (5, None)], "SKU long, CATEGORIA string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = history.training_table(sales, listings, stores, products)
        table.explain()
        rows = {(r.Loc, r.week): tuple(r)[3:] for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert len(rows) == 2 * 52
    about = (3, "Norte", "a", "x")
    assert rows[1, "Semana_8_2023"] == (1, None, None, 2.5, *about)
    assert rows[1, "Semana_11_2023"] == (1000, 100, None, 4.0, *about)
    assert rows[1, "Semana_12_2023"] == (10000, 1000, 1111, None, *about)
    assert rows[2, "Semana_9_2023"] == (0, 3, None, None, None, None, None, None)
