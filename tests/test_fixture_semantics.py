"""Null, repeat and membership rules on small hand-built tables with the odd rows that matter."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from demandgrid.functions.dates import period_labels
from demandgrid.model import TEST, TRAIN, Period
from demandgrid.operators import areas, matrices, totals, traces

SALES_ROWS = [
    (1, 100, "2023-02-19", 99),
    (1, 100, "2023-02-20", 2),
    (1, 100, "2023-02-20", 3),
    (1, 100, "2023-02-26", 4),
    (1, 100, "2023-02-27", 5),
    (1, 200, "2023-02-21", 7),
    (1, 200, "2023-02-21", None),
    (1, 200, "2023-02-22", 1),
    (2, 100, "2023-02-20", 10),
    (2, 100, "2023-12-31", 6),
    (2, 100, "2024-01-01", -2),
    (2, 100, "2024-02-18", 8),
    (2, 100, "2024-02-19", 9),
    (2, 50, "2023-03-01", None),
    (3, 300, "2024-05-12", 11),
    (3, 300, "2024-05-13", 12),
    (9, 100, "2023-02-20", 20),
    (1, 100, None, 13),
]
CATALOG_ROWS = [(1, 1, "Norte"), (1, 1, "Norte"), (2, 1, "Sur"), (3, 2, "Norte"), (4, 2, "Sur")]


@pytest.fixture
def sales(spark):
    df = spark.createDataFrame(SALES_ROWS, "Loc long, Sku long, Fecha string, Uni long")
    return df.withColumn("Fecha", F.to_date("Fecha"))


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, "LOC long, REGION long, PLAZA string")


def _as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_region_series_counts_repeated_catalogue_rows_once(sales, catalog):
    got = _as_dict(areas.area_series(sales, catalog, 1), ["Sku", "Fecha"], "units")
    assert got[(100, date(2023, 2, 20))] == 15
    assert got[(100, date(2023, 2, 19))] == 99
    assert got[(200, date(2023, 2, 21))] == 7
    assert got[(50, date(2023, 3, 1))] is None
    assert got[(100, None)] == 13
    assert got[(100, date(2024, 1, 1))] == -2
    assert len(got) == 12


def test_plaza_series_looks_up_plaza_inside_region(sales, catalog):
    got = _as_dict(areas.area_series(sales, catalog, 1, "Norte"), ["Sku", "Fecha"], "units")
    assert got[(100, date(2023, 2, 20))] == 5
    assert (50, date(2023, 3, 1)) not in got
    north2 = _as_dict(areas.area_series(sales, catalog, 2, "Norte"), ["Sku", "Fecha"], "units")
    assert north2 == {(300, date(2024, 5, 12)): 11, (300, date(2024, 5, 13)): 12}
    assert areas.area_series(sales, catalog, 7).count() == 0


def test_day_totals_null_rules(sales):
    prop = _as_dict(totals.daily_totals(sales, "propagate"), ["Loc", "Sku", "Fecha"], "units")
    skip = _as_dict(totals.daily_totals(sales, "skip"), ["Loc", "Sku", "Fecha"], "units")
    assert prop[(1, 200, date(2023, 2, 21))] is None
    assert skip[(1, 200, date(2023, 2, 21))] == 7
    assert prop[(2, 50, date(2023, 3, 1))] is None and skip[(2, 50, date(2023, 3, 1))] is None


def test_weekly_train_matrix_cells(sales):
    m = matrices.weekly_matrix(sales, TRAIN)
    labels = period_labels(TRAIN)
    assert m.columns == ["Loc", "Sku", *labels] and len(labels) == 52
    rows = {(r["Loc"], r["Sku"]): r.asDict() for r in m.collect()}
    assert set(rows) == {(1, 100), (1, 200), (2, 50), (2, 100), (9, 100)}

    def nonzero(key):
        return {k: v for k, v in rows[key].items() if k not in ("Loc", "Sku") and v != 0}

    assert nonzero((1, 100)) == {"Semana_8_2023": 9, "Semana_9_2023": 5}
    assert nonzero((1, 200)) == {"Semana_8_2023": 1}
    assert nonzero((2, 50)) == {}
    assert nonzero((2, 100)) == {"Semana_8_2023": 10, "Semana_52_2023": 6, "Semana_1_2024": -2, "Semana_7_2024": 8}
    assert nonzero((9, 100)) == {"Semana_8_2023": 20}
    skip = {(r["Loc"], r["Sku"]): r["Semana_8_2023"] for r in matrices.weekly_matrix(sales, TRAIN, nulls="skip").collect()}
    assert skip[(1, 200)] == 8


def test_weekly_test_matrix_cells(sales):
    m = matrices.weekly_matrix(sales, TEST)
    rows = {(r["Loc"], r["Sku"]): r.asDict() for r in m.collect()}
    assert set(rows) == {(2, 100), (3, 300)}
    assert rows[(2, 100)]["Semana_8_2024"] == 9
    assert rows[(3, 300)]["Semana_19_2024"] == 11


def test_empty_period_gives_all_columns_and_no_rows(sales):
    m = matrices.weekly_matrix(sales, Period("empty", date(2030, 1, 7), date(2030, 1, 20)))
    assert m.count() == 0 and len(m.columns) == 4


def test_reversed_period_is_an_error():
    with pytest.raises(ValueError):
        Period("bad", date(2024, 1, 2), date(2024, 1, 1))


def test_daily_matrix_keeps_null_days_apart_from_absent_days(sales):
    period = Period("p", date(2023, 2, 20), date(2023, 2, 23))
    m = matrices.daily_matrix(sales, period)
    rows = {(r["Loc"], r["Sku"]): [r[c] for c in m.columns[2:]] for r in m.collect()}
    assert rows == {(1, 100): [5, 0, 0, 0], (1, 200): [0, None, 1, 0], (2, 100): [10, 0, 0, 0], (9, 100): [20, 0, 0, 0]}
    filled = totals.fill_calendar(sales, period)
    assert filled.count() == 16
    weekly = matrices.days_to_weeks(m)
    assert weekly.columns == ["Loc", "Sku", "Semana_8_2023"]


def test_missing_dates(sales):
    assert totals.missing_dates(sales, TRAIN).count() == 355
    assert totals.missing_dates(sales, TEST).count() == 82


def test_year_boundary_week_rules(spark):
    rows = [(1, 100, date(2024, 1, 1), 1), (1, 100, date(2024, 12, 29), 2), (1, 100, date(2024, 12, 30), 4),
            (1, 100, date(2025, 1, 1), 8)]
    sales = spark.createDataFrame(rows, "Loc long, Sku long, Fecha date, Uni long")
    period = Period("y", date(2024, 1, 1), date(2025, 1, 5))
    cal = matrices.weekly_matrix(sales, period, "calendar").first().asDict()
    iso = matrices.weekly_matrix(sales, period, "iso").first().asDict()
    assert len(period_labels(period)) == 53
    assert (cal["Semana_1_2024"], cal["Semana_52_2024"], cal["Semana_1_2025"]) == (5, 2, 8)
    assert (iso["Semana_1_2024"], iso["Semana_52_2024"], iso["Semana_1_2025"]) == (1, 2, 12)


def test_traces_and_order(sales, catalog):
    series = areas.area_series(sales, catalog, 1)
    got = {r["Sku"]: (r["position"], [p["units"] for p in r["trace"]]) for r in traces.product_traces(series).collect()}
    assert got == {100: (1, [99, 15, 4, 5, 6, -2, 8, 9, 13]), 200: (2, [7, 1]), 50: (3, [None])}
    ordered = traces.sort_series(series).orderBy("position").collect()
    assert [r["position"] for r in ordered] == list(range(1, 13))
    assert ordered[-1]["Fecha"] is None


def test_split_periods_rejects_overlap(sales):
    with pytest.raises(ValueError):
        totals.split_periods(sales, [TRAIN, Period("x", date(2024, 2, 1), date(2024, 3, 1))])


def test_pivot_has_one_column_per_observed_day(sales):
    daily = totals.daily_totals(sales.where(F.col("Fecha").isNotNull()), "propagate")
    days = sorted(r[0] for r in daily.select("Fecha").distinct().collect())
    wide = matrices.pivot_observed_days(daily, days)
    assert wide.columns == ["Loc", "Sku", *[str(d) for d in days]]
    rows = {(r["Loc"], r["Sku"]): r.asDict() for r in wide.collect()}
    assert rows[(1, 100)]["2023-02-20"] == 5 and rows[(1, 100)]["2023-02-21"] == 0
    assert rows[(1, 200)]["2023-02-21"] is None
    assert rows[(2, 50)]["2023-03-01"] is None and rows[(2, 50)]["2023-02-20"] == 0
    observed = {(loc, sku, d) for loc, sku, d, _ in SALES_ROWS if d is not None}
    for (loc, sku), row in rows.items():
        for d in days:
            if (loc, sku, str(d)) not in observed:
                assert row[str(d)] == 0
