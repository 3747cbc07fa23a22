"""Properties that hold for any sales table, checked on small generated tables."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandgrid.functions.dates import period_labels
from demandgrid.model import Period
from demandgrid.operators import areas, matrices, totals

PERIOD = Period("p", date(2023, 12, 18), date(2024, 1, 28))
DAYS = PERIOD.days

sales_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
        st.integers(min_value=-3, max_value=DAYS + 2),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=50)),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()))


def _sales(spark, rows):
    data = [(loc, sku, PERIOD.start + timedelta(days=d), uni) for loc, sku, d, uni in rows]
    return spark.createDataFrame(data, "Loc long, Sku long, Fecha date, Uni long")


@SETTINGS
@given(sales_rows)
def test_units_are_conserved_from_rows_to_weeks_without_nulls(spark, rows):
    rows = [(loc, sku, d, uni if uni is not None else 1) for loc, sku, d, uni in rows]
    sales = _sales(spark, rows)
    expected = sum(uni for _, _, d, uni in rows if 0 <= d < DAYS)
    wide = matrices.weekly_matrix(sales, PERIOD)
    labels = period_labels(PERIOD)
    total = wide.select(sum((F.col(w) for w in labels[1:]), F.col(labels[0])).alias("t")).agg(F.sum("t")).first()[0]
    assert (total or 0) == expected


@SETTINGS
@given(sales_rows)
def test_wide_daily_route_equals_long_route(spark, rows):
    sales = _sales(spark, rows)
    assert _rows(matrices.weekly_matrix(sales, PERIOD)) == _rows(matrices.days_to_weeks(matrices.daily_matrix(sales, PERIOD)))


@SETTINGS
@given(sales_rows)
def test_fill_calendar_has_pairs_times_days_rows(spark, rows):
    sales = _sales(spark, rows)
    pairs = totals.series_keys(sales, PERIOD).count()
    assert totals.fill_calendar(sales, PERIOD).count() == pairs * DAYS


@SETTINGS
@given(sales_rows, st.lists(st.sampled_from(["Norte", "Sur"]), min_size=4, max_size=4))
def test_plaza_series_add_up_to_region_series(spark, rows, plazas):
    sales = _sales(spark, rows)
    catalog = spark.createDataFrame([(loc + 1, 1, p) for loc, p in enumerate(plazas)], "LOC long, REGION long, PLAZA string")
    region = {(r[0], r[1]): r[2] for r in areas.area_series(sales, catalog, 1).collect()}
    added: dict = {}
    for plaza in set(plazas):
        for r in areas.area_series(sales, catalog, 1, plaza).collect():
            key = (r[0], r[1])
            if r[2] is not None:
                added[key] = added.get(key, 0) + r[2]
            else:
                added.setdefault(key, None)
    assert {k: v for k, v in region.items()} == added


@SETTINGS
@given(sales_rows)
def test_repeated_catalogue_rows_change_nothing(spark, rows):
    sales = _sales(spark, rows)
    once = spark.createDataFrame([(1, 1, "Norte"), (2, 1, "Sur")], "LOC long, REGION long, PLAZA string")
    twice = once.unionByName(once)
    assert _rows(areas.all_region_series(sales, once)) == _rows(areas.all_region_series(sales, twice))
