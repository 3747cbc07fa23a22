"""Jobs on stores, stock and prices against results worked out by hand; all rows are made up."""

from datetime import date, datetime

from demandgrid.operators import inventory, merge
from demandgrid.plans import quality, workbooks

SALES = "Loc long, Sku long, Fecha date, Uni long, loaded_at timestamp"
NIGHT = datetime(2024, 1, 9)


def sales_of(spark, rows):
    return spark.createDataFrame([(*r, NIGHT) for r in rows], SALES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_store_needs_one_region_and_one_plaza(spark):
    listings = [
        (1, 1, "Norte "), (1, None, "NORTE"), (2, 1, "Norte"), (3, 1, None), (3, None, "norte"), (4, 1, "Sur"), (4, 2, "Sur"),
        (5, 1, "Sur"), (5, 1, "Este"), (6, None, "Sur"), (7, 1, "  "), (8, 9, None), (8, None, "Sur"),
    ]
    found = workbooks.single_areas(spark.createDataFrame(listings, "LOC long, REGION long, PLAZA string"))
    assert rows(found) == [(1, 1, "Norte", 2), (2, 1, "Norte", 1), (3, 1, "Norte", 2), (8, 9, "Sur", 2)]


def test_orders_cover_the_busiest_four_weeks(spark):
    cut = date(2024, 3, 31)
    counts = [(1, 1, cut, 3, 1), (1, 1, cut, 5, 2), (1, 2, cut, -2, 1), (1, 3, cut, None, 1), (1, 1, date(2024, 3, 1), 90, 9)]
    counts = spark.createDataFrame(counts, "LOC long, SKU long, FECHA_CORTE date, UNIDADES long, CAPTURADO long")
    sold = [(1, 1, cut, 4), (1, 1, date(2024, 3, 4), 6), (1, 1, date(2024, 3, 3), 5), (1, 1, date(2024, 1, 7), 99), (1, 3, cut, 1), (2, 1, cut, -1)]
    found = inventory.replenishment(counts, sales_of(spark, sold))
    assert rows(found) == [(1, 1, 5, 11, 6, True), (1, 2, -2, 0, 2, True), (1, 3, None, 1, None, False)]
    assert inventory.replenishment(counts.limit(0), sales_of(spark, sold)).count() == 0


def test_counts_without_units_are_passed_over(spark):
    days = [date(2024, 1, d) for d in (1, 8, 15)]
    counts = [(1, 1, days[0], 10, 1), (1, 1, days[1], None, 1), (1, 1, days[2], 4, 1)]
    counts = spark.createDataFrame(counts, "LOC long, SKU long, FECHA_CORTE date, UNIDADES long, CAPTURADO long")
    sales = sales_of(spark, [(1, 1, days[0], 50), (1, 1, days[1], 8), (1, 1, days[2], -1), (1, 1, days[2], None)])
    assert rows(inventory.count_accuracy(counts, sales)) == [(1, 1, days[2], days[0], 4, 3, 1)]


def test_differences_on_shared_days_only(spark):
    a, b = date(2024, 1, 1), date(2024, 1, 2)
    schema = "Loc long, Sku long, Fecha date, units long"
    history = spark.createDataFrame([(1, 1, a, 5), (1, 2, a, None), (1, 3, a, 1), (1, 4, a, None), (1, 1, b, 5)], schema)
    feed = spark.createDataFrame([(1, 1, a, 5), (1, 2, a, None), (1, 4, a, 2), (1, 5, a, None)], schema)
    found = merge.day_total_differences(history, feed)
    expected = [(1, 3, a, "history_only", 1, None), (1, 4, a, "different", None, 2), (1, 5, a, "feed_only", None, None)]
    assert rows(found) == expected


def test_outliers_and_incomplete_records(spark):
    day = date(2024, 1, 1)
    units = [1, 2, 3, 4, 5, 6, 7, 18, 19, -50, 0, None]
    records = sales_of(spark, [(i, 1, day, u) for i, u in enumerate(units)] + [(1, None, day, 1), (1, 2, None, 1), (1, 2, day, 900)])
    checked = quality.checked_records(records)
    # Nine units above zero: the quartiles are the third and seventh, 3 and 7, so more than 19 is an outlier.
    assert checked.where("verdict = 'outlier'").count() == 0
    more = records.unionByName(sales_of(spark, [(50, 3, day, u) for u in (1, 1, 1, 2)]))
    assert [r["Uni"] for r in quality.checked_records(more).where("verdict = 'outlier'").collect()] == [2]
    assert checked.where("verdict = 'incomplete'").count() == 3
