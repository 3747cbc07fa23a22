"""Week labels: the Python label list and the Spark expression agree on every day."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandgrid.functions import dates
from demandgrid.model import Period


def test_label_conflict_days_of_history():
    history = Period("h", date(2022, 12, 26), date(2025, 1, 5))
    assert dates.label_conflict_days(history) == [date(2023, 1, 1), date(2024, 12, 30), date(2024, 12, 31)]


def test_spark_labels_match_python_labels_over_decades(spark):
    start, days = date(1995, 1, 1), 365 * 50
    df = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", dates.week_label("d", "calendar").alias("c"), dates.week_label("d", "iso").alias("i")).collect()
    for r in rows:
        assert r["c"] == dates.label_of(r["d"], "calendar")
        assert r["i"] == dates.label_of(r["d"], "iso")


@settings(max_examples=200, deadline=None)
@given(st.dates(min_value=date(1990, 1, 1), max_value=date(2060, 12, 31)), st.integers(min_value=0, max_value=800))
def test_period_labels_are_first_seen_order(start, length):
    period = Period("p", start, start + timedelta(days=length))
    labels = dates.period_labels(period, "iso")
    assert len(labels) == len(set(labels))
    assert labels[0] == dates.label_of(start, "iso")


def test_strict_date_parsing(spark):
    df = spark.createDataFrame([("2024-02-30",), ("09/12/2024",), (" 2024-02-29 ",), ("2024-1-5",)], "t string")
    got = [r[0] for r in df.select(dates.parse_date("t")).collect()]
    assert got == [None, None, date(2024, 2, 29), None]
