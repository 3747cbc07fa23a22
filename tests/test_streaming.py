"""Streaming jobs survive stops and restarts: results equal the batch jobs, nothing doubled."""

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from demandgrid.sources import feed as feed_src
from demandgrid.streaming import feed as feed_stream
from demandgrid.streaming import sales as sales_stream


def _land(spark, rows, schema, folder, name):
    """Write one landed file (a Parquet folder's single part) into the watched folder."""
    tmp = os.path.join(folder, "_staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, "landing", f"{name}.parquet"))


FEED_SCHEMA = "file_name string, line_no long, line string, received_at timestamp_ntz"
T1, T2, T3 = datetime(2024, 12, 10), datetime(2024, 12, 11), datetime(2024, 12, 12)
FILE_A = [("a.txt", 1, "Loc|Sku|Fecha|Uni", T1), ("a.txt", 2, "1|7|2024-12-09|5", T1), ("a.txt", 3, "1|7|2024-12-09|2", T1)]
FILE_B = [("b.txt", 1, "Sku|Loc|Fecha|Uni", T2), ("b.txt", 2, "7|1|2024-12-09|NA", T2), ("b.txt", 3, "8|2|2024-12-10|x", T2)]
FILE_A_AGAIN = [(f, n, line, T3) for f, n, line, _ in FILE_A]


def test_feed_ingest_restarts_without_loss_or_doubles(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, FILE_A, FEED_SCHEMA, scratch_dir, "a")
    feed_stream.ingest_lines(spark, source, out, files_per_batch=1)
    feed_stream.ingest_lines(spark, source, out, files_per_batch=1)
    assert feed_stream.accepted_rows(spark, out).count() == 2
    _land(spark, FILE_B, FEED_SCHEMA, scratch_dir, "b")
    _land(spark, FILE_A_AGAIN, FEED_SCHEMA, scratch_dir, "a2")
    feed_stream.ingest_lines(spark, source, out, files_per_batch=1)
    all_rows = spark.createDataFrame(FILE_A + FILE_B + FILE_A_AGAIN, FEED_SCHEMA)
    expected = sorted(feed_src.accepted_lines(feed_src.classify(all_rows)).collect())
    assert sorted(feed_stream.accepted_rows(spark, out).collect()) == expected
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r["reason"] for r in quarantine] == ["bad_units"]


def test_day_totals_count_a_resent_file_once(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, FILE_A, FEED_SCHEMA, scratch_dir, "a")
    _land(spark, FILE_B, FEED_SCHEMA, scratch_dir, "b")
    feed_stream.ingest_day_totals(spark, source, out, files_per_batch=1)
    _land(spark, FILE_A_AGAIN, FEED_SCHEMA, scratch_dir, "a2")
    feed_stream.ingest_day_totals(spark, source, out, files_per_batch=1)
    got = {(r["Loc"], r["Sku"], r["Fecha"]): (r["units"], r["lines"]) for r in feed_stream.day_totals(spark, out).collect()}
    assert got == {(1, 7, date(2024, 12, 9)): (None, 3)}


def _totals(spark, out):
    return sorted(tuple(r) for r in feed_stream.day_totals(spark, out).collect())


def test_lines_wait_for_a_header_that_lands_later(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source = os.path.join(scratch_dir, "landing")
    lines_out, totals_out = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "totals")
    for name, rows in {"1": FILE_A[2:], "2": FILE_A[:1], "3": FILE_A[1:2]}.items():
        _land(spark, rows, FEED_SCHEMA, scratch_dir, name)
        feed_stream.ingest_lines(spark, source, lines_out)
        feed_stream.ingest_day_totals(spark, source, totals_out)
        if name == "1":
            assert feed_stream.accepted_rows(spark, lines_out).count() == 0
            assert [r["reason"] for r in feed_stream.quarantined_rows(spark, lines_out).collect()] == ["bad_header"]
    assert sorted(r["line_no"] for r in feed_stream.accepted_rows(spark, lines_out).collect()) == [2, 3]
    assert feed_stream.quarantined_rows(spark, lines_out).count() == 0
    assert _totals(spark, totals_out) == [(1, 7, date(2024, 12, 9), 7, 2)]


def test_the_copy_received_first_counts_even_if_it_lands_last(spark, scratch_dir):
    """The later copy has a line in another week, which must go when the earlier copy lands."""
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, [*FILE_A_AGAIN, ("a.txt", 4, "2|7|2024-12-16|1", T3)], FEED_SCHEMA, scratch_dir, "later")
    feed_stream.ingest_day_totals(spark, source, out)
    assert _totals(spark, out) == [(1, 7, date(2024, 12, 9), 7, 2), (2, 7, date(2024, 12, 16), 1, 1)]
    _land(spark, FILE_A, FEED_SCHEMA, scratch_dir, "earlier")
    feed_stream.ingest_day_totals(spark, source, out)
    assert _totals(spark, out) == [(1, 7, date(2024, 12, 9), 7, 2)]
    catalog = spark.createDataFrame([(1, 4), (1, 4), (2, 4), (3, None)], "LOC long, REGION long")
    assert [tuple(r) for r in feed_stream.region_day_totals(spark, out, catalog).collect()] == [(4, date(2024, 12, 9), 7, 1)]


def test_a_replayed_batch_restores_a_lost_week(spark, scratch_dir):
    """Without its commit record the last batch runs again, as after a crash while it replaced a week."""
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, FILE_A, FEED_SCHEMA, scratch_dir, "a")
    feed_stream.ingest_day_totals(spark, source, out)
    _land(spark, FILE_B, FEED_SCHEMA, scratch_dir, "b")
    feed_stream.ingest_day_totals(spark, source, out)
    expected = _totals(spark, out)
    commits = os.path.join(out, "_checkpoint", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    shutil.rmtree(os.path.join(out, "current", "week_start=2024-12-09"))
    feed_stream.ingest_day_totals(spark, source, out)
    assert _totals(spark, out) == expected == [(1, 7, date(2024, 12, 9), None, 3)]


SALES_SCHEMA = "Loc long, Sku long, Fecha date, Uni long, loaded_at timestamp_ntz"


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_late_arrivals_and_watermark(spark, scratch_dir, zone):
    """A row older than the watermark of earlier loads is dropped from the weekly totals."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_late_arrivals_and_watermark(spark, scratch_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _check_late_arrivals_and_watermark(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    source = os.path.join(scratch_dir, "landing")
    night1 = [(1, 7, date(2024, 3, 4), 5, datetime(2024, 3, 5, 3)), (1, 7, date(2024, 3, 5), 1, datetime(2024, 3, 6, 3))]
    night2 = [(1, 7, date(2024, 4, 1), 2, datetime(2024, 4, 2, 3))]
    night3 = [(1, 7, date(2024, 4, 2), 4, datetime(2024, 4, 3, 3)), (1, None, None, 4, datetime(2024, 4, 3, 3))]
    night4 = [(2, 7, date(2024, 3, 6), 9, datetime(2024, 4, 4, 3))]
    _land(spark, night1, SALES_SCHEMA, scratch_dir, "n1")
    late_out, weeks_out = os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "weeks")
    sales_stream.flag_late_arrivals(spark, source, late_out, files_per_batch=1)
    sales_stream.close_weeks(spark, source, weeks_out, watermark="14 days", files_per_batch=1)
    _land(spark, night2, SALES_SCHEMA, scratch_dir, "n2")
    _land(spark, night3, SALES_SCHEMA, scratch_dir, "n3")
    _land(spark, night4, SALES_SCHEMA, scratch_dir, "n4")
    sales_stream.flag_late_arrivals(spark, source, late_out, files_per_batch=1)
    sales_stream.close_weeks(spark, source, weeks_out, watermark="14 days", files_per_batch=1)
    late = sales_stream.late_table(spark, late_out).collect()
    assert [(r["Loc"], r["lag_days"]) for r in late] == [(2, 29)]
    weeks = {(r["week_start"], r["Loc"]): r["units"] for r in sales_stream.closed_weeks(spark, weeks_out).collect()}
    assert weeks.get((date(2024, 3, 4), 1)) == 6
    assert (date(2024, 3, 4), 2) not in weeks
    assert all(k[0].weekday() == 0 for k in weeks)
    assert sales_stream.closed_weeks(spark, weeks_out).where(F.col("week_start") >= date(2024, 4, 1)).count() == 0


def test_open_weeks_wait_in_files(spark, scratch_dir):
    """A row that comes in the load after the watermark passed its week still counts, a later one does not."""
    source, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "weeks")
    os.makedirs(source)
    loads = [[(1, 7, date(2024, 3, 4), 5), (1, None, date(2024, 3, 5), None)], [(1, 7, date(2024, 4, 1), 2)]]
    loads += [[(1, 7, date(2024, 3, 6), 10)], [(1, 7, date(2024, 3, 7), 100), (1, 7, date(2024, 4, 22), 3)]]
    for i, load in enumerate(loads):
        _land(spark, [(*row, None) for row in load], SALES_SCHEMA, scratch_dir, f"n{i}")
    sales_stream.close_weeks(spark, source, out, files_per_batch=1)
    expected = [(date(2024, 3, 4), date(2024, 3, 10), 1, None, None, 1), (date(2024, 3, 4), date(2024, 3, 10), 1, 7, 15, 2)]
    expected.append((date(2024, 4, 1), date(2024, 4, 7), 1, 7, 2, 1))
    assert sorted(map(tuple, sales_stream.closed_weeks(spark, out).collect()), key=str) == sorted(expected, key=str)
    _land(spark, [(1, 7, date(2024, 4, 2), 9, None), (1, 7, date(2024, 5, 13), 1, None)], SALES_SCHEMA, scratch_dir, "n4")
    sales_stream.close_weeks(spark, source, out)
    expected.append((date(2024, 4, 22), date(2024, 4, 28), 1, 7, 3, 1))
    assert sorted(map(tuple, sales_stream.closed_weeks(spark, out).collect()), key=str) == sorted(expected, key=str)
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))
