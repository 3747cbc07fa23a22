"""Raw extract lines: header mapping, trimming and validation on made-up extract files."""

from datetime import datetime

from pyspark.sql import functions as F

from demandgrid.sources import feed

T1 = datetime(2024, 12, 10, 1, 0)
T2 = datetime(2024, 12, 11, 1, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp_ntz")


def test_lines_are_classified_in_check_order(spark):
    lines = [
        ("a.txt", 1, "\ufeffLoc|Sku|Fecha|Uni\r", T1),
        ("a.txt", 2, " 001|7|2024-12-09| 5.0 ", T1),
        ("a.txt", 3, "2|7|2024-12-09|NA", T1),
        ("a.txt", 4, "2|7|2024-12-09|", T1),
        ("a.txt", 5, "2|7|2024-12-09|2.5", T1),
        ("a.txt", 6, "2|7|09/12/2024|1", T1),
        ("a.txt", 7, "2|7|2024-12-09", T1),
        ("a.txt", 8, "x2|7|2024-12-09|1", T1),
        ("a.txt", 9, "2|y|2024-12-09|1", T1),
        ("a.txt", 10, "   ", T1),
        ("a.txt", 11, "2|7|2024-12-09|-3|nota", T1),
        ("b.txt", 1, "Sku|Loc|Fecha|Uni", T1),
        ("b.txt", 2, "7|3|2024-12-09|4", T1),
        ("c.txt", 1, "Loc|Sku|Fecha", T1),
        ("c.txt", 2, "1|2|2024-12-09", T1),
    ]
    got = {(r["file_name"], r["line_no"]): r for r in feed.classify(_feed(spark, lines)).collect()}
    assert (got[("a.txt", 2)]["Loc"], got[("a.txt", 2)]["Uni"], got[("a.txt", 2)]["status"]) == (1, 5, "accepted")
    assert got[("a.txt", 3)]["status"] == "accepted" and got[("a.txt", 3)]["Uni"] is None
    assert got[("a.txt", 4)]["status"] == "accepted"
    assert got[("a.txt", 5)]["reason"] == "bad_units"
    assert got[("a.txt", 6)]["reason"] == "bad_date"
    assert got[("a.txt", 7)]["reason"] == "field_count"
    assert got[("a.txt", 8)]["reason"] == "bad_store"
    assert got[("a.txt", 9)]["reason"] == "bad_product"
    assert got[("a.txt", 10)]["status"] == "empty"
    assert got[("a.txt", 11)]["reason"] == "field_count"
    assert (got[("b.txt", 2)]["Loc"], got[("b.txt", 2)]["Sku"]) == (3, 7)
    assert got[("c.txt", 2)]["reason"] == "bad_header"


def test_audit_marks_resent_copies(spark):
    lines = [
        ("a.txt", 1, "Loc|Sku|Fecha|Uni", T1),
        ("a.txt", 2, "1|2|2024-12-09|3", T1),
        ("a.txt", 1, "Loc|Sku|Fecha|Uni", T2),
        ("a.txt", 2, "1|2|2024-12-09|3", T2),
    ]
    df = _feed(spark, lines)
    audit = {r["received_at"]: r for r in feed.file_audit(df, feed.classify(df)).collect()}
    assert audit[T1]["resent"] is False and audit[T2]["resent"] is True
    assert audit[T1]["lines"] == 2 and audit[T1]["accepted"] == 1
    latest = feed.latest_copies(df).select(F.col("received_at")).first()[0]
    assert latest == T2
