"""Reading pipe-delimited sales extracts written by the test (all rows are made up)."""

import os
from datetime import date

import pytest
from pyspark.sql import types as T

from demandgrid.sources.tables import read_sales_extract, read_untyped_extract


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_na_and_blank_units_read_as_null(spark, scratch_dir):
    path = _write(scratch_dir, "a.txt", "Loc|Sku|Fecha|Uni\n1|100|2023-02-20|2\n1|200|2023-02-21|NA\n1|200|2023-02-22|\n")
    rows = read_sales_extract(spark, path).orderBy("Fecha").collect()
    assert [tuple(r) for r in rows] == [
        (1, 100, date(2023, 2, 20), 2),
        (1, 200, date(2023, 2, 21), None),
        (1, 200, date(2023, 2, 22), None),
    ]


def test_swapped_header_fails_instead_of_reading_by_position(spark, scratch_dir):
    path = _write(scratch_dir, "b.txt", "Sku|Loc|Fecha|Uni\n100|1|2023-02-20|2\n")
    with pytest.raises(Exception):
        read_sales_extract(spark, path).collect()


def test_string_schema_keeps_leading_zeros_and_double_keeps_fractions(spark, scratch_dir):
    path = _write(scratch_dir, "c.txt", "Loc|Sku|Fecha|Uni\n001|100|2023-02-20|2.5\n")
    schema = T.StructType(
        [
            T.StructField("Loc", T.StringType()),
            T.StructField("Sku", T.LongType()),
            T.StructField("Fecha", T.DateType()),
            T.StructField("Uni", T.DoubleType()),
        ]
    )
    row = read_sales_extract(spark, path, schema=schema).first()
    assert row["Loc"] == "001" and row["Uni"] == 2.5


def test_inferred_schema(spark, scratch_dir):
    path = _write(scratch_dir, "d.txt", "Loc|Sku|Fecha|Uni\n1|100|2023-02-20|2\n2|100|2023-02-21|3\n")
    df = read_sales_extract(spark, path, infer=True)
    assert dict(df.dtypes)["Uni"] == "int" and df.count() == 2


def test_inferred_whole_numbers_and_empty_columns(spark, scratch_dir):
    path = _write(scratch_dir, "e.txt", "Loc|Sku|Fecha|Uni\n1|NA|2023-02-20|NA\n2|100|NA|NA\n")
    df = read_untyped_extract(spark, path)
    assert df.dtypes == [("Loc", "bigint"), ("Sku", "bigint"), ("Fecha", "date"), ("Uni", "bigint")]
    assert [tuple(r) for r in df.orderBy("Loc").collect()] == [(1, None, date(2023, 2, 20), None), (2, 100, None, None)]
