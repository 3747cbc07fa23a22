"""Workbook decoding on small workbooks built in the test (all contents are made up)."""

import io
import zipfile
from datetime import date

import pytest

from demandgrid.sources import workbooks as wb

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(sheets: dict[str, str], shared: list[str]) -> bytes:
    """An .xlsx archive holding the given sheet XML bodies, in order, with shared strings."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheets, start=1)
        )
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{strings}</sst>")
        for i, body in enumerate(sheets.values(), start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


STORE_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c>' + _inline("B1", "REGION") + _inline("C1", "PLAZA") + "</row>"
    '<row r="2"><c r="A2"><v>101</v></c><c r="B2"><f>1+0</f><v>1</v></c><c r="C2" t="s"><v>1</v></c></row>'
    '<row r="3"><c r="A3"><v>102</v></c>' + _inline("C3", "Norte ") + "</row>"
    '<row r="5"><c r="A5"><v>103.0</v></c><c r="B5"><v>2</v></c>' + _inline("C5", "Península") + "</row>"
)
COUNT_SHEET = (
    "<row r=\"1\">" + _inline("A1", "LOC") + _inline("B1", "SKU") + _inline("C1", "UNIDADES") + _inline("D1", "FECHA_CORTE") + "</row>"
    '<row r="2"><c r="A2"><v>101</v></c><c r="B2"><v>7</v></c><c r="C2"><v>12</v></c><c r="D2" s="1"><v>45571</v></c></row>'
    '<row r="3"><c r="A3"><v>101</v></c><c r="B3"><v>8</v></c><c r="D3" s="1"><v>59</v></c></row>'
)


@pytest.fixture
def books(spark):
    first = _book({"Notas": _inline("A1", "x"), "CatLoc": STORE_SHEET, "Inventario": COUNT_SHEET}, ["LOC", "Norte"])
    second = _book({"Inventario": COUNT_SHEET}, [])
    return spark.createDataFrame([("a.xlsx", first), ("b.xlsx", second)], "file_name string, content binary")


def test_store_sheet_types_and_text(books):
    rows = sorted(wb.read_sheet(books, wb.STORE_SHEET).collect())
    assert [tuple(r) for r in rows] == [
        ("a.xlsx", 2, 101, 1, "Norte"),
        ("a.xlsx", 3, 102, None, "Norte "),
        ("a.xlsx", 5, 103, 2, "Península"),
    ]


def test_count_sheet_dates_and_skipped_cells(books):
    rows = sorted(wb.read_sheet(books, wb.INVENTORY_SHEET).collect())
    assert len(rows) == 4
    first = rows[0]
    assert (first["LOC"], first["SKU"], first["UNIDADES"], first["FECHA_CORTE"]) == (101, 7, 12, date(2024, 10, 6))
    assert rows[1]["UNIDADES"] is None
    assert rows[1]["FECHA_CORTE"] == date(1900, 2, 28)


def test_sheet_list_in_workbook_order(books):
    rows = sorted(wb.sheet_list(books).collect())
    assert [(r["file_name"], r["position"], r["sheet_name"], r["data_rows"]) for r in rows] == [
        ("a.xlsx", 1, "Notas", 0),
        ("a.xlsx", 2, "CatLoc", 3),
        ("a.xlsx", 3, "Inventario", 2),
        ("b.xlsx", 1, "Inventario", 2),
    ]


def test_unreadable_sheet_names_file_and_sheet(spark):
    broken = _book({"CatLoc": "<row r=\"1\"><c r=\"A1\"><v>1</v></row>"}, [])
    df = spark.createDataFrame([("broken.xlsx", broken)], "file_name string, content binary")
    with pytest.raises(Exception) as err:
        wb.read_sheet(df, wb.STORE_SHEET).collect()
    assert "broken.xlsx" in str(err.value) and "CatLoc" in str(err.value)


def _sheet_rows_by_regex(root):
    """Data rows per (file, sheet) counted straight from the sheet XML, as a cross-check."""
    import os
    import re

    import duckdb

    counts = {}
    path = os.path.join(root, "workbooks.parquet")
    for file_name, content in duckdb.sql(f"SELECT file_name, content FROM '{path}'").fetchall():
        book = zipfile.ZipFile(io.BytesIO(content))
        names = re.findall(r'<sheet name="([^"]+)"', book.read("xl/workbook.xml").decode())
        for i, name in enumerate(names, start=1):
            xml = book.read(f"xl/worksheets/sheet{i}.xml").decode()
            counts[(file_name, name)] = len(re.findall(r'<row r="(\d+)"', xml)) - 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_sheets_match_rows_in_the_files(spark, folder):
    import os

    from tables import data_root
    from demandgrid.sources.tables import workbooks

    root = os.path.join(data_root(), folder)
    expected = _sheet_rows_by_regex(root)
    books = workbooks(spark, root)
    listed = {(r["file_name"], r["sheet_name"]): r["data_rows"] for r in wb.sheet_list(books).collect()}
    assert listed == expected
    for sheet in (wb.STORE_SHEET, wb.INVENTORY_SHEET, wb.PRODUCT_SHEET):
        got = {r[0]: r[1] for r in wb.read_sheet(books, sheet).groupBy("file_name").count().collect()}
        assert got == {f: n for (f, s), n in expected.items() if s == sheet[0]}
