"""Spreadsheet workbooks (``.xlsx``) as received: sheets decoded on the executors.

Spark has no spreadsheet source, so a workbook table (``file_name``,
``content`` bytes) is decoded with ``mapInPandas``: each task opens its
workbooks with ``zipfile`` and streams the requested sheet's XML with
``iterparse``, emitting one record per spreadsheet row that has a cell. A
workbook is one zip archive and cannot be split, so the job scales with the
number of files; rows are emitted in bounded batches, so a large sheet never
sits whole in memory as Python objects.

Records come out as ``cells: map<string, string>`` keyed by the header row's
names, plus the names whose cell is a date-styled number. Typing happens in
Spark expressions afterwards (:func:`typed_sheet`). Shared strings, inline
strings, rich text, booleans, cached formula values and skipped cells are
handled; date serials follow the 1900 date system, where serial 1 is
1900-01-01 and serial 60 is the non-existent 1900-02-29.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_BATCH_ROWS = 4096

RECORD_SCHEMA = "file_name string, sheet_name string, row_no int, cells map<string,string>, date_cells array<string>"
SHEET_LIST_SCHEMA = "file_name string, position int, sheet_name string, data_rows long"


class WorkbookError(ValueError):
    """A workbook part could not be read."""


class _Workbook:
    """The parts of one workbook needed to read its sheets."""

    def __init__(self, name: str, content: bytes) -> None:
        self.name = name
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            self.sheets = self._sheet_targets()
        except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
            raise WorkbookError(f"{name}: not a readable workbook ({exc})") from exc
        self._strings: list[str] | None = None
        self._date_styles: set[int] | None = None

    def _sheet_targets(self) -> list[tuple[str, str]]:
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        out = []
        for sheet in book.iter(f"{_MAIN}sheet"):
            target = targets.get(sheet.get(f"{_REL}id"), "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            out.append((sheet.get("name"), path))
        return out

    @property
    def strings(self) -> list[str]:
        if self._strings is None:
            self._strings = []
            if "xl/sharedStrings.xml" in self.zip.namelist():
                root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
                for si in root.iter(f"{_MAIN}si"):
                    self._strings.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
        return self._strings

    @property
    def date_styles(self) -> set[int]:
        if self._date_styles is None:
            self._date_styles = set()
            if "xl/styles.xml" in self.zip.namelist():
                root = ET.fromstring(self.zip.read("xl/styles.xml"))
                custom = {}
                for fmt in root.iter(f"{_MAIN}numFmt"):
                    custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
                xfs = root.find(f"{_MAIN}cellXfs")
                for i, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
                    fid = int(xf.get("numFmtId") or 0)
                    if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                        self._date_styles.add(i)
        return self._date_styles

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[str, tuple[str, bool]]]]:
        """Rows of a sheet that hold at least one value: (row number, {column: (text, is_date)})."""
        path = dict(self.sheets).get(sheet_name)
        if path is None:
            return
        try:
            handle = self.zip.open(path)
            for _, elem in ET.iterparse(handle, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                cells = {}
                for c in elem.findall(f"{_MAIN}c"):
                    value = self._cell_value(c)
                    if value is not None:
                        cells[_column_of(c.get("r"))] = value
                number = int(elem.get("r"))
                elem.clear()
                if cells:
                    yield number, cells
        except (KeyError, ET.ParseError, ValueError, IndexError, TypeError, EOFError, zipfile.BadZipFile, zlib.error) as exc:
            raise WorkbookError(f"{self.name}: sheet {sheet_name!r} is unreadable ({exc})") from exc

    def _cell_value(self, c: ET.Element) -> tuple[str, bool] | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return ("".join(t.text or "" for t in node.iter(f"{_MAIN}t")), False) if node is not None else None
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.strings[int(v.text)], False
        if kind == "b":
            return ("true" if v.text.strip() == "1" else "false"), False
        if kind in ("str", "e"):
            return v.text, False
        style = int(c.get("s") or 0)
        return v.text, style in self.date_styles


def _is_date_format(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in bare for ch in "ymdhs")


def _column_of(ref: str | None) -> str:
    return re.match(r"[A-Z]+", ref or "").group(0) if ref else ""


def decode_sheet(sheet_name: str):
    """A ``mapInPandas`` function turning (file_name, content) rows into sheet records."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                book = _Workbook(file_name, bytes(content))
                header: dict[str, str] | None = None
                out: list[tuple] = []
                for number, cells in book.rows(sheet_name):
                    if header is None:
                        if number != 1:
                            header = {}
                        else:
                            header = {col: text for col, (text, _) in cells.items()}
                            continue
                    named = {header[col]: text for col, (text, _) in cells.items() if col in header}
                    dated = [header[col] for col, (_, is_date) in cells.items() if is_date and col in header]
                    out.append((file_name, sheet_name, number, named, dated))
                    if len(out) >= _BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["file_name", "sheet_name", "row_no", "cells", "date_cells"])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["file_name", "sheet_name", "row_no", "cells", "date_cells"])

    return decode


def list_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A ``mapInPandas`` function listing each workbook's sheets and their data rows."""
    for batch in batches:
        out = []
        for file_name, content in zip(batch["file_name"], batch["content"]):
            book = _Workbook(file_name, bytes(content))
            for position, (name, _) in enumerate(book.sheets, start=1):
                data_rows = sum(1 for number, _ in book.rows(name) if number > 1)
                out.append((file_name, position, name, data_rows))
        yield pd.DataFrame(out, columns=["file_name", "position", "sheet_name", "data_rows"])


def _spread(workbooks: DataFrame, files_per_task: int) -> DataFrame:
    """Spread workbooks over tasks so a task decodes a few files, in parallel.

    The number of workbooks is counted (a cheap aggregate over the file table)
    to size the partitioning.
    """
    ship_package(workbooks.sparkSession)
    n = workbooks.count()
    parts = max(1, -(-n // files_per_task))
    return workbooks.select("file_name", "content").repartition(parts, "file_name")


def sheet_records(workbooks: DataFrame, sheet_name: str, files_per_task: int = 4) -> DataFrame:
    """One record per data row of ``sheet_name`` in every workbook; workbooks without it add nothing."""
    return _spread(workbooks, files_per_task).mapInPandas(decode_sheet(sheet_name), RECORD_SCHEMA)


def sheet_list(workbooks: DataFrame, files_per_task: int = 4) -> DataFrame:
    """One row per sheet listed in each workbook, in workbook order, with its data row count."""
    return _spread(workbooks, files_per_task).mapInPandas(list_sheets, SHEET_LIST_SCHEMA)


def whole_number(cells: Column, name: str) -> Column:
    """A numeric cell as a whole number (null when skipped, fractional or not a number)."""
    number = F.try_element_at(cells, F.lit(name)).try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), F.floor(number).try_cast("bigint"))


def real_number(cells: Column, name: str) -> Column:
    return F.try_element_at(cells, F.lit(name)).try_cast("double")


def text(cells: Column, name: str) -> Column:
    return F.try_element_at(cells, F.lit(name))


def serial_date(cells: Column, dated: Column, name: str) -> Column:
    """A date-styled serial in the 1900 date system as a date (null for other cells).

    Serials above 60 count from 1899-12-30; below 60 from 1899-12-31, because
    the system counts a 29 February 1900 that never existed (serial 60).
    """
    serial = F.floor(F.try_element_at(cells, F.lit(name)).try_cast("double")).cast("int")
    base = F.when(serial > 60, F.lit("1899-12-30").cast("date")).when(serial < 60, F.lit("1899-12-31").cast("date"))
    return F.when(F.array_contains(dated, name), F.date_add(base, serial))


def typed_sheet(records: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Typed columns from sheet records: ``columns`` lists (header name, kind).

    Kinds: ``whole`` (bigint), ``real`` (double), ``text`` (string kept exactly)
    and ``date`` (a date-styled serial).
    """
    cells, dated = F.col("cells"), F.col("date_cells")
    exprs = []
    for name, kind in columns:
        if kind == "whole":
            exprs.append(whole_number(cells, name).alias(name))
        elif kind == "real":
            exprs.append(real_number(cells, name).alias(name))
        elif kind == "text":
            exprs.append(text(cells, name).alias(name))
        elif kind == "date":
            exprs.append(serial_date(cells, dated, name).alias(name))
        else:
            raise ValueError(f"unknown column kind {kind!r}")
    return records.select("file_name", "row_no", *exprs)


# Sheets of the received workbooks and the typed columns each one yields.
STORE_SHEET = ("CatLoc", [("LOC", "whole"), ("REGION", "whole"), ("PLAZA", "text")])
INVENTORY_SHEET = (
    "Inventario",
    [("LOC", "whole"), ("SKU", "whole"), ("UNIDADES", "whole"), ("FECHA_CORTE", "date")],
)
PRODUCT_SHEET = ("CatSku", [("SKU", "whole"), ("DESCRIPCION", "text"), ("PRECIO", "real")])


def read_sheet(workbooks: DataFrame, sheet: tuple[str, list[tuple[str, str]]]) -> DataFrame:
    """One typed row per record of a sheet across all workbooks."""
    name, columns = sheet
    return typed_sheet(sheet_records(workbooks, name), columns)
