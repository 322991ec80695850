"""Mapping workbooks (.xlsx): first sheet, columns located by header name.

Workbooks come as files of a folder or as a column of bytes, one row per workbook, and each task
unpacks its workbooks with the standard library (an .xlsx file is a zip of
XML parts): shared and inline strings, sparse cells and short rows are
handled. Headers match after trimming and lower-casing, in any order; absent
columns read as ''; a blank category option combo reads as NULL; both
org-unit columns are read. A workbook that can't be read gives one row with
nothing but its name and the ``error``, so it never stops the others.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from reportkit.sources.mapping_files import FILE_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL = re.compile(r"^([A-Z]+)([0-9]+)$")
#: What a file that is no workbook, or a damaged one, raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, AttributeError, StopIteration, EOFError)
OUTPUT_COLUMNS = [("dest_orgunit" if c == "destination_orgunit" else c) for c in FILE_COLUMNS]
SCHEMA = ", ".join(f"{c} string" for c in OUTPUT_COLUMNS) + ", workbook string, row_number int, error string"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str]]:
    """Rows of the workbook's first sheet as lists of cell texts (gaps filled with '')."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL))
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text(is_node) if is_node is not None else ""
            else:
                value = v.text if v is not None and v.text is not None else ""
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def mapping_rows(rows: list[list[str]]) -> list[tuple]:
    """Mapping records of a sheet: header row located by name, short rows padded with ''."""
    if not rows:
        return []
    header = {name.strip().lower(): i for i, name in reversed(list(enumerate(rows[0])))}
    if "destination_orgunit" not in header and "dest_orgunit" in header:
        header["destination_orgunit"] = header["dest_orgunit"]
    out = []
    for n, row in enumerate(rows[1:], start=2):
        if not any(cell != "" for cell in row):
            continue
        values = []
        for c in FILE_COLUMNS:
            i = header.get(c)
            v = row[i] if i is not None and i < len(row) else ""
            if c == "category_option_combo" and v.strip() == "":
                v = None
            values.append(v)
        out.append((*values, n))
    return out


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        records = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                found = mapping_rows(first_sheet_rows(bytes(content or b"")))
            except UNREADABLE as e:
                records.append((*[None] * len(OUTPUT_COLUMNS), path, None, f"{type(e).__name__}: {e}"))
                continue
            records += [(*rec[:-1], path, rec[-1], None) for rec in found]
        yield pd.DataFrame(records, columns=[*OUTPUT_COLUMNS, "workbook", "row_number", "error"]).astype({"row_number": "Int32"})


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Mapping rows of workbooks given by ``path``, a name of any kind, and ``content``, the file's bytes."""
    return files.select("path", "content").mapInPandas(_parse, SCHEMA)


def read_mapping_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Mapping rows of every .xlsx workbook under ``path`` (first sheet each)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return parse_workbooks(files)
