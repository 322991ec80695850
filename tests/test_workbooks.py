"""Mapping workbooks from folders and from uploads, and recoding by other keys than codes."""

from __future__ import annotations

import base64
import io
import re
import zipfile

import pytest
from oracle import data_dir

from reportkit.operators.intake import map_codes
from reportkit.operators.mapping import report_code_lookup
from reportkit.plans.mappings import uploaded_mappings
from reportkit.sources.workbooks import parse_workbooks, read_mapping_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(sheet: str) -> bytes:
    """A made-up workbook whose first sheet is stored as the second part."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="r2"/><sheet name="b" sheetId="2" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row><c t="inlineStr"><is><t>code</t></is></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>shared</t></si><si><r><t>in </t></r><r><t>parts</t></r></si></sst>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def _cell(text: str, ref: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def test_workbook_cells_and_damaged_files(spark, scratch):
    header = f'<row>{_cell(" CODE ", "A1")}{_cell("Name", "C1")}{_cell("dest_orgunit", "D1")}</row>'
    body = '<row><c r="A2"><v>1201</v></c><c r="C2" t="s"><v>1</v></c></row><row><c r="D3" t="s"><v>0</v></c></row>'
    good = _workbook(header + body)
    files = spark.createDataFrame([("good", good), ("cut", good[: len(good) // 2]), ("empty", b""), ("none", None)], "path string, content binary")
    rows = parse_workbooks(files).collect()
    assert [(r.code, r.name, r.dest_orgunit, r.category_option_combo, r.row_number) for r in rows if r.workbook == "good"] == [("1201", "in parts", "", None, 2), ("", "", "shared", None, 3)]
    assert sorted(r.workbook for r in rows if r.error and r.code is None) == ["cut", "empty", "none"]
    with open(f"{scratch}/one.xlsx", "wb") as f:
        f.write(good)
    assert [r.code for r in read_mapping_workbooks(spark, scratch).collect()] == ["1201", ""]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_every_row_of_uploaded_workbooks_is_read(spark, size):
    base = data_dir(size)
    stored = spark.read.parquet(f"{base}/stored_documents.parquet").where("contract = 'mapping_workbook'").collect()
    want = {}
    for doc in stored:
        with zipfile.ZipFile(io.BytesIO(base64.b64decode(doc.body))) as z:
            book, links = (z.read(p).decode() for p in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels"))
            first = re.search(r'<sheet [^>]*r:id="([^"]+)"', book)[1]
            link = next(x for x in re.findall(r"<Relationship [^>]*>", links) if f'Id="{first}"' in x)
            part = re.search(r'Target="/?(?:xl/)?([^"]+)"', link)[1]
            want[doc.document_id] = len(re.findall(r"<row[ >]", z.read(f"xl/{part}").decode())) - 1
    found = uploaded_mappings(spark, base)
    assert {r.document_id: r["count"] for r in found.groupBy("document_id").count().collect()} == {k: n for k, n in want.items() if n}
    assert found.where("error IS NOT NULL OR code IS NULL").count() == 0


def test_report_keys_by_element_uid_or_name(spark):
    columns = "id long, code string, name string, dataelement string, category_option_combo string, source_name string, instance_name string"
    rows = [(1, "A", "Births", "uidBirths01", None, "default", "default"), (2, "B", "Births", "uidBirths01", "c", "default", "default"), (3, "C", "Births", "uidBirths01", None, "other", "default"), (4, "D", None, None, None, "default", "default")]
    mappings = spark.createDataFrame(rows, columns)
    found = {key: sorted((r.code, r.mapping_id, r.data_element) for r in report_code_lookup(mappings, key=key).collect()) for key in ("code", "dataelement", "name")}
    assert found["dataelement"] == [("uidBirths01", 2, "uidBirths01")] and found["name"] == [("Births", 2, "uidBirths01")]
    assert [x[0] for x in found["code"]] == ["A", "B", "D"]
    # A made-up report that names its element by uid.
    report = '{"orgUnit": "u", "period": "202501", "dataSet": "d", "dataValues": {"uidBirths01": 3, "A": 4}}'
    reports = spark.createDataFrame([("s1", report, "app")], "submission_id string, body string, source_app string")
    assert {r.code: r.matched for r in map_codes(reports, mappings, key="dataelement").collect()} == {"uidBirths01": True, "A": False}
