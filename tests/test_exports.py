"""CSV and workbook exports read back equal to their input (made-up rows)."""

from __future__ import annotations

import os
import re
import zipfile
from xml.etree import ElementTree

from registry_engine.sources import exports

ROWS = [
    ("001", "a;b", 'say "hi"', "  padded  ", None),
    ("002", "line\nbreak", "", "plain", "x"),
    ("003", "ÁGUA", "tab\there", None, ""),
]
SCHEMA = "code string, a string, b string, c string, d string"
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = str(tmp_path / "csv")
    summary = exports.export_csv(df, out).first()
    assert summary.rows == 3 and summary.header == "code;a;b;c;d"
    back = sorted(tuple(r) for r in exports.read_csv_export(spark, out).collect())
    expected = sorted(tuple(v if v not in (None, "") else None for v in r) for r in ROWS)
    assert back == expected
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith("code;a;b;c;d\n")
    assert '"say ""hi"""' in text and '"a;b"' in text and "  padded  " in text
    assert not text.startswith("﻿")


def _sheet_rows(path):
    with zipfile.ZipFile(path) as zf:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        names = [s.get("name") for s in wb.find("m:sheets", NS)]
        root = ElementTree.fromstring(zf.read("xl/worksheets/sheet1.xml"))
    rows = []
    for row in root.find("m:sheetData", NS):
        cells = {}
        for c in row:
            col = re.match(r"[A-Z]+", c.get("r")).group()
            assert c.get("t") == "inlineStr"
            cells[col] = c.find("m:is/m:t", NS).text or ""
        rows.append(cells)
    return names, rows


def test_xlsx_round_trip_and_rollover(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    out = str(tmp_path / "xlsx")
    books = exports.export_xlsx(df, out, max_rows=2).collect()
    assert sorted(b.rows for b in books) == [1, 2]
    seen = []
    for b in books:
        names, rows = _sheet_rows(os.path.join(out, "workbooks", b.workbook))
        assert names == ["Empresas"]
        assert rows[0] == {"A": "code", "B": "a", "C": "b", "D": "c", "E": "d"}
        assert len(rows) - 1 == b.rows
        seen.extend(rows[1:])
    by_code = {r["A"]: r for r in seen}
    assert set(by_code) == {"001", "002", "003"}
    assert by_code["001"] == {"A": "001", "B": "a;b", "C": 'say "hi"', "D": "  padded  "}
    assert by_code["002"]["B"] == "line\nbreak" and by_code["002"]["C"] == ""
    assert "D" not in by_code["003"]


def test_lead_exports(spark, small_dir):
    from registry_engine import jobs
    leads = jobs.lead_list(spark, small_dir).count()
    assert jobs.export_csv(spark, small_dir).first().rows == leads
    assert sum(r.rows for r in jobs.export_xlsx(spark, small_dir).collect()) == leads


def test_xlsx_escapes_characters_xml_cannot_hold(spark, tmp_path):
    # Made-up value with a control character and markup characters.
    df = spark.createDataFrame([("001", "a\x01b<c>&d")], "code string, a string")
    out = str(tmp_path / "xlsx")
    book = exports.export_xlsx(df, out).first()
    _, rows = _sheet_rows(os.path.join(out, "workbooks", book.workbook))
    assert rows[1] == {"A": "001", "B": "a_x0001_b<c>&d"}
