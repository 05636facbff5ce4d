"""Executor-side writing of minimal spreadsheet workbooks (Office Open XML).

No spreadsheet library is needed: a workbook is a ZIP of five small XML
parts, and the single sheet is streamed row by row, so memory stays bounded
whatever the partition size.  Every value is written as an inline text cell,
so codes keep their leading zeros; nulls are left out.  Runs in Python
workers; uses only the standard library and is pickled by value.
"""

from __future__ import annotations

import os
import re
import sys
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import TaskContext, cloudpickle

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '</Relationships>')
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
_SHEET_TAIL = "</sheetData></worksheet>"
# Characters XML 1.0 cannot carry, written with the format's _xHHHH_ escape.
_ILLEGAL = re.compile("[\x00-\x08\x0b-\x1f￾￿]")


def _workbook_xml(sheet_name: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')


def column_letter(i: int) -> str:
    """Spreadsheet column name of 0-based column ``i`` (A, B, ..., Z, AA, ...)."""
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell_text(v: str) -> str:
    text = escape(v)
    return _ILLEGAL.sub(lambda m: f"_x{ord(m.group()):04X}_", text)


def _row_xml(r: int, values, letters) -> str:
    cells = [f'<c r="{letters[i]}{r}" t="inlineStr"><is><t xml:space="preserve">'
             f"{_cell_text(str(v))}</t></is></c>"
             for i, v in enumerate(values) if v is not None and not (isinstance(v, float) and v != v)]
    return f'<row r="{r}">{"".join(cells)}</row>'


class _Workbook:
    def __init__(self, path: str, sheet_name: str, header, letters):
        self.path = path
        self.tmp = f"{path}.tmp-{os.getpid()}"
        self.zf = zipfile.ZipFile(self.tmp, "w", compression=zipfile.ZIP_DEFLATED)
        self.sheet_name = sheet_name
        self.stream = self.zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.letters = letters
        self.rows = 0
        self.stream.write(_SHEET_HEAD.encode())
        self.stream.write(_row_xml(1, header, letters).encode())

    def add(self, values):
        self.rows += 1
        self.stream.write(_row_xml(self.rows + 1, values, self.letters).encode())

    def close(self) -> int:
        self.stream.write(_SHEET_TAIL.encode())
        self.stream.close()
        self.zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zf.writestr("_rels/.rels", _ROOT_RELS)
        self.zf.writestr("xl/workbook.xml", _workbook_xml(self.sheet_name))
        self.zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.zf.close()
        os.replace(self.tmp, self.path)
        return self.rows


def write_partition(batches, out_dir: str, columns, sheet_name: str, max_rows: int):
    """Write this partition's rows into workbooks of at most ``max_rows`` data rows.

    Names derive from the partition number, so a retried task rewrites the
    same files; each file appears atomically by rename.  Yields one
    ``(workbook, rows)`` row per workbook written.
    """
    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    letters = [column_letter(i) for i in range(len(columns))]
    os.makedirs(out_dir, exist_ok=True)
    written = []
    book = None
    seq = 0
    for pdf in batches:
        for values in pdf[list(columns)].itertuples(index=False, name=None):
            if book is None or book.rows >= max_rows:
                if book is not None:
                    written.append((os.path.basename(book.path), book.close()))
                name = f"leads-{part:05d}-{seq:04d}.xlsx"
                seq += 1
                book = _Workbook(os.path.join(out_dir, name), sheet_name, columns, letters)
            book.add(values)
    if book is not None:
        written.append((os.path.basename(book.path), book.close()))
    yield pd.DataFrame(written, columns=["workbook", "rows"]).astype({"rows": "int64"})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
