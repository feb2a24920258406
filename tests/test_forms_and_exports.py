"""Spreadsheet forms decoded on executors, and CSV exports read back.

The workbook below is assembled by hand from the spreadsheet XML parts, and its
register rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

import pytest

from regwatch.operators import cleaning
from regwatch.sources.sinks import export_register, export_view

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

AS_OF = dt.date(2026, 6, 1)
EFFECTIVE = dt.date(2026, 1, 1)
SERIAL_EFFECTIVE = (dt.datetime(2026, 1, 1) - dt.datetime(1899, 12, 30)).days


def _ref(col: int, row: int) -> str:
    letters = ""
    n = col + 1
    while n:
        n, rem = divmod(n - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row + 1}"


def _cell(col: int, row: int, value) -> str:
    ref = _ref(col, row)
    if isinstance(value, tuple) and value[0] == "shared":
        return f'<c r="{ref}" t="s"><v>{value[1]}</v></c>'
    if isinstance(value, tuple) and value[0] == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def _sheet(rows: dict[int, dict[int, object]]) -> str:
    body = "".join(
        f'<row r="{r + 1}">' + "".join(_cell(c, r, v) for c, v in sorted(cells.items())) + "</row>"
        for r, cells in sorted(rows.items())
    )
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def _write_xlsx(path: str, sheets: list[tuple[str, dict]], strings: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    book_sheets = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book_sheets}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        zf.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, (_, rows) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(rows))


def _full_row(number, code, name, rev, division, effective, review) -> dict[int, object]:
    cells = {0: number, 4: code, 12: name, 24: rev, 68: division, 78: effective, 85: review}
    # Other cells of the printed form (marks, initials) are filled too.
    cells.update({30: "v", 40: "ok", 86: "Distribusi: semua divisi"})
    return cells


# A register with awkward titles, made up for the test.
EXPORT_ROWS = [
    ("1", "WB-AAA-PS-01", 'Receive, check and "tag" goods', "00", "AAA", "DIVISI PRODUKSI", "01/01/2024", "31/12/2026", "100", "100 hari lagi", "Berlaku"),
    ("2", "WB-AAA-PS-02", "Night\nshift hand-over", "01", "AAA", "DIVISI MUTU", "01/01/2023", "01/01/2025", "-300", "300 hari yang lalu", "Tidak Berlaku"),
    ("3", "WB-BBB-PS-01", "Calibration of scales", "02", "BBB", "DIVISI MUTU", "01/01/2024", "TBD", "0", "0 hari lagi", "Berlaku"),
    ("", "WB-CCC-PS-01", None, "01", "   ", " \t ", "", "", "", "", "Berlaku"),
]


def _clean(spark):
    rows = [(1, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 9), *r) for r in EXPORT_ROWS]
    raw = spark.createDataFrame(
        rows,
        "upload_id long, unit_id long, as_of date, loaded_at timestamp, row_no string, doc_code string, "
        "doc_name string, revision string, category string, division string, effective_text string, "
        "review_text string, days_left_text string, validity_text string, status string",
    )
    return cleaning.clean_register(raw)


def _sort_key(row) -> tuple:
    return tuple("" if v is None else str(v) for v in row)


def test_export_view_filters_and_renames(spark, scratch):
    clean = _clean(spark)
    target = os.path.join(scratch, "view")
    export_view(clean.coalesce(1), target, pattern="SHIFT|scales", division="DIVISI MUTU")
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    text = open(os.path.join(target, files[0]), encoding="utf-8").read()
    header = text.splitlines()[0]
    assert "Sisa Hari" in header and "Masa Berlaku" not in header
    assert "Night\nshift hand-over" in text and "Calibration of scales" in text
    assert "Receive" not in text
