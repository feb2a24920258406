"""Register rules on small registers built here: thresholds, orderings, dirty text.

The register files below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from regwatch.operators import cleaning, current, filters, summaries

AS_OF = dt.date(2026, 1, 1)

# Threshold boundaries around as_of 2026-01-01: days -1, 0, 30, 31, 90, 91,
# a double-spaced division and a long division name. Made up for the tests.
BOUNDARY_CSV = '''No,Nomor Prosedur,Nama Prosedur,Rev,Kategori,Divisi Pemilik Proses,Tgl Berlaku,Tgl Review,sisa,Masa Berlaku,Keterangan
1,WB-AAA-PS-01,Gate access,00,AAA,DIVISI NORTH,01/01/2023,31/12/2025,-1,1 hari yang lalu,Tidak Berlaku
2,WB-AAA-PS-02,"Receive, check, store",01,AAA,DIVISI NORTH,01/01/2023,01/01/2026,0,0 hari lagi,Berlaku
3,WB-AAA-PS-03,"Night
shift",02,AAA,DIVISI NORTH,01/01/2023,31/01/2026,30,30 hari lagi,Berlaku
4,WB-BBB-PS-01,"The ""red"" tag",03,BBB,DIVISI NORTH,01/01/2023,01/02/2026,31,31 hari lagi,Berlaku
5,WB-BBB-PS-02,Audit (annual),04,BBB,DIVISI SOUTH,01/01/2023,01/04/2026,90,90 hari lagi,Berlaku
6,WB-BBB-PS-03,Audit follow-up,05,BBB,DIVISI SOUTH,01/01/2023,02/04/2026,91,91 hari lagi,Berlaku
7,WB-CCC-PS-01,Archive,10,CCC,DIVISI  SOUTH,01/01/2022,01/01/2025,-365,365 hari yang lalu,Tidak Berlaku
8,WB-CCC-PS-02,Board minutes,01,CCC,SEKRETARIAT PERUSAHAAN,01/01/2026,01/01/2029,1096,1096 hari lagi,Berlaku
'''


def _uploads(spark, rows):
    return spark.createDataFrame(
        [(uid, unit, kind, src, day, dt.datetime(2026, 1, 1, 9)) for uid, unit, kind, src, day in rows],
        "upload_id long, unit_id long, kind string, source string, as_of date, uploaded_at timestamp",
    )


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(u, n, a, dt.datetime(2026, 1, 1), *rest) for (u, n, a, *rest) in rows],
        "upload_id long, unit_id long, as_of date, loaded_at timestamp, row_no string, doc_code string, "
        "doc_name string, revision string, category string, division string, effective_text string, "
        "review_text string, days_left_text string, validity_text string, status string",
    )


def test_dirty_values(spark):
    # Deliberately dirty register texts, made up for the test.
    texts = [
        ("1", " WB-AAA-PS-01\t", "x", "00", None, None, "1/2/26", "01/02/2026", "12.7", "", "\xa0Berlaku\r\n"),
        ("2", "WB-123-PS-01", "x", "05", "  ", "   ", "2026-02-01 00:00:00", "1/1/68", "-0.5", "", "Draft"),
        ("x", "WB-AAA-PS-02", None, None, "aaa", "DIVISI Y", "1/1/69", "31/02/2026", "abc", "", None),
        ("", "WB-AAA-PS-03", "x", "1", "AAA", "DIVISI Y", "TBD", "", "", "", "Tidak Berlaku"),
    ]
    rows = [(1, 1, AS_OF, *t) for t in texts]
    clean = {r["doc_code"]: r for r in cleaning.clean_register(_raw(spark, rows)).collect()}
    a = clean["WB-AAA-PS-01"]
    assert (a["category"], a["division"], a["status"], a["days_left"]) == ("Tidak Dikategorikan", "Tidak Diketahui", "Berlaku", 12)
    assert a["effective_date"] == a["review_date"] == dt.date(2026, 2, 1)
    b = clean["WB-123-PS-01"]
    assert (b["category"], b["division"], b["days_left"]) == ("", "", 0)
    assert (b["effective_date"], b["review_date"]) == (dt.date(2026, 2, 1), dt.date(2068, 1, 1))
    c = clean["WB-AAA-PS-02"]
    assert (c["row_no"], c["days_left"], c["effective_date"], c["review_date"]) == (None, 0, dt.date(1969, 1, 1), None)
    d = clean["WB-AAA-PS-03"]
    assert (d["row_no"], d["review_date"], d["days_left"]) == (None, None, 0)
    flagged = {r["doc_code"]: r["reasons"] for r in cleaning.validate_register(_raw(spark, rows)).collect()}
    assert "code_format" in flagged["WB-123-PS-01"]
    assert "no_division" in flagged["WB-123-PS-01"] and "no_category" in flagged["WB-123-PS-01"]
    assert "unknown_status" in flagged["WB-123-PS-01"]
    assert "bad_days" in flagged["WB-AAA-PS-02"] and "bad_review_date" in flagged["WB-AAA-PS-02"]
    assert flagged["WB-AAA-PS-02"] == sorted(flagged["WB-AAA-PS-02"])
    mismatch = cleaning.category_code_mismatch(cleaning.clean_register(_raw(spark, rows)))
    assert {r["doc_code"] for r in mismatch.collect()} == {"WB-AAA-PS-01", "WB-123-PS-01", "WB-AAA-PS-02"}


def test_default_filter_drops_other_statuses(spark):
    rows = [
        (1, 1, AS_OF, str(i), f"WB-AAA-PS-{i:02d}", "t", "00", "AAA", "DIVISI X", "01/01/2025", "01/06/2026", "151", "", s)
        for i, s in enumerate(["Berlaku", "Draft", None, "Tidak Berlaku"])
    ]
    clean = cleaning.clean_register(_raw(spark, rows))
    assert filters.filter_register(clean).count() == 2
    assert filters.filter_register(clean, statuses=[]).count() == 4
    o = summaries.overview_kpis(clean).collect()[0]
    assert (o["total"], o["valid"], o["expired"]) == (4, 1, 1)
    k = summaries.status_kpis(clean).collect()[0]
    assert (k["total"], k["valid"], k["not_valid"]) == (2, 1, 1)


def test_percent_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (0, 0), (1, 3)], "a long, b long")
    from regwatch.functions import pct

    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [6.2, 18.8, 0.0, 33.3]


def test_empty_register_keeps_schema(spark):
    empty = cleaning.clean_register(_raw(spark, []))
    out = summaries.division_summary(empty)
    assert out.count() == 0
    assert out.columns == ["upload_id", "unit_id", "as_of", "division", "total", "valid", "expired", "pct_valid", "due_soon", "rank"]
    assert summaries.status_kpis(empty).count() == 0
