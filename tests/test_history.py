"""Division compliance across a unit's snapshots, on records built here."""

from __future__ import annotations

import datetime as dt

from regwatch.operators import cleaning, history

V, X = "Berlaku", "Tidak Berlaku"


def _raw(spark, rows):
    # Register records made up for the test: (upload, day, division, status).
    data = [
        (u, 1, d, dt.datetime(2026, 1, 1), str(i), f"WB-AAA-PS-{i:02d}", "t", "00", "AAA", div,
         "01/01/2024", "01/01/2027", "10", "10 hari lagi", st)
        for i, (u, d, div, st) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "upload_id long, unit_id long, as_of date, loaded_at timestamp, row_no string, doc_code string, "
        "doc_name string, revision string, category string, division string, effective_text string, "
        "review_text string, days_left_text string, validity_text string, status string",
    )


def test_division_compliance_history(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    rows = [
        (10, d1, "DIVISI A", V), (10, d1, "DIVISI A", X), (10, d1, "DIVISI B", V), (10, d1, "DIVISI C", X),
        (10, d1, "DIVISI D", V), (10, d1, "DIVISI D", X), (10, d1, "DIVISI D", "Draft"),
        (20, d2, "DIVISI A", V), (20, d2, "DIVISI A", V), (20, d2, "DIVISI B", X), (20, d2, "DIVISI E", V),
        (20, d2, "DIVISI D", X), (20, d2, "DIVISI D", V),
    ]
    out = {(r["upload_id"], r["division"]): r for r in history.division_compliance_history(
        cleaning.clean_register(_raw(spark, rows))).collect()}
    assert set(out) == {(10, "DIVISI A"), (10, "DIVISI B"), (10, "DIVISI C"), (10, "DIVISI D"),
                        (20, "DIVISI A"), (20, "DIVISI B"), (20, "DIVISI E"), (20, "DIVISI D")}
    first = out[(10, "DIVISI A")]
    assert (first["seq"], first["pct_valid"], first["prev_pct_valid"], first["change"], first["direction"]) == (1, 50.0, None, None, None)
    a = out[(20, "DIVISI A")]
    assert (a["seq"], a["total"], a["pct_valid"], a["prev_pct_valid"], a["change"], a["direction"]) == (2, 2, 100.0, 50.0, 50.0, "up")
    b = out[(20, "DIVISI B")]
    assert (b["pct_valid"], b["change"], b["direction"]) == (0.0, -100.0, "down")
    e = out[(20, "DIVISI E")]
    assert (e["prev_pct_valid"], e["direction"]) == (None, None)
    d = out[(20, "DIVISI D")]
    assert (d["total"], d["pct_valid"], d["prev_pct_valid"], d["change"], d["direction"]) == (2, 50.0, 50.0, 0.0, "flat")
