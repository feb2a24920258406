"""Publication runs, gaps in codes and logged repairs. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from regwatch.operators.corrections import missing_numbers, repair_log, repair_register
from regwatch.operators.current import current_register
from regwatch.plans.deliveries import publish_deliveries
from regwatch.schema import CLEAN_REGISTER_SCHEMA, RAW_REGISTER_SCHEMA

DAY = dt.date(2026, 3, 1)


def _landed(upload, code, day, hour=12):
    return (upload, 1, DAY, dt.datetime(2026, 3, day, hour), "1", code, "Title", "00", "AAA", "DIVISI MUTU", "", "", "1", "", "Berlaku")


def test_daily_runs_one_run_and_a_repeated_run_log_the_same(spark, scratch):
    rows = [_landed(1, "A", 1), _landed(1, "B", 1, 23), _landed(2, "A", 2), _landed(1, "A", 2), _landed(1, "C", 4, 0), _landed(1, "C", 4), _landed(2, "A", 5)]
    raw = spark.createDataFrame(rows, RAW_REGISTER_SCHEMA)
    expected = [(1, 1, dt.date(2026, 3, 1), 2, 2), (1, 2, dt.date(2026, 3, 4), 1, 3), (2, 1, dt.date(2026, 3, 2), 1, 1)]
    log = lambda frame: sorted(tuple(row) for row in frame.collect())
    assert log(publish_deliveries(spark, raw, f"{scratch}/once")) == expected
    for day in range(1, 6):
        arrived = raw.where(raw.loaded_at < dt.datetime(2026, 3, day + 1))
        found = log(publish_deliveries(spark, arrived, f"{scratch}/daily", dt.date(2026, 3, day)))
        assert found == [row for row in expected if row[2].day <= day]
    # a run that stops before it is noted leaves its folder behind, and the next one replaces it
    publish_deliveries(spark, raw, f"{scratch}/stopped", dt.date(2026, 3, 2))
    publish_deliveries(spark, raw, f"{scratch}/stopped", dt.date(2026, 3, 5))
    newest = max((os.path.join(f"{scratch}/stopped/_runs", name) for name in os.listdir(f"{scratch}/stopped/_runs") if name.endswith(".parquet")), key=os.path.getmtime)
    os.rename(newest, f"{scratch}/unfinished")
    assert log(publish_deliveries(spark, raw, f"{scratch}/stopped", dt.date(2026, 3, 5))) == expected
    assert publish_deliveries(spark, raw.limit(0), f"{scratch}/none").count() == 0


def _clean(spark, rows):
    """Clean records from (upload, day, code, revision, category, division, review date, days left, status)."""
    full = [(u, 1, dt.date(2026, 1, d), 1, code, "Title", rev, cat, div, "", "", days, "", status, None, review) for u, d, code, rev, cat, div, review, days, status in rows]
    return spark.createDataFrame(full, CLEAN_REGISTER_SCHEMA)


def test_gaps_between_numbers(spark):
    held = {1: ["WB-A-02", "WB-A-3", "WB-A-07", "WB-B-999999999", "X-0", "no number", "WB-C-1234567890", None], 2: ["WB-A-05", "WB-A-7", "WB-C-\n-01"]}
    rows = [(upload, upload, code, "00", "", "", None, 0, "Berlaku") for upload, codes in held.items() for code in codes]
    first = dt.date(2026, 1, 1)
    assert {tuple(row)[1:] for row in missing_numbers(_clean(spark, rows)).collect()} == {
        ("WB-A", 1, 1, "unused", None), ("WB-A", 2, 3, "withdrawn", first), ("WB-A", 4, 4, "unused", None), ("WB-A", 6, 6, "unused", None),
        ("WB-B", 1, 999_999_998, "unused", None), ("WB-B", 999_999_999, 999_999_999, "withdrawn", first),
    }


def test_repairs_are_logged(spark):
    due = dt.date(2026, 2, 1)
    rows = [
        (1, 1, "WB-AAA-PS-01", "00", "AAA", "DIVISI MUTU", due, 31, "Berlaku"),
        (2, 2, "WB-AAA-PS-01", "00", "AAA", "", None, 30, "Berlaku"),
        (3, 3, "WB-AAA-PS-01", "00", "BBB", "Tidak Diketahui", None, 0, None),
        (3, 3, "WB-AAA-PS-02", "01", "AAA", "DIVISI PROYEK", dt.date(2026, 1, 2), -1, "Dicabut"),
    ]
    clean = _clean(spark, rows)
    repaired = repair_register(clean, current_register(clean))
    assert {row.doc_code[-2:]: row.mended for row in repaired.collect()} == {"01": ["category", "days_left", "division", "review_date", "status"], "02": []}
    assert sorted((row.column, row.old, row.new) for row in repair_log(repaired).collect()) == [
        ("category", "BBB", "AAA"), ("days_left", "0", "29"), ("division", "Tidak Diketahui", "DIVISI MUTU"),
        ("review_date", None, "2026-02-01"), ("status", None, "Berlaku"),
    ]
