"""Histories, renewals and past compliance on small registers with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regwatch.operators import cleaning, history, lifecycle
from regwatch.schema import RAW_REGISTER_SCHEMA

V, X = "Berlaku", "Tidak Berlaku"
DAYS = {1: dt.date(2024, 1, 10), 2: dt.date(2024, 5, 10), 3: dt.date(2024, 9, 10)}


def _raw(spark, records):
    # Register records made up for the test: upload, code, revision, review date, status.
    rows = [
        (upload, 7, DAYS[upload], dt.datetime(2025, 1, 1), None, code, f"Title {code}", revision, "AAA", "DIVISI A",
         "01/01/2020", review, "5", "5 hari lagi", status)
        for upload, code, revision, review, status in records
    ]
    return spark.createDataFrame(rows, RAW_REGISTER_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_register(_raw(spark, [
        (1, "A", "00", "01/03/2024", V), (2, "A", "00", "01/03/2024", X), (3, "A", "1", "01/03/2026", V),
        (1, "B", "00", "01/12/2024", V), (2, "B", "01", "01/12/2025", V), (3, "B", "01", "01/12/2025", V),
        (1, "C", "00", "01/12/2024", V), (3, "C", "00", "01/12/2024", V),
    ])).cache()


def test_versions_are_runs_of_snapshots(clean):
    rows = lifecycle.version_history(clean).collect()
    found = {(r.doc_code, r.revision, r.status, r.from_upload_id, r.to_upload_id, r.current) for r in rows}
    assert found == {
        ("A", "00", V, 1, 1, False), ("A", "00", X, 2, 2, False), ("A", "1", V, 3, 3, True),
        ("B", "00", V, 1, 1, False), ("B", "01", V, 2, 3, True),
        ("C", "00", V, 1, 1, False), ("C", "00", V, 3, 3, True),
    }
    assert len(rows) == 7


def test_registers_are_restored_from_versions(clean):
    versions = lifecycle.version_history(clean)
    content = lambda df: sorted(map(repr, df.select(*lifecycle.CONTENT_COLUMNS).collect()))
    assert lifecycle.restore_register(versions, "2024-01-09").count() == 0
    for day, upload in (("2024-01-10", 1), ("2024-05-09", 1), ("2024-05-10", 2), ("2030-01-01", 3)):
        assert content(lifecycle.restore_register(versions, day)) == content(clean.where(F.col("upload_id") == upload))


def test_renewals_count_from_the_last_review_date(clean):
    # A: due 1 March, renewed 10 September (193 days late); B: due 1 December, renewed 10 May (205 days early)
    assert [tuple(r) for r in lifecycle.renewal_lead_time(clean).collect()] == [(7, "DIVISI A", 2, 1, -6.0, 193)]


def test_quarters_use_the_register_in_force(spark, clean):
    units = spark.createDataFrame([(7, "North")], "unit_id long, region string")
    rows = lifecycle.quarterly_compliance(clean, units, dt.date(2023, 12, 31), dt.date(2024, 12, 31)).orderBy("quarter_end").collect()
    assert [(str(r.quarter_end), r.units, r.total, r.valid, r.expired, r.pct_valid) for r in rows] == [
        ("2024-03-31", 1, 3, 2, 1, 66.7), ("2024-06-30", 1, 2, 1, 1, 50.0),
        ("2024-09-30", 1, 3, 3, 0, 100.0), ("2024-12-31", 1, 3, 2, 1, 66.7),
    ]


def test_bridge_and_changes_between_snapshots(clean):
    bridge = history.snapshot_bridge(clean).orderBy("new_as_of").collect()
    figures = [(r.opening, r.added, r.removed, r.renewed, r.newly_expired, r.closing, r.ambiguous) for r in bridge]
    assert figures == [(3, 0, 1, 0, 1, 2, 0), (2, 1, 0, 1, 0, 3, 0)]


def test_repeated_codes_are_listed(spark):
    clean = cleaning.clean_register(_raw(spark, [(1, "A", "0", None, V), (1, "A", "1", None, V), (1, "B", "0", None, V), (1, None, "0", None, V), (1, None, "1", None, V)]))
    assert [(r.doc_code, r.records, r.names, r.row_nos) for r in cleaning.duplicate_codes(clean).collect()] == [("A", 2, 1, [None, None])]
