"""Reports read, compare and shuffle no more of a record than they need."""

from __future__ import annotations

import datetime as dt

import pytest

from regwatch.operators import cleaning
from regwatch.plans import jobs
from regwatch.schema import RAW_REGISTER_SCHEMA


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    """Register rows made up for the test: two records that differ in their title only, one of them landed twice."""
    day, landed = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 9)
    row = lambda at, code, name, review="31/12/2026": (
        1, 7, day, at, "1", code, name, "00", "AAA", "DIVISI MUTU", "01/01/2024", review, "10", "10 hari lagi", "Berlaku"
    )
    rows = [row(landed, "WB-AAA-PS-01", "Audit"), row(landed, "WB-AAA-PS-01", "Audit Mutu"), row(landed + dt.timedelta(days=3), "WB-AAA-PS-01", "Audit"), row(landed, None, None, "1/2/1950")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, RAW_REGISTER_SCHEMA).write.parquet(f"{folder}/register_rows.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().initialPlan().toString()


def test_register_rows_are_not_gathered_before_they_are_shuffled(spark, tables_dir):
    register = jobs.register_clean(spark, tables_dir)
    assert register.count() == 3
    assert "HashAggregate" not in _plan(register).rsplit("Exchange", 1)[1]


def test_records_are_told_apart_by_fields_that_are_left_out(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/register_rows.parquet")
    columns = ("upload_id", "status", "review_date")
    few, all_ = cleaning.clean_register(raw, columns), cleaning.clean_register(raw).select(*columns)
    assert few.count() == 3
    assert sorted(few.collect()) == sorted(all_.collect())


def test_wide_calendar_groups_no_wide_rows(spark, tables_dir):
    wide = jobs.expiry_calendar_wide(spark, tables_dir)
    assert "pivotfirst" not in _plan(wide)
    row = wide.first().asDict()
    assert (row["2026-12"], row["other_months"]) == (2, 1)


# Reports that count records without looking at their titles" text.
NARROW = ["renewal_lead_time", "approx_distinct_documents", "status_kpis", "division_summary", "compliance_flags", "revision_history", "division_spelling_variants", "trend_from_snapshots", "target_attainment", "overview_kpis", "alert_tier_counts"]


@pytest.mark.parametrize("name", NARROW)
def test_report_shuffles_no_whole_records(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    shuffled = [line for line in plan.splitlines() if "HashAggregate(keys=[" in line]
    assert shuffled and not any("doc_name" in line for line in shuffled)


def test_titles_are_compared_without_reading_the_register_again(spark, tables_dir):
    overlaps = jobs.overlapping_documents(spark, tables_dir)
    assert overlaps.inputFiles()
    assert not any("register_rows" in name for name in overlaps.inputFiles())
