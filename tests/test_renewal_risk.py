"""Renewal cases by hand and against SQL, and the risk against a constant one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from regwatch.operators.cleaning import clean_register
from regwatch.operators.renewal_risk import RenewalRiskModel, current_risks, judged_risks, renewal_cases
from regwatch.plans import jobs
from regwatch.plans.reference_sql import reference_sql
from regwatch.schema import CLEAN_REGISTER_SCHEMA
from regwatch.sources import tables
from tests.compare import assert_same, duck_connection


def _day(text):
    return dt.date.fromisoformat(text)


def _clean(spark, rows):
    """Clean records made up for the test, from (upload, unit, snapshot day, code, review date)."""
    full = [
        (upload, unit, _day(day), 1, code, "Title", "00", "AAA", "DIVISI MUTU", "", "", 1, "", "Berlaku", None, review and _day(review))
        for upload, unit, day, code, review in rows
    ]
    return spark.createDataFrame(full, CLEAN_REGISTER_SCHEMA)


def test_cases_by_hand(spark):
    rows = [
        (1, 1, "2024-01-01", "A", "2024-03-01"), (2, 1, "2024-03-01", "A", "2024-03-01"),
        (3, 1, "2024-04-01", "A", "2024-03-01"), (4, 1, "2024-05-01", "A", "2025-05-01"),  # lapsed first, renewed later
        (1, 1, "2024-01-01", "B", "2024-03-15"), (3, 1, "2024-04-01", "B", "2025-03-15"),  # renewed
        (1, 1, "2024-01-01", "C", "2023-12-31"),  # never shown in time
        (1, 1, "2024-01-01", "D", "2024-02-01"), (3, 1, "2024-04-01", "D", "2024-02-01"), (3, 1, "2024-04-01", "D", "2025-02-01"),
        (4, 1, "2024-05-01", "D", "2025-02-01"),  # listed twice in upload 3, which therefore says nothing
        (1, 1, "2024-01-01", None, "2024-02-01"), (1, 1, "2024-01-01", "E", None), (5, 2, "2024-06-01", "A", "2024-07-01"),
    ]
    found = {(r.unit_id, r.doc_code, str(r.due)): (str(r.first_shown), r.outcome_day and str(r.outcome_day), r.lapsed) for r in renewal_cases(_clean(spark, rows)).collect()}
    assert found == {
        (1, "A", "2024-03-01"): ("2024-01-01", "2024-04-01", True), (1, "A", "2025-05-01"): ("2024-05-01", None, None),
        (1, "B", "2024-03-15"): ("2024-01-01", "2024-04-01", False), (1, "B", "2025-03-15"): ("2024-04-01", None, None),
        (1, "D", "2024-02-01"): ("2024-01-01", "2024-05-01", False), (1, "D", "2025-02-01"): ("2024-05-01", None, None),
        (2, "A", "2024-07-01"): ("2024-06-01", None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_judged_cases_equal_sql(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    risks = jobs.renewal_risk(spark, where)
    assert risks.where("risk is null or risk < 0 or risk > 1").isEmpty()
    assert_same(risks.drop("risk"), duck_connection(where), reference_sql("renewal_cases"))


def test_risks_beat_a_constant_one(spark, data_root):
    clean = clean_register(tables.read_register_rows(spark, os.path.join(data_root, "sf0.01")))
    cases = renewal_cases(clean).checkpoint()
    model = RenewalRiskModel(cases, jobs.RISK_CUTOFF)
    judged = [(row.risk, float(row.lapsed)) for row in judged_risks(cases, model, jobs.RISK_CUTOFF).collect()]
    error = sum((risk - lapsed) ** 2 for risk, lapsed in judged)
    assert error <= 0.8 * sum((model.share - lapsed) ** 2 for _, lapsed in judged)
    # what happens after the cutoff has no part in the risks told at it
    early = cases.where("first_shown < '2025-01-01'").withColumn("lapsed", cases.lapsed & (cases.outcome_day < "2025-01-01") | (cases.outcome_day >= "2025-01-01"))
    other = {tuple(row[:3]): row.risk for row in judged_risks(early, model, jobs.RISK_CUTOFF).collect()}
    assert len(other) == len(judged)
    assert sorted(other.values()) == pytest.approx(sorted(risk for risk, _ in judged))


def test_without_outcomes_all_risks_are_alike(spark):
    clean = _clean(spark, [(1, 1, "2024-01-01", "A", "2024-03-01"), (1, 1, "2024-01-01", "B", "2024-03-01")])
    cases = renewal_cases(clean)
    model = RenewalRiskModel(cases, _day("2025-01-01"))
    assert [row.risk for row in current_risks(clean, cases, model).collect()] == [0.5, 0.5]
    assert judged_risks(cases, model, _day("2025-01-01")).count() == 0
