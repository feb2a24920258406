"""Every report with reference SQL gives the same rows in Spark and in DuckDB.

Runs on the small tables and on the odd tables (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from regwatch.plans import jobs
from regwatch.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duck_connection

REPORTS = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duck_connection(small_dir)), "odd": (odd_dir, duck_connection(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, cons, name, which):
    tables_dir, con = cons[which]
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, con, reference_sql(name))
