"""Skew-safe numbering against a plain window, and sketches against exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regwatch.operators import approx, cleaning, summaries
from regwatch.sources.tables import read_register_rows


def test_quantiles_within_rank_bound(spark, small_dir):
    clean = cleaning.clean_register(read_register_rows(spark, small_dir))
    got = {(r["unit_id"], r["division"]): r for r in approx.days_left_quantiles(clean).collect()}
    values = defaultdict(list)
    for r in clean.where("status = 'Berlaku'").select("unit_id", "division", "days_left").collect():
        values[(r[0], r[1])].append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (key, col)


def test_distinct_codes_within_five_percent(spark, small_dir):
    clean = cleaning.clean_register(read_register_rows(spark, small_dir))
    got = {r["unit_id"]: r for r in approx.distinct_documents(clean).collect()}
    exact = clean.groupBy("unit_id").agg(
        F.count_distinct("upload_id").alias("s"), F.count_distinct("doc_code").alias("c")
    ).collect()
    for r in exact:
        assert got[r["unit_id"]]["snapshots"] == r["s"]
        assert abs(got[r["unit_id"]]["codes"] - r["c"]) <= 0.05 * r["c"]


@pytest.mark.parametrize("span", [("2015-01", "2035-12"), ("2024-03", "2025-02")])
def test_wide_calendar_is_the_long_calendar_pivoted(spark, small_dir, span):
    clean = cleaning.clean_register(read_register_rows(spark, small_dir))
    long = defaultdict(int)
    for r in summaries.expiry_calendar(clean).collect():
        long[r["upload_id"], r["label"], r["month"] if span[0] <= r["month"] <= span[1] else "other_months"] += r["n"]
    wide = summaries.expiry_calendar_wide(clean, *span)
    months = [c for c in wide.columns if c not in ("upload_id", "unit_id", "as_of", "label")]
    assert months == [*sorted({m for _, _, m in long} - {"other_months"}), "other_months"]
    rows = wide.collect()
    assert sorted((r["upload_id"], r["label"]) for r in rows) == sorted({(u, lab) for u, lab, _ in long})
    for r in rows:
        for m in months:
            assert r[m] == long.get((r["upload_id"], r["label"], m), 0)


def test_group_totals_add_up(spark, odd_dir):
    clean = cleaning.clean_register(read_register_rows(spark, odd_dir))
    kpis = {r["upload_id"]: r["total"] for r in summaries.status_kpis(clean).collect()}
    div = defaultdict(int)
    for r in summaries.division_summary(clean).collect():
        div[r["upload_id"]] += r["total"]
    series = defaultdict(int)
    for r in summaries.division_status_series(clean).collect():
        series[r["upload_id"]] += r["n"]
    valid = {r["upload_id"]: r["valid"] for r in summaries.status_kpis(clean).collect()}
    hist = defaultdict(int)
    for r in summaries.days_left_histogram(clean).collect():
        hist[r["upload_id"]] += r["n"]
        assert r["lower"] < r["upper"]
    for upload, total in kpis.items():
        assert div.get(upload, 0) == total
        assert series.get(upload, 0) == total
        assert hist.get(upload, 0) == valid[upload]
