"""Snapshot identity: each upload's unit and day, the values most of its records carry."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regwatch.operators import cleaning, current
from regwatch.sources import tables


def _most_common(values, tie=min):
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return None
    top = max(counts.values())
    return tie(v for v, n in counts.items() if n == top)


@pytest.fixture(scope="module")
def odd_clean(spark, odd_dir):
    return cleaning.clean_register(tables.read_register_rows(spark, odd_dir))


@pytest.fixture(scope="module")
def expected(odd_clean):
    units, days = defaultdict(list), defaultdict(list)
    for r in odd_clean.select("upload_id", "unit_id", "as_of").collect():
        units[r["upload_id"]].append(r["unit_id"])
        days[r["upload_id"]].append(r["as_of"])
    return {u: (_most_common(units[u]), _most_common(days[u], max)) for u in units}


def _got(df):
    return {r["upload_id"]: (r["unit_id"], r["as_of"]) for r in current.snapshots(df).collect()}


def test_mixed_uploads_take_their_most_frequent_unit_and_day(odd_clean, expected):
    mixed = odd_clean.groupBy("upload_id").agg(F.count_distinct("unit_id", "as_of").alias("n")).where("n > 1")
    assert mixed.count() > 0
    assert _got(odd_clean) == expected


def test_current_register_carries_its_snapshots_unit_and_day(odd_clean, expected):
    latest = {}
    for upload, (unit, day) in expected.items():
        latest[unit] = max(latest.get(unit, (day, upload)), (day, upload))
    rows = current.current_register(odd_clean).select("upload_id", "unit_id", "as_of").collect()
    assert {(r.unit_id, (r.as_of, r.upload_id)) for r in rows} == set(latest.items())
    assert len(rows) == odd_clean.where(F.col("upload_id").isin([upload for _, upload in latest.values()])).count()


def test_uniform_uploads_need_no_mode(spark, small_dir):
    clean = cleaning.clean_register(tables.read_register_rows(spark, small_dir))
    want = {r["upload_id"]: (r["unit_id"], r["as_of"]) for r in clean.select("upload_id", "unit_id", "as_of").distinct().collect()}
    assert _got(clean) == want


def test_counts_alone_identify_snapshots(odd_clean, expected):
    counts = odd_clean.groupBy("upload_id", "unit_id", "as_of").agg(F.count("*").alias("records"))
    found = {r["upload_id"]: (r["unit_id"], r["as_of"]) for r in current.counted_snapshots(counts).collect()}
    assert found == {upload: place for upload, place in expected.items() if upload is not None}
