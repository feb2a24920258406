"""Figures answered from stored tables against the records themselves."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from regwatch.operators import stored_summaries as stored
from regwatch.operators.cleaning import clean_register
from regwatch.operators.current import current_register, snapshots
from regwatch.operators.filters import filter_register
from regwatch.operators.summaries import status_kpis
from regwatch.plans import jobs
from regwatch.sources import tables


def test_choices_are_answered_as_from_the_register(spark, small_dir):
    register = current_register(clean_register(tables.read_register_rows(spark, small_dir))).cache()
    cube = jobs.filter_cube(spark, small_dir).cache()
    some = register.groupBy("unit_id", "division", "category").count().orderBy(F.desc("count"), "division", "category").first()
    for choice in ({}, {"division": some.division}, {"category": some.category}, {"unit_id": some.unit_id, "division": some.division, "category": some.category}):
        for statuses in (["Berlaku", "Tidak Berlaku"], ["Berlaku"], ["Tidak Berlaku"]):
            rows = filter_register(register, choice.get("division"), choice.get("category"), statuses)
            rows = rows.where(F.col("unit_id") == choice["unit_id"]) if "unit_id" in choice else rows
            sums = status_kpis(rows).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "valid", "not_valid", "due_soon", "critical")]).first()
            found = stored.chosen_figures(cube, **choice, statuses=statuses).collect()
            assert [tuple(row)[:5] for row in found] == ([tuple(sums)] if sums[0] else [])
        everything = register.where(" and ".join(f"{k} = {v!r}" for k, v in choice.items()) or "true").count()
        assert stored.chosen_figures(cube, **choice, statuses=[]).first().total == everything
    assert stored.chosen_figures(cube, unit_id=-1).count() == 0
    with pytest.raises(ValueError):
        stored.chosen_figures(cube, statuses=["Draft"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_quantiles_stay_within_their_error(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    clean = clean_register(tables.read_register_rows(spark, where))
    region = {row.unit_id: row.region for row in tables.read_units(spark, where).collect()}
    last = {}
    for row in snapshots(clean).collect():
        key = (row.unit_id, f"{row.as_of:%Y-%m}")
        last[key] = max(last.get(key, (row.as_of, row.upload_id)), (row.as_of, row.upload_id))
    chosen = {upload: key for key, (_, upload) in last.items()}
    expected = {}
    for row in clean.where("status = 'Berlaku'").select("upload_id", "days_left").collect():
        if row.upload_id in chosen:
            unit, month = chosen[row.upload_id]
            for group in ((month, "region", region.get(unit)), (month, "company", None)):
                expected.setdefault(group, []).append((row.days_left, unit))
    found = {(row.month, row.level, row.region): row for row in jobs.days_left_history(spark, where).collect()}
    assert found.keys() == expected.keys()
    for group, held in expected.items():
        row, values = found[group], sorted(days for days, _ in held)
        assert (row.units, row.n) == (len({unit for _, unit in held}), len(values))
        for share, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            first, end = bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= end  # it is one of the values
            assert first - share * len(values) <= 0.01 * len(values) + 1 and share * len(values) - end <= 0.01 * len(values) + 1


def test_sketches_of_many_records_keep_their_error(spark):
    records = spark.range(300_000).select((F.pmod(F.xxhash64("id"), F.lit(5000)) - 1000).alias("d"), (F.col("id") % 9).alias("unit_id"), F.lit("2026-01").alias("month"))
    held = records.groupBy("unit_id", "month").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("d", F.lit(stored.SKETCH_SIZE)).alias("sketch"))
    row = stored.days_left_history(held, spark.createDataFrame([], "unit_id long, region string")).where("level = 'company'").first()
    for share, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
        assert abs(records.where(F.col("d") <= value).count() / 300_000 - share) < 0.01
