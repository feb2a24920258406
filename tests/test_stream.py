"""The register stream across restarts: re-delivered files, newer and older snapshots."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from regwatch.schema import RAW_REGISTER_SCHEMA
from regwatch.streaming import register_stream as rs


def _rows(upload, unit, day, loaded, codes, status="Berlaku", days="10"):
    # Register records made up for the test.
    return [
        (upload, unit, day, loaded, str(i + 1), code, f"Title {code}", "00", "AAA", "DIVISI MUTU",
         "01/01/2024", "31/12/2026", days, f"{days} hari lagi", status)
        for i, code in enumerate(codes)
    ]


def _land(spark, folder, name, rows):
    """Write one Parquet file and copy it into the landing folder, as a file arrives."""
    staged = os.path.join(os.path.dirname(folder), "staged", name)
    spark.createDataFrame(rows, RAW_REGISTER_SCHEMA).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def _run(spark, source, root):
    return rs.run_register_stream(spark, source, root)


def test_stream_survives_redelivery_and_late_snapshots(spark, scratch):
    source = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "stream")
    t0 = dt.datetime(2026, 3, 1, 9)
    first = _rows(1, 7, dt.date(2026, 3, 1), t0, ["WB-AAA-PS-01", "WB-AAA-PS-02"])
    _land(spark, source, "f1", first)
    tables = _run(spark, source, root)
    assert rs.streamed_clean_register(spark, tables).count() == 2

    # The same file delivered again days later, plus a newer snapshot of the unit.
    redelivered = [r[:3] + (t0 + dt.timedelta(days=3),) + r[4:] for r in first]
    newer = _rows(2, 7, dt.date(2026, 4, 1), t0 + dt.timedelta(days=31), ["WB-AAA-PS-01", "WB-AAA-PS-03", "WB-AAA-PS-04"])
    _land(spark, source, "f2", redelivered)
    _land(spark, source, "f3", newer)
    tables = _run(spark, source, root)
    clean = rs.streamed_clean_register(spark, tables)
    assert clean.count() == 5
    assert sorted(r["upload_id"] for r in rs.streamed_current_register(spark, tables).collect()) == [2, 2, 2]

    # An older snapshot landing late is stored but does not replace the current one.
    older = _rows(3, 7, dt.date(2026, 1, 1), t0 + dt.timedelta(days=40), ["WB-AAA-PS-09"], "Tidak Berlaku", "-5")
    _land(spark, source, "f4", older)
    tables = _run(spark, source, root)
    assert rs.streamed_clean_register(spark, tables).count() == 6
    assert sorted(r["upload_id"] for r in rs.streamed_current_register(spark, tables).collect()) == [2, 2, 2]
    status = {r["upload_id"]: r for r in rs.streamed_snapshot_status(spark, tables).collect()}
    assert {u: status[u]["total"] for u in status} == {1: 2, 2: 3, 3: 1}
    assert (status[3]["valid"], status[3]["expired"]) == (0, 1)

    # Running again with nothing new changes nothing.
    tables = _run(spark, source, root)
    assert rs.streamed_clean_register(spark, tables).count() == 6


def test_new_records_are_shuffled_once_before_they_are_written(spark):
    landed = dt.datetime(2026, 3, 1, 9)
    rows = _rows(1, 7, dt.date(2026, 3, 1), landed, ["WB-AAA-PS-01", "WB-AAA-PS-02", None])
    again = [r[:3] + (landed + dt.timedelta(days=3),) + r[4:] for r in rows]
    records = rs._distinct_by_bucket(spark.createDataFrame(rows + again, RAW_REGISTER_SCHEMA))
    assert sorted(r["row_no"] for r in records.collect()) == ["1", "2", "3"]
    assert records._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 1
    assert records._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_record_keys_take_little_room_in_the_stored_register(spark, scratch):
    day, codes = dt.date(2026, 3, 1), [f"WB-AAA-PS-{i}" for i in range(5000)]
    _land(spark, os.path.join(scratch, "landing"), "f1", _rows(1, 7, day, dt.datetime(2026, 3, 1, 9), codes))
    tables = _run(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "stream"))
    stored = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(tables.clean) for f in files if f.endswith(".parquet"))
    assert rs.streamed_clean_register(spark, tables).count() == 5000
    assert stored < 5000 * 64  # a key alone has 64 characters
