"""Data that comes late, in parts, or in unusual shapes: nothing may be lost. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regwatch.functions import coerce_days_left
from regwatch.functions.text import division_norm
from regwatch.operators.cleaning import clean_register
from regwatch.plans import deliveries, jobs
from regwatch.schema import RAW_REGISTER_SCHEMA
from regwatch.sources import sinks, tables
from regwatch.streaming import register_stream

UPLOADS = "upload_id long, unit_id long, kind string, uploaded_at timestamp"


def _raw(spark, rows):
    """Raw records from (upload, unit, day, code)."""
    full = [
        (upload, unit, day, dt.datetime(2024, 1, 1), "1", code, f"Title {code}", "00", "AAA", "DIVISI MUTU",
         "01/01/2024", "31/12/2026", "10", "10 hari lagi", "Berlaku")
        for upload, unit, day, code in rows
    ]
    return spark.createDataFrame(full, RAW_REGISTER_SCHEMA)


def _statuses(manifest):
    return sorted((row.upload_id, row.status, row.records) for row in manifest.collect())


def _streamed_codes(spark, kept):
    found = register_stream.streamed_current_register(spark, kept).collect()
    return sorted((row.unit_id, row.upload_id, str(row.as_of), row.doc_code[-2:]) for row in found)


def test_a_stray_day_does_not_let_an_older_snapshot_in(spark, scratch):
    kept = register_stream.StreamTables(scratch)
    march, april, may = (dt.date(2024, month, 1) for month in (3, 4, 5))
    newest = [(5, 1, may, "WB-AAA-PS-01"), (5, 1, may, "WB-AAA-PS-02"), (5, 1, march, "WB-AAA-PS-03")]
    older = [(4, 1, april, "WB-AAA-PS-09")]
    for number, rows in enumerate((newest, older)):
        register_stream.process_batch(_raw(spark, rows), number, kept)
        assert _streamed_codes(spark, kept) == [(1, 5, "2024-05-01", code) for code in ("01", "02", "03")]


def test_a_snapshot_split_over_batches_is_judged_by_all_its_records(spark, scratch):
    kept = register_stream.StreamTables(scratch)
    march, april, may = (dt.date(2024, month, 1) for month in (3, 4, 5))
    batches = [
        [(4, 1, april, "WB-AAA-PS-09"), (6, 2, april, "WB-AAA-PS-08")],
        [(5, 1, march, "WB-AAA-PS-03")],  # its first record carries a stray day and looks older
        [(5, 1, may, "WB-AAA-PS-01"), (5, 1, may, "WB-AAA-PS-02")],
        [(6, 1, april, "WB-AAA-PS-06"), (6, 1, april, "WB-AAA-PS-07")],  # upload 6 turns out to be unit 1's
    ]
    unit_2, full = (2, 6, "2024-04-01", "08"), [(1, 5, "2024-05-01", code) for code in ("01", "02", "03")]
    expected = [[(1, 4, "2024-04-01", "09"), unit_2], [(1, 4, "2024-04-01", "09"), unit_2], [*full, unit_2], full]
    for number, (rows, current) in enumerate(zip(batches, expected, strict=True)):
        for _ in range(2):  # run again, as after a stop
            register_stream.process_batch(_raw(spark, rows), number, kept)
        assert _streamed_codes(spark, kept) == current
    assert sorted((row.upload_id, row.unit_id, row.total) for row in register_stream.streamed_snapshot_status(spark, kept).collect()) == [(4, 1, 1), (5, 1, 3), (6, 1, 3)]


def test_stream_reads_a_table_of_many_files(spark, small_dir, scratch):
    raw = tables.read_register_rows(spark, small_dir)
    raw.repartition(5).write.parquet(f"{scratch}/register_rows.parquet")
    streamed = jobs.stream_register_ingest(spark, scratch)
    assert streamed.count() == clean_register(raw).count() > 0


def test_stream_catches_up_after_a_stop_between_steps(spark, scratch):
    kept = register_stream.StreamTables(scratch)
    batch = _raw(spark, [(1, 1, dt.date(2024, 3, 1), f"WB-AAA-PS-0{i}") for i in (1, 2)])
    register_stream._ingest(batch, 0, kept)  # the run ends here
    for _ in range(2):
        register_stream.process_batch(batch, 0, kept)
        assert register_stream.streamed_clean_register(spark, kept).count() == 2
        assert [row.total for row in register_stream.streamed_snapshot_status(spark, kept).collect()] == [2]
        assert register_stream.streamed_current_register(spark, kept).count() == 2


def test_export_writes_few_files(spark, scratch):
    rows = [(upload, 1, dt.date(2024, 3, 1), f"WB-AAA-PS-{i}") for upload in range(6) for i in range(40)]
    target = os.path.join(scratch, "export")
    sinks.export_register(clean_register(_raw(spark, rows)).repartition(64), target, partition_by=sinks.SNAPSHOT_KEYS)
    files = [name for _, _, names in os.walk(target) for name in names if name.endswith(".csv")]
    assert len(files) == 6


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", "12.7", " -3 ", "1e2", ".5", "12d", "1f", "0x10", "inf", "", None]
    frame = spark.createDataFrame([(text,) for text in texts], "t string")
    assert [row[0] for row in frame.select(coerce_days_left("t")).collect()] == [12, 12, -3, 100, 0, 0, 0, 0, 0, 0, 0]


def test_ampersands_in_a_row_keep_single_spaces(spark):
    found = spark.range(1).select(division_norm(F.lit("Divisi Mutu && K3"))).first()[0]
    assert found == "MUTU DAN DAN K3"


def test_current_register_filters_before_its_distinct(spark, small_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = jobs.row_severity(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    lines = plan.splitlines()
    # the outermost aggregate over all record fields stands above the semi-join
    assert next(i for i, line in enumerate(lines) if "Aggregate" in line) < next(i for i, line in enumerate(lines) if "LeftSemi" in line)


def test_current_register_leaves_other_snapshots_out_unshuffled(spark, small_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with tables of any size
    try:
        plan = jobs.row_severity(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert all("BroadcastHashJoin" in line for line in plan.splitlines() if "Join" in line and "LeftSemi" in line)


def test_first_batches_are_stored_without_comparing_or_copying(spark, scratch, monkeypatch):
    batch = _raw(spark, [(1, 1, dt.date(2024, 3, 1), f"WB-AAA-PS-0{i}") for i in (1, 1, 2)])

    def refuse(*_args, **_more):
        raise AssertionError("records are moved needlessly")

    monkeypatch.setattr(type(batch), "join", refuse)
    monkeypatch.setattr(type(batch), "checkpoint", refuse)
    kept = register_stream.StreamTables(f"{scratch}/stream")
    assert register_stream._ingest(batch, 0, kept)
    assert register_stream.streamed_clean_register(spark, kept).count() == 2
    assert [row.added for row in deliveries.publish_deliveries(spark, batch, f"{scratch}/log").collect()] == [2]
