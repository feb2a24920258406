"""Expiry notices across batches and restarts. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import shutil

from regwatch.schema import RAW_REGISTER_SCHEMA
from regwatch.streaming.notices import _issue, notice_calls, stream_notices

REVIEWS = {"31/12/2026": dt.date(2026, 12, 31), "30/06/2027": dt.date(2027, 6, 30), "TBD": None}


def _record(upload, unit, code, review, days, hour, status="Berlaku"):
    landed = dt.datetime(2026, 9, 1) + dt.timedelta(hours=hour)
    return (upload, unit, dt.date(2026, 9, 1), landed, "1", code, "Title", "00", "AAA", "DIVISI MUTU", "01/01/2024", review, days, "", status)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_REGISTER_SCHEMA).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def _expected(rows):
    """The first landing of every (unit, code, review date, tier) called for, straight from the rules."""
    found = {}
    for upload, unit, _, landed, _, code, *_, review, days, _, status in rows:
        if status.strip() == "Berlaku" and int(days) <= 90:
            key = (unit, code, REVIEWS[review], "critical" if int(days) <= 30 else "due_soon")
            found[key] = min(found.get(key, (landed, upload)), (landed, upload))
    return [(*key, *first) for key, first in found.items()]


def _files(folder):
    paths = [os.path.join(held, f) for held, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]
    return {path: hashlib.sha256(open(path, "rb").read()).hexdigest() for path in paths}


def test_each_notice_is_issued_once_whatever_the_batches(spark, scratch):
    rng = random.Random(8)
    rows = [
        _record(rng.randrange(6), rng.randrange(2), f"WB-AAA-PS-{rng.randrange(8)}", rng.choice(list(REVIEWS)), str(rng.choice([-5, 30, 31, 90, 91])),
                hour // 3, rng.choice(["Berlaku", "Berlaku ", "Tidak Berlaku"]))
        for hour in range(240)
    ]
    expected = _expected(rows)
    key = lambda row: tuple(map(str, row))
    for parts in (1, 4):
        source, root = f"{scratch}/landing{parts}", f"{scratch}/stream{parts}"
        size = len(rows) // parts
        written = {}
        for i in range(parts):  # every part is a run of its own, so the state outlives the stream
            _land(spark, source, f"f{i}", rng.sample(rows[i * size : (i + 1) * size], size))
            table = stream_notices(spark, source, root)
            now = _files(f"{root}/notices")
            assert now and written.items() <= now.items()  # what is written never changes
            written = now
        assert sorted((tuple(row) for row in table.collect()), key=key) == sorted(expected, key=key)
    assert len(expected) > 20


def test_late_and_repeated_deliveries(spark, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/stream"
    first = _record(2, 1, "WB-AAA-PS-1", "31/12/2026", "60", 0)
    _land(spark, source, "a", [first] * 500 + [_record(1, 1, "WB-AAA-PS-1", "31/12/2026", "60", 0)])
    assert [(r.tier, r.upload_id) for r in stream_notices(spark, source, root).collect()] == [("due_soon", 1)]
    again = [_record(3, 1, "WB-AAA-PS-1", "31/12/2026", "59", 5), _record(4, 1, "WB-AAA-PS-1", "31/12/2026", "3", 6), _record(4, 1, None, "TBD", "0", 6)]
    _land(spark, source, "b", again)
    for _ in range(2):
        found = sorted((str(r.doc_code), r.tier, r.upload_id) for r in stream_notices(spark, source, root).collect())
        assert found == [("None", "critical", 4), ("WB-AAA-PS-1", "critical", 4), ("WB-AAA-PS-1", "due_soon", 1)]


def test_a_batch_that_is_run_again_issues_the_same_notices(spark, scratch):
    first = [_record(2, 1, f"WB-AAA-PS-{i}", "31/12/2026", "60", 1) for i in range(5)]
    later = [_record(3, 1, f"WB-AAA-PS-{i}", "31/12/2026", "59", 9) for i in range(3, 8)]
    for number, rows in ((0, first), (1, later), (1, later)):
        _issue(notice_calls(spark.createDataFrame(rows, RAW_REGISTER_SCHEMA)), number, f"{scratch}/notices")
    found = sorted((r.doc_code, r.upload_id) for r in spark.read.parquet(f"{scratch}/notices").collect())
    assert found == [(f"WB-AAA-PS-{i}", 2 if i < 5 else 3) for i in range(8)]
