"""Day-first date parsing of register texts: accepted layouts and near misses."""

from __future__ import annotations

import pytest

from regwatch.functions import parse_day_first

# (text, ISO date or None). Typed-by-hand date texts, made up for the test.
CASES = [
    ("12/05/2026", "2026-05-12"),
    ("1/5/2026", "2026-05-01"),
    ("01/5/26", "2026-05-01"),
    ("1/05/70", "1970-05-01"),
    ("31/12/68", "2068-12-31"),
    ("1/1/69", "1969-01-01"),
    ("1/1/00", "2000-01-01"),
    ("29/02/2024", "2024-02-29"),
    ("29/2/00", "2000-02-29"),
    ("2026-05-12 00:00:00", "2026-05-12"),
    ("2026-5-1", "2026-05-01"),
    (" \t12/05/2026\xa0", "2026-05-12"),
    ("29/02/2023", None),
    ("31/02/2026", None),
    ("29/2/69", None),
    ("0/5/2026", None),
    ("12/13/2026", None),
    ("20265-05-12", None),
    ("123/5/2026", None),
    ("1/123/2026", None),
    ("12/05/20266", None),
    ("12/05/202", None),
    ("12-05-2026", None),
    ("2026/05/12", None),
    ("+1/1/2026", None),
    ("1/1/2026x", None),
    ("1/1/2026\n5", None),
    ("１/1/2026", None),
    ("##/##/####", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    rows = df.select("i", parse_day_first("t").cast("string").alias("d")).collect()
    return {r["i"]: r["d"] for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(t) for t, _ in CASES])
def test_parse_day_first(parsed, i):
    assert parsed[i] == CASES[i][1]
