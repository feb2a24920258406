"""Hard negatives against every pair scored directly. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regwatch.llm.hard_negatives import bit_planes, mine_hard_negatives, products

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple[int, ...]]:
    usable = [
        (key, [math.floor(256 * float(np.float32(x))) for x in vector], label)
        for key, vector, label, _ in rows
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = set()
    for anchor, asked, own in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(asked, v)), key, label) for key, v, label in usable if key != anchor)
        for worth, positive, _ in [row for row in scored if row[2] == own][:positives]:
            hard = [row for row in scored if row[2] != own and 50 * -worth <= 100 * -row[0] <= 95 * -worth]
            found |= {(anchor, positive, rank, key, -worth, -score) for rank, (score, key, _) in enumerate(hard[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [37, 4096])
def test_equals_every_pair_scored(spark, block):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for key in range(400):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        vector = [round(0.2 * c + rng.gauss(0, 0.2), 1) for c in centres[label if key % 5 else 0]]  # rounded, so that scores tie
        rows.append((key, vector, label, "clash"))
    rows += [(400, None, 1, None), (410, [0.1] * 11 + [None], 1, None), (420, [0.1] * 11 + [float("nan")], 1, None)]
    rows += [(430, [0.5] * 12, None, None), (None, [0.5] * 12, 1, None), (440, [float("-inf")] * 12, 1, None), (450, [0.1] * 12, 9, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=block)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == brute_force(rows)


def test_empty_and_repeated_rows(spark):
    rows = [(0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.75], 2, "")] * 3
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(row) for row in mine_hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_looked_up_products_are_exact():
    rng = np.random.default_rng(0)
    for most in (1, 255, 40_000, 1 << 22):
        anchors, vectors = rng.integers(-most, most + 1, (9, 16)), rng.integers(-most, most + 1, (50, 16))
        assert (products(anchors, bit_planes(vectors)) == anchors @ vectors.T).all()
