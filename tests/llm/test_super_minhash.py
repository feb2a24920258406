"""SuperMinHash groups against all pairs compared directly. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from regwatch.llm.super_minhash import OPEN, group_near_duplicates, signatures


def set_of(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(docs: list[tuple[int, str | None]]) -> set[tuple[int, int, int, bool]]:
    sets = {key: set_of(text) for key, text in docs}
    roots = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while True:
        before = dict(roots)
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
        if roots == before:
            return {(key, len(sets[key]), roots[key], roots[key] == key) for key in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"Word{i}" for i in range(300)]
    docs: list[tuple[int, str | None]] = []
    for family in range(8):
        words = rng.choices(vocabulary, k=rng.choice([12, 40, 150, 900]))
        for _ in range(40 if family else 160):  # the first family spans several blocks
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if family % 2:
                words = copy  # each copy is made from the one before, so links form chains
            docs.append((1000 - len(docs), rng.choice([" ", "\n", "\t "]).join(copy)))
    odd = [None, "", " \r\n", "one", "ONE", "one two", "two one", "one two", "É é", "é É", "x " * 40_000, "a b c", "a b c a b c"]
    docs += [(2000 + i, text) for i, text in enumerate(odd)]
    frame = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, kept string")
    assert {tuple(row) for row in group_near_duplicates(frame.repartition(5)).collect()} == brute_force(docs)


def test_repeated_keys_nulls_and_no_rows(spark):
    rows = [(7, "one two three four")] * 2 + [(7, "something else"), (None, "one two three four"), (None, "alone"), (9, "something else")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(row) for row in group_near_duplicates(frame).collect()), key=str)
    assert found == sorted([(7, 2, 7, True)] * 2 + [(7, 1, 7, True), (None, 2, 7, False), (None, 1, None, True), (9, 1, 7, False)], key=str)
    assert group_near_duplicates(frame.limit(0)).count() == 0


def test_equal_places_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (6, 60, 5000):
        errors = []
        for _ in range(60):
            codes = rng.integers(1 << 63, size=size * 4 // 3, dtype=np.uint64)
            a, b = signatures([codes[:size], codes[-size:]], 200)
            assert (a != OPEN).all() and (b != OPEN).all()
            union = len(codes)
            errors.append((a == b).mean() - (2 * size - union) / union)
        assert abs(np.mean(errors)) < 0.02
        independent = (0.5 * 0.5 / 200) ** 0.5
        assert np.std(errors) < (0.7 if size < 60 else 1.3) * independent
