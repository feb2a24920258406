"""The n-gram similarity join against all pairs compared directly. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from regwatch.llm.ngram_join import band_plan, components, join_near_duplicates


def sets_of(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Smallest connected key and number of links of each document, from every pair."""
    sets = {key: sets_of(text) for key, text in docs}
    linked = {
        a: {b for b in sets if a != b and sets[a] | sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
        for a in sets
    }
    roots = {key: key for key in sets}
    for _ in sets:
        roots = {a: min([roots[a], *(roots[b] for b in linked[a])]) for a in sets}
    return {a: (roots[a], len(linked[a])) for a in sets}


def test_join_finds_every_link(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(400)]
    docs: list[tuple[int, str | None]] = []
    for family in range(6):
        original = rng.choices(vocabulary, k=150)
        for copy in range(30 if family else 150):  # the first family spans several blocks
            words = list(original)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(words)))
    docs += [(len(docs) + i, text) for i, text in enumerate([None, "", "...", "short one", "Short, one!", "alone", "x " * 50_000])]
    frame = spark.createDataFrame([(key, text, "clash") for key, text in docs], "doc_id long, text string, class_id string")
    found = {row.doc_id: (row.class_id, row.n_links) for row in join_near_duplicates(frame.repartition(5)).collect()}
    assert found == brute_force(docs)


def test_repeated_and_missing_rows(spark):
    rows = [(7, "one two three four five six")] * 3 + [(8, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(row) for row in join_near_duplicates(frame).collect())
    assert found == [(7, 7, 2)] * 3 + [(8, 8, 0)]
    assert join_near_duplicates(frame.limit(0)).count() == 0


def test_a_key_with_different_texts(spark):
    words = [f"word{i}" for i in range(60)]
    first, second = " ".join(words[:30]), " ".join(words[30:])
    rows = [(1, first), (1, second), (2, first + " more"), (3, second + " more"), (4, second), (5, "something else")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(row) for row in join_near_duplicates(frame).collect())
    assert found == [(1, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 5, 0)]


def test_band_plan_reaches_its_recall():
    for threshold, recall in ((0.8, 0.995), (0.5, 0.9), (0.9, 0.999)):
        bands, rows = band_plan(threshold, recall)
        assert bands * rows <= 256
        assert 1 - (1 - threshold**rows) ** bands >= recall


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {row.node: row.root for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}
