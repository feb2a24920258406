"""Phrases against counts of every run of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from regwatch.llm.phrase_mining import mine_phrases
from regwatch.llm.word_windows import spans


def brute_force(docs: list[tuple], least: int, longest: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, lang, text, *_ in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own.update(words[i : i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(a, inner.get(p[i : i + k], 0))
        scored = []
        for p, a in frequent.items():
            if 100 * inner.get(p, 0) < 50 * a:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in own.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize(("shards", "longest"), [(1, 3), (2, 3), (3, 4)])
def test_equals_counts_of_all_runs(spark, shards, longest):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "É", "it's", "#1", "new York", "free of charge at", "ab ab ab"]
    weights = [1 / (i % 30 + 1) for i in range(len(words))]
    docs = []
    for key in range(400):
        text = "".join(word + rng.choice([" ", " ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "!"]) for word in rng.choices(words, weights, k=rng.choice([0, 3, 40, 120])))
        docs.append((key, rng.choice(["en", "en", "en", "de", None]), text, "clash"))
    docs += [(None, "en", None, ""), (5, "fr", "", ""), (5, "xx", "rare words only", ""), (6, "en", "again and " * 9000, ""), (6, "en", "again and " * 9000, "")]
    frame = spark.createDataFrame(docs, "doc_id long, lang string, text string, word string").repartition(5)
    found = sorted(tuple(row) for row in mine_phrases(frame, least=10, longest=longest, most=150, shards=shards).collect())
    assert len(found) > 100
    assert found == brute_force(docs, 10, longest, 150)


def test_words_named_like_languages(spark):
    docs = [(i, lang, "en de. de en. de de. en en. x en de") for i in range(12) for lang in ("en", "de")]
    frame = spark.createDataFrame(docs, "doc_id long, lang string, text string")
    assert sorted(tuple(row) for row in mine_phrases(frame).collect()) == brute_force(docs, 10, 3, 2000)


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0


def test_a_word_has_the_same_code_beside_a_very_long_one():
    outside = np.arange(256) == 32
    codes = lambda text: spans(np.frombuffer(text, np.uint8), outside)[2].tolist()
    long_words = [b"a" * 5000, b"a" * 4096 + b"b" + b"a" * 903, b"a" * 8192]
    alone = [codes(word)[0] for word in [b"a", b"b", b"ab", b"ba", *long_words]]
    assert codes(b" a b  ab ba " + b" ".join(long_words)) == alone
    assert len(set(alone)) == len(alone)
