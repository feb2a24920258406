"""The three text classifiers: what they learn from labelled rows, and what they return for odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from regwatch.llm.compression_quality import CompressedSizes, score_quality, train_compression_model
from regwatch.llm.language_kernel import identify_languages, predict, presence, train_language_kernel
from regwatch.llm.sampling import labelled_texts
from regwatch.llm.toxicity_network import (
    TRIGRAMS, WINDOW, ToxicityScorer, _gradients, cut_windows, score_toxicity, train_toxicity_network, window_scores,
)

SYLLABLES = {"aa": ["bo", "lum", "tra", "ke"], "bb": ["ši", "rün", "zö", "fet"]}
ODD = [(1, None), (2, ""), (3, "123 !!"), (4, "bolum " * 30_000), (5, "x"), (5, "x")]


def prose(rng: random.Random, kind: str, words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    # "score" clashes with a column that the classifiers add
    return spark.createDataFrame([(i, text, "extra") for i, text in ODD], "doc_id long, text string, score string")


def test_languages_are_told_apart(spark, odd_docs):
    rng = random.Random(1)
    model = train_language_kernel([(prose(rng, kind), kind) for kind in ("aa", "bb") for _ in range(40)], landmarks=10)
    docs = spark.createDataFrame([(i, prose(rng, "aa" if i % 2 else "bb")) for i in range(60)], "doc_id long, text string")
    found = identify_languages(docs, model, carry=["doc_id"]).collect()
    assert all(row.lang_pred == ("aa" if row.doc_id % 2 else "bb") and 0.5 <= row.score <= 1 for row in found)

    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(ODD) and all(isinstance(row.score, float) for row in rows)
    assert {row.doc_id: row.lang_pred for row in rows}[4] == "aa"
    assert all(row.lang_pred == "und" and row.score == 0 for row in rows if row.doc_id in (1, 2, 3))
    assert identify_languages(odd_docs.limit(0), model).count() == 0


def test_scripts_of_many_letters_are_told_apart():
    rng = random.Random(6)
    letters = [chr(0x4E00 + i) for i in range(800)]  # two made-up languages that share half of their 500 letters each
    scripts = {"first": letters[:500], "second": letters[300:]}
    text = lambda kind: " ".join("".join(rng.choices(scripts[kind], k=3)) for _ in range(100))
    model = train_language_kernel([(text(kind), kind) for kind in scripts for _ in range(60)], landmarks=40)
    kinds = [kind for kind in scripts for _ in range(30)]
    assert predict(model, [text(kind) for kind in kinds])[0] == kinds


def test_kernel_equals_shared_ngrams_counted(spark):
    rng = random.Random(7)
    texts = [prose(rng, kind, 12) for kind in ("aa", "bb") for _ in range(4)]
    model = train_language_kernel([(text, "aa") for text in texts[:4]] + [(text, "bb") for text in texts[4:]], landmarks=8)
    grams = lambda text: {("\0\0" + "".join(c if c.isalpha() else "\0" for c in text.lower()) + "\0\0")[i : i + n] for n in (1, 2, 3) for i in range(2, len(text) + 2)}
    kernel = presence(texts, model.letters, model.grams, len(model.landmarks)) @ model.landmarks
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert kernel[i, j] == pytest.approx(len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b))), abs=0.02)


def test_late_marks_of_quality_count():
    rng = random.Random(8)
    bad = lambda: " ".join(word + rng.choice(["%%%", "&&&"]) for word in prose(rng, "aa").split())
    text = lambda good: prose(rng, "bb", 300) + " " + (prose(rng, "aa") if good else bad())
    model = train_compression_model([(text(i % 2), i % 2) for i in range(120)], size=20_000)
    assert model.bad.count(b"%%%") > 50
    measure = CompressedSizes(model.good, model.bad)
    assert sum((measure(text(i % 2)) @ model.calibration > 0) == i % 2 for i in range(60)) >= 55


def test_texts_that_repeat_themselves_are_bad():
    rng = random.Random(9)
    bad = lambda: " ".join(word for word in prose(rng, "aa", 8).split() for _ in range(30))
    model = train_compression_model([(prose(rng, "aa", 200), 1) if i % 2 else (bad(), 0) for i in range(80)])
    measure = CompressedSizes(model.good, model.bad)
    assert all((measure(prose(rng, "aa", 200) if i % 2 else bad()) @ model.calibration > 0) == i % 2 for i in range(40))


def test_quality_from_compression(spark, odd_docs):
    rng = random.Random(2)
    bad = lambda: " ".join(word + rng.choice(["%%%", "&&&"]) for word in prose(rng, "aa").split())
    model = train_compression_model([(prose(rng, "aa"), 1) for _ in range(60)] + [(bad(), 0) for _ in range(60)])
    docs = spark.createDataFrame([(i, prose(rng, "aa") if i % 2 else bad()) for i in range(60)], "doc_id long, text string")
    assert all(row.predicted == row.doc_id % 2 for row in score_quality(docs, model, threshold=0.5).collect())

    rows = {row.doc_id: row for row in score_quality(odd_docs, model).collect()}
    assert rows[1].score == rows[2].score and all(0 <= row.score <= 1 for row in rows.values())
    assert score_quality(odd_docs.limit(0), model).count() == 0


def test_toxicity_of_a_single_window(spark, odd_docs):
    rng = random.Random(3)
    insults = ["grobnik", "dravel"]  # invented insults

    def text(toxic: bool) -> str:
        words = prose(rng, "aa", 100).split()
        for _ in range(3 * toxic):
            words.insert(rng.randint(40, 60), rng.choice(insults))
        return " ".join(words)

    model = train_toxicity_network([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(240)], passes=6)
    docs = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(80)], "doc_id long, text string")
    found = score_toxicity(docs, model, carry=["doc_id"]).collect()
    assert sum(row.predicted == (row.doc_id % 2 == 0) for row in found) >= 76

    scorer = ToxicityScorer(model)
    short = [" ".join(text(i % 2 == 0).split()[40:70]) for i in range(10)]  # one window each
    among = scorer.logits([*short, *(text(False) for _ in range(50)), "", "bo"])
    assert among[:10] == pytest.approx([scorer.logits([one])[0] for one in short], abs=1e-3)

    rows = {row.doc_id: row for row in score_toxicity(odd_docs, model).collect()}
    assert rows[1].score == rows[2].score and all(0 <= row.score <= 1 for row in rows.values())
    assert score_toxicity(odd_docs.limit(0), model).count() == 0


@pytest.mark.parametrize("words", [0, 1, WINDOW, WINDOW + 1, 5 * WINDOW - 3])
def test_windows_cover_every_word(words):
    windows = cut_windows(np.arange(1, words + 1))
    assert set(windows.ravel()) - {0} == set(range(1, words + 1))


def test_unseen_insults_are_known_by_their_beginning():
    rng = random.Random(4)
    endings = ["".join(rng.choices("aeioubdfg", k=4)) for _ in range(400)]  # invented insults, hardly one of them seen twice

    def text(toxic: bool) -> str:
        words = prose(rng, "aa", 100).split()
        for _ in range(4 * toxic):
            words.insert(rng.randint(40, 60), "grob" + rng.choice(endings))
        return " ".join(words)

    model = train_toxicity_network([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(240)], passes=6)
    found = ToxicityScorer(model).logits([text(i % 2 == 0) for i in range(80)])
    assert sum((logit > 0) == (i % 2 == 0) for i, logit in enumerate(found)) >= 76


def test_gradients_equal_small_changes_of_the_loss():
    rng = np.random.default_rng(0)
    size, width, words = 3, 4, 6
    draw = lambda *shape: rng.normal(0, 0.5, shape)
    w = {
        "words": draw(words, width), "trigrams": draw(TRIGRAMS, width), "input": draw(width, 6 * size), "shift": draw(6 * size),
        "ahead": draw(size, 3 * size), "back": draw(size, 3 * size), "focus": draw(2 * size), "out": draw(2 * size), "bias": draw(1),
    }
    own, shares = np.array([0, 3, 1, 5]), rng.random((4, TRIGRAMS)) / TRIGRAMS
    places = np.array([[1, 3], [2, 1], [3, 0], [1, 0]])  # steps by windows; the second window is shorter
    labels, cost = np.array([1.0, 0.0]), np.array([0.7, 0.3])

    def loss() -> float:
        gates = ((w["words"][own] + shares @ w["trigrams"]) @ w["input"] + w["shift"]).astype(np.float64)
        score = window_scores(w, gates, places.T)
        return float((cost * (np.logaddexp(0, score) - labels * score)).sum())

    w["words"][0] = 0
    gradients = _gradients(w, own, shares, places, labels, cost)
    for name, gradient in gradients.items():
        flat, step = w[name].reshape(-1), 1e-2
        for i in np.argsort(-np.abs(gradient.reshape(-1)))[:4]:
            before = flat[i]
            flat[i] = before + step
            above = loss()
            flat[i] = before - step
            below = loss()
            flat[i] = before
            assert gradient.reshape(-1)[i] == pytest.approx((above - below) / (2 * step), rel=0.02, abs=2e-4), name


def test_training_needs_labels():
    for train in (train_language_kernel, train_compression_model, train_toxicity_network):
        with pytest.raises(ValueError):
            train([])


def test_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id < 490, 'a', 'b') as lang")
    odd = spark.createDataFrame([(1000, None, "a"), (1001, "z" * 30_000, "b"), (None, "no key", "a"), (1002, "no label", None)], "doc_id long, text string, lang string")
    sample = labelled_texts(docs.union(odd), docs.union(odd), "lang", 20)
    labels = [label for _, label in sample]
    assert (labels.count("a"), labels.count("b")) == (20, 10)
    assert len(labelled_texts(docs.union(docs), docs.union(docs), "lang", 490)) == 500
    one_key = docs.selectExpr("1L as doc_id", "text", "'a' as lang")
    assert len(labelled_texts(one_key, one_key, "lang", 20)) == 20
    assert sample == labelled_texts(docs.union(odd).repartition(7), docs.union(odd), "lang", 20)
