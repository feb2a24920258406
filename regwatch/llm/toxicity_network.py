"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network reads windows of words. A word enters as
the sum of a vector of its own, if training has seen it often enough, or else of its
beginning, and a vector made from its letter trigrams. Attention pools the states of a window into one
score. All windows of a text overlap by half, and the strongest ones decide on it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from regwatch.llm.batches import map_texts

WINDOW = 32
STRIDE = 16
TRIGRAMS = 512  # buckets for letter trigrams
BEGINNING = 4  # letters by which rarer words are known
CACHED_WORDS = 200_000
BATCH = 2048  # windows scored at once
WORDS_AT_ONCE = 4096
WORD = re.compile(r"\w+")
ADDED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """The known words and beginnings, the network's weights and the calibration of a text's strongest windows."""

    words: dict[str, int]
    weights: Weights
    calibration: np.ndarray


def beginning(word: str) -> str:
    """The word's first letters, marked as no word is."""
    return word[:BEGINNING] + "*"


def _vector_rows(words: list[str], numbers: dict[str, int]) -> np.ndarray:
    """For each word the row of its own vector, or of its beginning's, or 0."""
    return np.array([numbers.get(word) or numbers.get(beginning(word), 0) for word in words])


def trigram_counts(words: list[str]) -> np.ndarray:
    """For each word, how many of its letter trigrams (edges marked) fall into each bucket, up to 255."""
    points = [np.frombuffer(f"<{word}>".encode("utf-32-le", "surrogatepass"), "<u4") for word in words]
    sizes = np.array([len(p) - 2 for p in points])
    flat = np.concatenate(points).astype(np.uint64)
    starts = np.repeat(np.cumsum(sizes + 2) - sizes - 2, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = flat[starts] * 961748927 + flat[starts + 1] * 15485863 + flat[starts + 2] * 32452843
    rows = np.repeat(np.arange(len(words)), sizes)
    buckets = ((mixed >> np.uint64(7)) % TRIGRAMS).astype(np.int64)
    counts = np.bincount(rows * TRIGRAMS + buckets, minlength=len(words) * TRIGRAMS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, TRIGRAMS)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True, dtype=np.float32), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(gates: np.ndarray, places: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of a gated recurrent unit over ``places`` (steps x windows), which index the input part of the gates."""
    size = recurrent.shape[0]
    state = np.zeros((places.shape[1], size), np.float32)
    states = np.empty((*places.shape, size), np.float32)
    for t, at in enumerate(places):
        given, own = gates[at], state @ recurrent
        both = _sigmoid(given[:, : 2 * size] + own[:, : 2 * size])
        update, reset = both[:, :size], both[:, size:]
        new = np.tanh(given[:, 2 * size :] + reset * own[:, 2 * size :])
        if keep is not None:
            keep.append((state, update, reset, new, own[:, 2 * size :]))
        state = new + update * (state - new)
        states[t] = state
    return states


def _pool(w: Weights, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention shares, pooled states and the score of each window."""
    focus = np.where(present, states @ w["focus"], -1e9)
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return share, pooled, pooled @ w["out"] + w["bias"]


def window_scores(w: Weights, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Scores of windows (rows of word places, 0 where there is none) from the input part of both directions' gates."""
    half = gates.shape[1] // 2
    out = []
    for i in range(0, len(windows), BATCH):
        places = np.ascontiguousarray(windows[i : i + BATCH].T)
        ahead = _read(gates[:, :half], places, w["ahead"])
        back = _read(gates[:, half:], places[::-1], w["back"])[::-1]
        out.append(_pool(w, np.concatenate([ahead, back], axis=2), places > 0)[2])
    return np.concatenate(out) if out else np.zeros(0, np.float32)


def cut_windows(places: np.ndarray) -> np.ndarray:
    """All overlapping windows over a text's word places, the last one filled up with 0."""
    count = max(1, -(-(len(places) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[: len(places)] = places
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _strongest(scores: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """For each text its highest score, its second highest (the highest again if it has one window only), and 1."""
    order = np.lexsort((-scores, texts))
    first = np.searchsorted(texts[order], np.arange(count))
    second = np.minimum(first + 1, len(order) - 1)
    top = scores[order[first]]
    other = np.where(texts[order[second]] == np.arange(count), scores[order[second]], top)
    return np.stack([top, other, np.ones(count)], axis=1).astype(np.float64)


def _input_gates(w: Weights, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The input part of both directions' gates for words given by their own vector's row and trigrams."""
    out = np.empty((len(own), w["input"].shape[1]), np.float32)
    for i in range(0, len(own), WORDS_AT_ONCE):
        some = slice(i, i + WORDS_AT_ONCE)
        out[some] = (w["words"][own[some]] + _shares(counts[some]) @ w["trigrams"]) @ w["input"] + w["shift"]
    return out


class ToxicityScorer:
    """Scores texts. The input part of each word's gates is worked out once; the table is emptied when it is full."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self._empty()

    def _empty(self) -> None:
        self.places: dict[str, int] = {}
        self.gates = np.zeros((1024, self.model.weights["input"].shape[1]), np.float32)

    def _learn(self, words: list[str]) -> None:
        first = len(self.places) + 1
        while first + len(words) > len(self.gates):
            self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)])
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            own = _vector_rows(some, self.model.words)
            self.gates[first + i : first + i + len(some)] = _input_gates(self.model.weights, own, trigram_counts(some))
        self.places.update(zip(words, range(first, first + len(words)), strict=True))

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """The calibrated score of each text, before the logistic curve."""
        if not texts:
            return np.zeros(0)
        listed = [WORD.findall((text or "").lower()) for text in texts]
        new = {word for words in listed for word in words if word not in self.places}
        if len(self.places) + len(new) > CACHED_WORDS:
            self._empty()
            new = {word for words in listed for word in words}
        if new:
            self._learn(sorted(new))
        windows = [cut_windows(np.array([self.places[word] for word in words], np.int64)) for words in listed]
        texts_of = np.repeat(np.arange(len(texts)), [len(x) for x in windows])
        scores = window_scores(self.model.weights, self.gates, np.concatenate(windows))
        return _strongest(scores, texts_of, len(texts)) @ self.model.calibration


class _Adam:
    """Gradient steps scaled by running moments."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in weights.items()}

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, square = self.moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            scale = np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6
            self.weights[name] -= self.rate * mean / (1 - 0.9**self.steps) / scale


def _gradients(w: Weights, own: np.ndarray, shares: np.ndarray, places: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> Weights:
    """Gradients of the weighted logistic loss over windows (steps x windows) of words given by ``own`` and ``shares``."""
    size = w["ahead"].shape[0]
    vectors = w["words"][own] + shares @ w["trigrams"]
    gates = vectors @ w["input"] + w["shift"]
    kept: tuple[list, list] = ([], [])
    ahead = _read(gates[:, : 3 * size], places, w["ahead"], kept[0])
    back = _read(gates[:, 3 * size :], places[::-1], w["back"], kept[1])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    share, pooled, score = _pool(w, states, places > 0)
    slope = ((_sigmoid(score) - labels) * cost).astype(np.float32)
    out = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
    to_pool = slope[:, None] * w["out"]
    to_share = np.einsum("bh,tbh->tb", to_pool, states)
    to_focus = share * (to_share - (share * to_share).sum(axis=0))
    out["focus"] = np.einsum("tb,tbh->h", to_focus, states)
    to_states = share[:, :, None] * to_pool + to_focus[:, :, None] * w["focus"]
    to_gates = np.zeros_like(gates)
    for side, name, order in ((0, "ahead", slice(None)), (1, "back", slice(None, None, -1))):
        given = to_states[order, :, side * size : (side + 1) * size]
        at, recurrent = places[order], w[name]
        total, carried = np.zeros_like(recurrent), np.zeros_like(given[0])
        for t in range(len(at) - 1, -1, -1):
            before, update, reset, new, inner = kept[side][t]
            flow = given[t] + carried
            to_new = flow * (1 - update) * (1 - new * new)
            to_update = flow * (before - new) * update * (1 - update)
            to_reset = to_new * inner * reset * (1 - reset)
            to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            total += before.T @ to_own
            carried = flow * update + to_own @ recurrent.T
            np.add.at(to_gates[:, 3 * size * side : 3 * size * (side + 1)], at[t], np.concatenate([to_update, to_reset, to_new], axis=1))
        out[name] = total
    out["input"], out["shift"] = vectors.T @ to_gates, to_gates.sum(axis=0)
    to_vectors = to_gates @ w["input"].T
    out["trigrams"] = shares.T @ to_vectors
    out["words"] = np.zeros_like(w["words"])
    np.add.at(out["words"], own, to_vectors)
    out["words"][0] = 0
    return out


def train_toxicity_network(
    sample: list[tuple[str, int]], size: int = 8, width: int = 16, passes: int = 10, least_texts: int = 4, most_words: int = 4000, seed: int = 5
) -> ToxicityModel:
    """Train on (text, label) pairs, label 1 being toxic.

    A label holds for a whole text, while the network reads windows. Each pass
    therefore trains on the window of each text that scores highest so far, which for
    toxic texts comes to be the offending one. At first, the windows are scored, and the
    words' vectors set, by how much more often toxic texts hold a word. Words
    in fewer than ``least_texts`` texts, and all beyond the ``most_words`` most
    frequent, are known by their beginnings, of which the same holds, and their trigrams.
    """
    labels = np.array([label for _, label in sample], np.float32)
    if not 0 < labels.sum() < len(labels):
        raise ValueError("both toxic and other labelled texts are needed")
    rng = np.random.default_rng(seed)
    same: dict[str, str] = {}  # one string for all places of a word
    listed = [[same.setdefault(word, word) for word in WORD.findall(text.lower())] for text, _ in sample]
    times = Counter(word for words in listed for word in set(words))
    every = sorted(times)
    begun = Counter(start for words in listed for start in {beginning(word) for word in words})
    frequent = [key for counted in (times, begun) for _, key in sorted((-n, key) for key, n in counted.items() if n >= least_texts)[:most_words]]
    numbers = {key: i for i, key in enumerate(frequent, 1)}
    place = {word: i for i, word in enumerate(every, 1)}
    own = np.append(0, _vector_rows(every, numbers))
    counts = np.zeros((len(every) + 1, TRIGRAMS), np.uint8)
    for i in range(0, len(every), WORDS_AT_ONCE):
        some = every[i : i + WORDS_AT_ONCE]
        counts[i + 1 : i + 1 + len(some)] = trigram_counts(some)
    windows = [cut_windows(np.array([place[word] for word in words], np.int64)) for words in listed]
    texts_of = np.repeat(np.arange(len(sample)), [len(x) for x in windows])
    every_window = np.concatenate(windows).astype(np.int32)
    del same, windows

    draw = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0]) * 2, shape).astype(np.float32)
    w: Weights = {
        "words": rng.normal(0, 0.1, (len(numbers) + 1, width)).astype(np.float32), "trigrams": rng.normal(0, 0.1, (TRIGRAMS, width)).astype(np.float32),
        "input": draw(width, 6 * size), "shift": np.zeros(6 * size, np.float32), "ahead": draw(size, 3 * size), "back": draw(size, 3 * size),
        "focus": draw(2 * size), "out": draw(2 * size), "bias": np.zeros(1, np.float32),
    }
    toxic = Counter(key for words, label in zip(listed, labels, strict=True) if label for key in {*words, *map(beginning, words)})
    odds = np.zeros(len(numbers) + 1, np.float32)
    for key, i in numbers.items():
        rates = (toxic[key] + 1) / (labels.sum() + 2), (times[key] + begun[key] - toxic[key] + 1) / (len(labels) - labels.sum() + 2)
        odds[i] = max(0.0, np.log(rates[0] / rates[1]) - 1)
    w["words"][:, 0] = odds
    w["words"][0] = 0
    adam = _Adam(w, 0.01)
    cost = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    scores = np.array([odds[own[window]].sum() for window in every_window]) + 1e-3 * rng.random(len(every_window))
    batches = max(4, len(sample) // 64)
    for _ in range(passes):
        order = np.lexsort((-scores, texts_of))
        top = order[np.searchsorted(texts_of[order], np.arange(len(sample)))]
        for _ in range(max(1, 32 // batches)):  # small samples take as many steps
            for some in np.array_split(rng.permutation(len(sample)), batches):
                places, inverse = np.unique(every_window[top[some]], return_inverse=True)
                if places[0]:  # place 0 is the empty one
                    places, inverse = np.append(0, places), inverse + 1
                steps_first = inverse.reshape(len(some), WINDOW).T
                gradients = _gradients(w, own[places], _shares(counts[places]), steps_first, labels[some], cost[some] / len(some))
                for name in ("words", "trigrams"):
                    gradients[name] += 1e-4 * w[name]
                adam.step(gradients)
        scores = window_scores(w, _input_gates(w, own, counts), every_window)
    inputs = _strongest(scores, texts_of, len(sample))
    fit = np.array([0.0, 0.0, 0.0])
    for _ in range(50):  # Newton steps for the logistic curve over a text's two strongest windows
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
        fit -= np.linalg.solve(curve, inputs.T @ (p - labels) + 0.1 * fit)
    return ToxicityModel(numbers, w, fit)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold``), from every window of each text.

    A null text counts as empty and is scored as a window without words. Without a
    model, for want of labels, every score is 0. Input columns of these names are replaced.
    """

    def make() -> Callable[[list[str | None]], tuple]:
        if model is None:
            return lambda texts: (np.zeros(len(texts)), np.zeros(len(texts), np.int32))
        scorer = ToxicityScorer(model)

        def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
            scores = 1 / (1 + np.exp(-np.clip(scorer.logits(texts), -500, 500)))
            return scores, (scores >= threshold).astype(np.int32)

        return score

    return map_texts(docs, make, ADDED, text, carry)
