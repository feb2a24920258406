"""Language identification with string kernels.

The kernel of two texts counts the character n-grams of one to three letters that
both hold, whatever their frequency, and divides by the geometric mean of each
text's own number (a blended-spectrum presence kernel). A Nystroem approximation
compares every text with a few landmark texts only, and ridge regression, one
language against the rest, turns those kernel values into a score per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from regwatch.llm.batches import map_texts

UNKNOWN = "und"
BITS = 20  # of an n-gram's hash
ADDED = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class KernelModel:
    """N-grams of the landmarks, and what turns presence into scores."""

    letters: np.ndarray  # for each code point, whether it is a letter
    grams: tuple[np.ndarray, ...]  # by n: n-gram hash -> column, the last column for n-grams that no landmark has
    landmarks: np.ndarray  # columns x landmarks, presence over the root of each landmark's number of n-grams
    weights: np.ndarray  # landmarks x languages
    languages: tuple[str, ...]


def _letter_codes(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, 0 for those that are no letters, and the row of each; the ends between texts have a row of their own."""
    points = [np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4") for text in texts]
    ends = np.zeros(2, np.uint32)  # no n-gram that starts in a text reaches the next one
    sizes = np.array([len(part) for part in points])
    rows = np.repeat(np.stack([np.arange(len(texts)), np.full(len(texts), len(texts))], axis=1).ravel(), np.stack([sizes, np.full(len(texts), 2)], axis=1).ravel())
    joined = np.concatenate([part for text in points for part in (text, ends)])
    return joined * letters[joined], rows


def _gram_codes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1-, 2- and 3-grams starting at each place. No script has too many letters for them."""
    spread = np.uint32(0x9E3779B1)
    two = codes[:-1] * spread + codes[1:]
    return [gram * spread >> np.uint32(32 - BITS) for gram in (codes, two, two[:-1] * spread + codes[2:])]


def presence(texts: list[str], letters: np.ndarray, grams: tuple[np.ndarray, ...], columns: int) -> np.ndarray:
    """A row for each text: which of the known n-grams it holds, over the root of their number."""
    codes, rows = _letter_codes(texts, letters)
    found = np.zeros((len(texts) + 1) * (columns + 1), np.uint8)
    first = rows * (columns + 1)
    for table, gram in zip(grams, _gram_codes(codes), strict=True):
        found[first[: len(gram)] + table[gram]] = 1
    known = found.reshape(len(texts) + 1, -1)[:-1, :columns].astype(np.float32)
    return known / np.sqrt(np.maximum(known.sum(axis=1, keepdims=True), 1))


def train_language_kernel(sample: list[tuple[str, str]], landmarks: int = 96, ridge: float = 1e-3) -> KernelModel:
    """Fit the model to (text, language) pairs; ``landmarks`` texts, spread over the languages, serve as landmarks."""
    languages = tuple(sorted({language for _, language in sample}))
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    by_language = {name: [text for text, language in sample if language == name] for name in languages}
    share = -(-landmarks // len(languages))
    chosen = [text for texts in by_language.values() for text in texts[:share]]

    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes, rows = _letter_codes(chosen, letters)
    held = [np.unique(gram[rows[: len(gram)] < len(chosen)]) for gram in _gram_codes(codes)]
    columns = sum(map(len, held))
    grams, start = [], 0
    for codes in held:
        table = np.full(1 << BITS, columns, np.int32)
        table[codes] = np.arange(start, start + len(codes))
        grams.append(table)
        start += len(codes)

    marks = presence(chosen, letters, tuple(grams), columns).T.copy()
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    root = (vectors / np.sqrt(np.maximum(values, 1e-6))) @ vectors.T
    texts = [text for text, _ in sample]
    kernel = np.concatenate([presence(texts[i : i + 256], letters, tuple(grams), columns) @ marks for i in range(0, len(texts), 256)])
    features = kernel @ root
    targets = np.array([[1.0 if language == name else -1.0 for name in languages] for _, language in sample])
    weights = np.linalg.solve(features.T @ features + ridge * len(sample) * np.eye(len(chosen)), features.T @ targets)
    return KernelModel(letters, tuple(grams), marks, (root @ weights).astype(np.float32), languages)


def predict(model: KernelModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The best language and its score of each text."""
    texts = [text or "" for text in texts]
    margins = presence(texts, model.letters, model.grams, len(model.landmarks)) @ model.landmarks @ model.weights
    best = margins.argmax(axis=1)
    scores = np.clip((margins[np.arange(len(texts)), best].astype(np.float64) + 1) / 2, 0, 1)
    known = np.array([any(map(str.isalpha, text)) for text in texts], bool)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, scores, 0.0)


def identify_languages(docs: DataFrame, model: KernelModel | None, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), found from each whole text; input columns of these names are replaced.

    A null text or one without letters gets ``und`` and a score of 0, and without a
    model, for want of labels, every text does.
    """
    if model is None:
        return map_texts(docs, lambda: lambda texts: ([UNKNOWN] * len(texts), np.zeros(len(texts))), ADDED, text, carry)
    return map_texts(docs, lambda: lambda texts: predict(model, texts), ADDED, text, carry)
