"""Text quality from compression.

Two zstandard dictionaries are built, one from text labelled good and one from text
labelled bad. Text compresses better with the dictionary of its own kind, so the
difference of the two compressed sizes, over their sum, tells its kind. Text that
repeats itself compresses well with either, so how small it gets counts as well. A
logistic curve fitted to labelled texts outside the dictionaries turns both into a
probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from regwatch.llm.batches import map_texts

BLOCK = 4096  # bytes compressed at a time, so that the dictionaries matter all through a long text
LEVEL = 12  # lower levels miss the short matches that tell most
PIECES = 4  # that a text's share of a dictionary is cut into
ADDED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text, and the calibration: a factor for each measure, and an offset."""

    good: bytes
    bad: bytes
    calibration: np.ndarray


class CompressedSizes:
    """Two measures of a text, and 1.

    The first is its compressed size with the bad dictionary less that with the good one, as a share of
    their sum, the second the logarithm of their mean over its own size.
    """

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.compressors = []
        for content in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            settings = dict(write_content_size=False, write_checksum=False, write_dict_id=False)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **settings))

    def __call__(self, text: str | None) -> tuple[float, float, float]:
        content = (text or "").encode("utf-8", "surrogatepass")
        if not content:
            return 0.0, 0.0, 1.0
        bad, good = (
            sum(len(compressor.compress(content[i : i + BLOCK])) for i in range(0, len(content), BLOCK))
            for compressor in self.compressors
        )
        return (bad - good) / (bad + good), math.log((bad + good) / 2 / len(content)), 1.0


def _share(content: bytes, size: int) -> bytes:
    """Up to ``size`` bytes of a text, in ``PIECES`` pieces spread evenly from its start to its end."""
    if len(content) <= size:
        return content
    piece = max(1, size // PIECES)
    places = np.linspace(0, len(content) - piece, size // piece).astype(int)
    return b"".join(content[at : at + piece] for at in places)


def _dictionary(texts: list[str], shared: set[str], size: int) -> bytes:
    """Text for a dictionary: up to an equal share of ``size`` bytes from each text, without the ``shared`` lines."""
    own = ("\n".join(line for line in text.split("\n") if line not in shared) for text in texts)
    return b"".join(_share(text.encode("utf-8", "surrogatepass"), max(64, size // len(texts))) for text in own)[:size]


def train_compression_model(sample: list[tuple[str, int]], size: int = 400_000, rounds: int = 50) -> CompressionModel:
    """Fit dictionaries to one half of the (text, label) pairs and the calibration to the other half; label 1 is good.

    Lines that several texts share tell which text was copied, not its quality, and stay out of the dictionaries.
    """
    good, bad = ([text for text, label in sample if label == wanted] for wanted in (1, 0))
    if not good or not bad:
        raise ValueError("both good and bad labelled texts are needed")
    times = Counter(line for text in good[::2] + bad[::2] for line in set(text.split("\n")))
    shared = {line for line, n in times.items() if n > 1}
    dictionaries = _dictionary(good[::2], shared, size), _dictionary(bad[::2], shared, size)
    measure = CompressedSizes(*dictionaries)
    rest = [(text, 1.0) for text in good[1::2] or good] + [(text, 0.0) for text in bad[1::2] or bad]
    x, y = np.array([measure(text) for text, _ in rest]), np.array([label for _, label in rest])
    scale = np.append(np.where(x[:, :2].std(axis=0) > 0, x[:, :2].std(axis=0), 1), 1)
    inputs, fit = x / scale, np.zeros(3)
    for _ in range(rounds):  # Newton steps; the penalty keeps the factors finite when the classes don't overlap
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -500, 500)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(3)
        fit -= np.linalg.solve(curve, inputs.T @ (p - y) + 1e-2 * fit)
    return CompressionModel(*dictionaries, fit / scale)


def score_quality(
    docs: DataFrame, model: CompressionModel | None, threshold: float = 0.3, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``), from each whole text.

    A null text counts as empty; an empty text gets the score of one that no dictionary
    makes smaller. Without a model, for want of labels, every
    score is 0.5. Input columns of these names are replaced.
    """

    def make() -> Callable[[list[str | None]], tuple]:
        if model is None:
            return lambda texts: (np.full(len(texts), 0.5), np.full(len(texts), int(threshold <= 0.5), np.int32))
        measure = CompressedSizes(model.good, model.bad)

        def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
            logit = np.array([measure(text) for text in texts]) @ model.calibration
            scores = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            return scores, (scores >= threshold).astype(np.int32)

        return score

    return map_texts(docs, make, ADDED, text, carry)
