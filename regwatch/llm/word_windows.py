"""Words of a text between ASCII white space, and 64-bit codes for runs of them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value turned into another one that looks random; different values stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case. Only blanks and the characters 9 to 13 part words."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordCodes(dict):
    """Codes of words, kept between texts up to a limit."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joint_codes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One code for the words whose codes stand in the same row of the columns, in this order."""
    joint = columns[0]
    for column in columns[1:]:
        joint = mixed(joint + STEP) ^ column
    return joint


def window_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` words, given the words' codes."""
    runs = max(0, len(codes) - n + 1)
    return joint_codes([codes[i : i + runs] for i in range(n)])


# What a byte and its place in the word add to the word's code.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACES = mixed(np.arange(1000, 1000 + (1 << 12), dtype=np.uint64)) | np.uint64(1)


def spans(data: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and codes of the words in a text's bytes; ``outside`` tells for every byte value whether it parts words."""
    edges = np.flatnonzero(np.diff(~outside[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    first, last = starts[0], ends[-1]
    place = np.arange(first, last) - np.repeat(starts, np.diff(starts, append=last))
    weights = _PLACES.take(place & len(_PLACES) - 1)
    if (ends - starts).max() > len(_PLACES):
        far = np.flatnonzero(place >= len(_PLACES))
        weights[far] = mixed(weights[far] + (place[far] // len(_PLACES)).astype(np.uint64)) | np.uint64(1)
    weights *= _BYTES.take(data[first:last])
    sums = np.add.reduceat(weights, edges[:-1] - first)[::2]  # every other sum is that of a gap
    return starts, ends, mixed(sums + (ends - starts).astype(np.uint64))
