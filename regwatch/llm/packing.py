"""Packing tokenised documents into sequences of fixed length, in order.

Documents are laid end to end and cut into windows of at most ``length`` tokens.
A cut at the end of a document is free, one at the end of a sentence costs a
little and one inside a sentence more; unused room costs its size. The cheapest
cuts are found by dynamic programming. The cost of a window is a term of its
start plus a term of its end, so the best start of each window is the least
entry of a sliding range, which a monotone queue yields in constant time.

Every partition of the input is packed by itself, in blocks, so no row is
shuffled and a lost partition is packed again to the same result.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from regwatch.llm.batches import text_slices

LENGTH = 4096
END_OF_DOCUMENT = 2
SENTENCE_CUT = 48  # tokens of padding that a cut between sentences may save before it is worth it
INNER_CUT = 192  # the same for a cut inside a sentence
INNER_STEP = 256  # distance of the places offered for such cuts
BLOCK = 1_000_000  # tokens packed at once
CACHED_WORDS = 1_200_000
MARKS = ",.!?;:#*$%&|<>()-"  # may follow a word without a blank; no letter or digit depends on them
WORD_END = "</w>"  # of the tokens that end a word
# Byte-level vocabularies write each byte as a visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE) if byte > 127}
LAST_LATIN = "\u017f"  # up to here letters are composed already and have a lower case of their own
PIECES = StructType([
    StructField(name, LongType())
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
])


class WordTokenizer:
    """Token ids of whole texts, for a tokenizer that drops white space.

    No token spans white space, so each word between blanks or line ends is
    encoded once and looked up from then on. The table of words is emptied when it
    is full.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)  # the merges alone, for words that need no other step
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.known: dict[str, bytes] = {"": b""}
        size = self.tokenizer.get_vocab_size() + 1
        self.ends_word, self.ends_sentence = np.zeros(size, bool), np.zeros(size, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith(WORD_END)
            self.ends_sentence[number] = token.removesuffix(WORD_END)[-1:] in (".", "!", "?")

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words.

        Latin letters and the marks after them are encoded apart. Letters are put in
        lower case and merged as one text, whose tokens show where each word ends;
        the tokenizer's search for word borders is left out for them. All other
        words pass through the whole tokenizer.
        """
        letters: set[str] = set()
        other: set[str] = set()
        marked: list[tuple[str, str, str]] = []
        for word in words:
            stem = word.rstrip(MARKS)
            if not (stem.isalpha() and max(stem) <= LAST_LATIN and stem.lower().isalpha()):
                other.add(word)
                continue
            letters.add(stem)
            if len(stem) < len(word):
                marks = word[len(stem) :]
                marked.append((word, stem, marks))
                other.add(marks)
        plain = list(letters.difference(self.known))
        visible = " ".join(plain).lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = np.array(self.merger.encode_batch_fast([visible], add_special_tokens=False)[0].ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        packed = ids.tobytes()
        self.known.update(zip(plain, (packed[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=False)), strict=True))
        rest = list(other.difference(self.known))
        self.known.update(zip(rest, self._encode(rest), strict=True))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in marked)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        listed = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*listed)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {"": b""}
            new = words - {""}
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in listed]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, on one thread: Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of ``places`` at which to cut: the cheapest way to split [0, places[-1]) into windows of ``length`` at most.

    ``places`` rise strictly from 0, and no two neighbours are more than
    ``length`` apart. A window from i to j costs its padding, length - (places[j]
    - places[i]), and the penalty of cutting at j.
    """
    at, fee = places.tolist(), penalties.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # starts in order, costs rising
    for j in range(1, len(at)):
        end = at[j]
        while at[queue[0][1]] < end - length:
            queue.popleft()
        cost, start = queue[0]
        best[j] = cost + length - end + fee[j]
        back[j] = start
        key = best[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the tokens of a block may be cut, with their penalties; ``ends``: the ends of its documents."""
    after = np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1
    inner = np.arange(0, len(ids) + 1, INNER_STEP)
    fee = np.full(len(ids) + 1, np.inf)
    fee[inner], fee[after], fee[ends], fee[0] = INNER_CUT, SENTENCE_CUT, 0, 0
    fee[-1] = 0
    places = np.flatnonzero(np.isfinite(fee))
    return places, fee[places]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = LENGTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents into sequences and return one row per piece of a document.

    A null text counts as empty; every document ends with the end-of-document
    token, so each has a piece. Columns: ``key``, ``start`` (the document's tokens
    before the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens before the piece in its sequence). Other columns are
    dropped. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = StructType([StructField(key, docs.schema[key].dataType), *PIECES])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        packer = _Packer(tokenizer.ends_sentence, length, TaskContext.get().partitionId())
        for batch in batches:
            for part in text_slices(batch, "_text") if batch.num_rows else ():
                texts = [content or "" for content in part.column(1).to_pylist()]
                for name, ids in zip(part.column(0), tokenizer.encode(texts), strict=True):
                    packer.add(name, ids)
                    if packer.waiting >= BLOCK:
                        yield from packer.pack(last=False, names=schema.names)
        yield from packer.pack(last=True, names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, schema)


class _Packer:
    """The documents of one partition that wait to be packed."""

    def __init__(self, ends_sentence: np.ndarray, length: int, partition: int) -> None:
        self.ends_sentence, self.length = ends_sentence, length
        self.sequence = partition << 33
        self.waiting = 0
        self.parts: list[tuple[pa.Scalar, int, int, np.ndarray]] = []  # key, start, tokens of the document, ids

    def add(self, key: pa.Scalar, ids: np.ndarray) -> None:
        ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
        self.parts.append((key, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool, names: list[str]) -> Iterator[pa.RecordBatch]:
        """Pack what waits. Unless it is the last block, the last sequence stays and heads the next block."""
        if not self.parts:
            return
        sizes = [len(ids) for *_, ids in self.parts]
        ids = np.concatenate([ids for *_, ids in self.parts])
        places, fees = cut_places(ids, np.cumsum(sizes), self.ends_sentence)
        cuts = places[choose_cuts(places, fees, self.length)]
        if not last:
            cuts = cuts[:-1]
        ends = cuts.tolist()
        rows: list[tuple] = []
        left: list[tuple[pa.Scalar, int, int, np.ndarray]] = []
        window, at = 0, 0  # the window [ends[window], ends[window + 1]) holds the token at ``at``
        for (key, start, total, own), size in zip(self.parts, sizes, strict=True):
            done = 0
            while done < size:
                while window + 1 < len(ends) and ends[window + 1] <= at:
                    window += 1
                if window + 1 >= len(ends):
                    left.append((key, start + done, total, own[done:]))
                    at += size - done
                    break
                taken = min(size - done, ends[window + 1] - at)
                piece = own[done : done + taken]
                rows.append((key, start + done, taken, zlib.crc32(piece.tobytes()), total, self.sequence + window, at - ends[window]))
                done, at = done + taken, at + taken
        self.sequence += len(ends) - 1
        self.parts, self.waiting = left, sum(len(x[3]) for x in left)
        if rows:
            key_type = rows[0][0].type
            keys, *values = zip(*rows, strict=True)
            columns = [pa.array([k.as_py() for k in keys], key_type), *(pa.array(v, pa.int64()) for v in values)]
            yield pa.RecordBatch.from_arrays(columns, names=names)
