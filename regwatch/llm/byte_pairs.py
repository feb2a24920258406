"""Byte-level BPE as a finite-state transducer.

Encoding by merges looks at a whole word before it settles a token. The same
tokens follow from a local rule: a sequence of tokens is the encoding of its bytes
exactly if each token may follow the one before it, that is, if no merge would join
them across their boundary. So a transducer can read bytes from left to right. Its
state holds the tokens that may still be growing, each with the token before it.
Each arc emits the one token that ends at its byte, if a token ends there. A token
stands as soon as all continuations that are left go back to it, so only the last few
are held back, however long the word. States and arcs are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regwatch.llm.batches import map_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = re.compile(r"^\s|\s$| \s|\s ")
WORDS = regex.compile(r"\s*\S+|\s+")
MAX_STATES = 300_000
LOOKAHEAD = 64  # bytes held back before looking for settled tokens
CACHED_WORDS = 400_000
DECODED_AT_ONCE = 1 << 16
NEVER = 1 << 60  # a rank above all others
ADDED = StructType([
    StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()),
])
# The first or last parts that a token has while it is being merged, each with the rank at which it is merged away.
Edge = list[tuple[bytes, int]]
# A token that may be growing: the token before it and its bytes so far.
Thread = tuple[bytes, bytes]
# A state maps a byte to the next state and the token ending there, as rank and length; under THREADS it has what defines it.
State = dict[int, tuple]
THREADS = -1


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    """Encodes byte strings by merge ranks; beyond ``max_states`` states it starts to build them anew.

    The ranks must be those of learned merges: every byte has one, and each longer
    token ranks above the two it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES) -> None:
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[bytes, tuple[Edge, Edge] | None] = {}
        self.allowed: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple[Thread, ...], State] = {}
        self.start = self._state(((b"", b""),))

    def _state(self, threads: tuple[Thread, ...]) -> State:
        return self.states.setdefault(threads, {THREADS: threads})

    def _edges(self, token: bytes) -> tuple[Edge, Edge] | None:
        """The first and the last parts of a token over time, or None if merging its bytes never yields it."""
        if token not in self.edges:
            own = self.ranks[token]
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank >= own:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            first, last = [(token, NEVER)], [(token, NEVER)]
            if len(parts) == 2:
                first += [(part, min(rank, own)) for part, rank in self._edges(parts[0])[0]]
                last += [(part, min(rank, own)) for part, rank in self._edges(parts[1])[1]]
            self.edges[token] = (first, last) if len(parts) <= 2 else None
        return self.edges[token]

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` may stand after ``before`` (empty: at the start).

        It may not if some last part of the one and first part of the other merge
        before either is merged away. Of equal ranks, the merge further left comes first.
        """
        known = self.allowed.get((before, token))
        if known is None:
            right = self._edges(token)
            left = self._edges(before)[1] if before else []
            known = self.allowed[before, token] = right is not None and not any(
                joint < gone_left and joint <= gone_right
                for part, gone_left in left
                for other, gone_right in right[0]
                if (joint := self.ranks.get(part + other, NEVER)) < NEVER
            )
        return known

    def _arc(self, state: State, byte: int) -> tuple[State, tuple[int, int]]:
        ending, growing = None, []
        for before, part in state[THREADS]:
            part += bytes((byte,))
            if ending is None and part in self.ranks and self.follows(before, part):
                ending = part
            if part in self.beginnings:
                growing.append((before, part))
        if ending is None:
            raise ValueError("the ranks are not those of learned merges")
        arc = state[byte] = self._state((*growing, (ending, b""))), (self.ranks[ending], len(ending))
        return arc

    def encode(self, content: bytes) -> list[int]:
        """The token ids of ``content``, in time proportional to its length."""
        if content in self.ranks:
            return [self.ranks[content]]
        if len(content) > LOOKAHEAD:
            return [token for some in self.emit(content) for token in some]
        if len(self.states) > self.max_states:
            self._reset()
        ending = []
        state = self.start
        for byte in content:
            state, token = state[byte] if byte in state else self._arc(state, byte)
            ending.append(token)
        return _settled(ending)

    def emit(self, content: Iterable[int]) -> Iterator[list[int]]:
        """The token ids of a stream of bytes, as they are settled."""
        if len(self.states) > self.max_states:
            self._reset()
        waiting: list[tuple[int, int]] = []  # the token ending at each byte since the last settled one
        state, look_at = self.start, LOOKAHEAD
        for byte in content:
            try:
                state, token = state[byte]
            except KeyError:
                state, token = self._arc(state, byte)
            waiting.append(token)
            if len(waiting) > look_at:
                shared = _shared(waiting, state[THREADS])
                yield _settled(waiting[:shared])
                del waiting[:shared]
                look_at = max(LOOKAHEAD, 2 * len(waiting))
        yield _settled(waiting)


def _shared(ending: list[tuple[int, int]], threads: tuple[Thread, ...]) -> int:
    """The last place up to which the tokens of all threads are the same."""
    places = {len(ending) - len(part) for _, part in threads}
    while len(places) > 1:
        last = max(places)
        places.remove(last)
        places.add(last - ending[last - 1][1])
    return places.pop()


def _settled(ending: list[tuple[int, int]]) -> list[int]:
    """The tokens that stand, found from the last one backwards."""
    found, at = [], len(ending)
    while at:
        token, size = ending[at - 1]
        found.append(token)
        at -= size
    return found[::-1]


class TextCodec:
    """Encodes and decodes whole texts; the pieces of the split pattern are encoded separately.

    No piece goes on past the end of a word, so words are encoded once, with the
    blank before them, and looked up from then on. The table of words is emptied when
    it is full.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(split)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        # letters after a blank are one piece
        pieces = [text] if text[:1] == " " and text[1:].isalpha() else self.pieces.findall(text)
        ids = [i for piece in pieces for i in self.transducer.encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if SPACES.search(text):
            words = WORDS.findall(text)  # white space in a row belongs together
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        known = self.known
        new = {word for word in words if word not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self._encode(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of id arrays. A character whose bytes are cut by an array's end comes with the next array."""
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for some in ids:
            yield machine.decode(b"".join(map(self.transducer.tokens.__getitem__, some.tolist())))
        yield machine.decode(b"", final=True)

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, and the SHA-256 of the ids and of the text decoded from them."""
        packed = self.encode(text)
        ids = np.frombuffer(packed, "<u4")
        decoded = hashlib.sha256()
        for part in self.decode(ids[i : i + DECODED_AT_ONCE] for i in range(0, len(ids), DECODED_AT_ONCE)):
            decoded.update(part.encode())
        return len(ids), hashlib.sha256(packed).hexdigest(), decoded.hexdigest()


@lru_cache(maxsize=1)
def text_codec(content: bytes) -> TextCodec:
    """The codec of this Python process."""
    return TextCodec(read_ranks(content))


def encode_documents(docs: DataFrame, ranks_file: str | None = None, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Encode every whole text, decode the ids again and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    A null text counts as empty and has no tokens. ``ranks_file`` defaults to
    ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        content = file.read()

    def make() -> Callable[[list[str | None]], list[tuple]]:
        codec = text_codec(content)
        return lambda texts: list(zip(*(codec.digest(text or "") for text in texts), strict=True))

    return map_texts(docs, make, ADDED, text, carry)
