"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The encoder reads a text piece byte by byte. Its nondeterministic form guesses
where the current token began; a guess survives while the bytes since then are
the start of a vocabulary entry. A new token may end only where the merges keep
it apart from the token before it, so exactly one tokenisation fits each prefix.
Sets of surviving guesses are the states of the deterministic transducer. They
are built when first reached, and a token is emitted as soon as all guesses
agree on it.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm.text import map_batches

# How the vocabulary's texts are split before merging; it belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = -1


class Transducer:
    """Turns bytes into token ids; states and moves are added on first use."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000) -> None:
        self.ranks = ranks
        self.max_states = max_states
        self._children: dict[int, int] = {}  # by node and byte
        self._token = [NONE]
        self._inner: set[int] = set()
        self._bytes = {i: token for token, i in ranks.items()}
        for token, i in ranks.items():
            node = 0
            for byte in token:
                child = self._children.get(node << 8 | byte)
                if child is None:
                    child = self._children[node << 8 | byte] = len(self._token)
                    self._token.append(NONE)
                    self._inner.add(node)
                node = child
            self._token[node] = i
        self.edges = cache(self._edges)
        self._reset()

    def _reset(self) -> None:
        # a guess: (token before it, place in the vocabulary's prefix tree, ids not yet emitted)
        self._states = [((NONE, 0, ()),)]
        self._index = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """The parts at a token's left and right edge while it is merged, each with the rank that ends it.

        None if plain merging, lowest rank first, does not lead to the token.
        """
        rank, none, whole = self.ranks.get, len(self.ranks), self._bytes[token]
        parts = [whole[i:i + 1] for i in range(len(whole))]
        left, right = [], []
        while len(parts) > 1:
            pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == none:
                return None
            i = pairs.index(lowest)
            if i == 0:
                left.append((parts[0], lowest))
            if i == len(pairs) - 1:
                right.append((parts[-1], lowest))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (whole, none)], [*right, (whole, none)]

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes gives just these two tokens.

        It does unless a merge across their border comes before those that
        replace the parts beside the border.
        """
        after = self.edges(right)
        if left == NONE or after is None:
            return after is not None
        rank, none = self.ranks.get, len(self.ranks)
        before, after = iter(self.edges(left)[1]), iter(after[0])
        (a, a_ends), (b, b_ends) = next(before), next(after)
        while True:
            across = rank(a + b, none)
            if across < a_ends and across <= b_ends and across != none:
                return False
            if a_ends == b_ends == none:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(before)
            else:
                b, b_ends = next(after)

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        guesses, ended = [], None
        for last, node, out in self._states[state]:
            child = self._children.get(node << 8 | byte)
            if child is None:
                continue
            token = self._token[child]
            if token != NONE and ended is None and self.apart(last, token):
                ended = (token, 0, (*out, token))
            if child in self._inner:
                guesses.append((last, child, out))
        guesses.append(ended)  # the guess that a token starts next always comes last
        shared = 0
        for ids in zip(*[out for _, _, out in guesses]):
            if ids.count(ids[0]) < len(ids):
                break
            shared += 1
        emitted = ended[2][:shared]
        target = tuple([(last, node, out[shared:]) for last, node, out in guesses]) if shared else tuple(guesses)
        at = self._index.get(target)
        if at is None:
            at = self._index[target] = len(self._states)
            self._states.append(target)
        self._moves[state << 8 | byte] = at, emitted
        return at, emitted

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; a piece that is a vocabulary entry is that entry."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._states) > self.max_states:
            self._reset()
        moves, state, ids = self._moves, 0, []
        for byte in piece:
            move = moves.get(state << 8 | byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                ids += move[1]
        ids += self._states[state][-1][2]
        return ids


class PieceIds(dict):
    """Encoded pieces of recent texts as the bytes of 32-bit integers."""

    def __init__(self, transducer: Transducer, limit: int = 1_000_000) -> None:
        self._transducer = transducer
        self._limit = limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        self[piece] = ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoder(path: str) -> PieceIds:
    return PieceIds(Transducer(read_ranks(path)))


@cache
def _vocabulary(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return doc_id and ``ids`` (array of int) per row of ``docs``.

    Null and empty texts have no ids. Rows with null or repeated doc_ids are
    encoded like any other; columns other than doc_id and text are not read.
    """
    path = ranks or default_ranks()

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, split = _encoder(path).__getitem__, regex.compile(pattern).findall
        packed = [b"".join(map(pieces, split(text or ""))) for text in batch.column("text").to_pylist()]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, "doc_id long, ids array<int>")


class TextStream:
    """Decodes ids as they arrive; holds back the bytes of an unfinished character."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self._token = vocabulary.__getitem__
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        return self._state.decode(b"".join(map(self._token, ids)))

    def finish(self) -> str:
        return self._state.decode(b"", final=True)


def decode_ids(encoded: DataFrame, ranks: str | None = None, chunk: int = 4096) -> DataFrame:
    """Return doc_id, ids and the decoded ``text``; null ids decode to the empty text."""
    path = ranks or default_ranks()

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, column = [], batch.column("ids")
        for row in column:
            ids = row.values.to_numpy().tolist() if row.is_valid else []
            stream = TextStream(_vocabulary(path))
            texts.append("".join([stream.feed(ids[i:i + chunk]) for i in range(0, len(ids), chunk)])
                         + stream.finish())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(texts, pa.string())],
                                          ["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string")
