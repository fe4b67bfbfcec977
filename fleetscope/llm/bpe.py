"""Byte-level BPE: encode texts to token ids with a published vocabulary, and decode them.

A piece of text is merged with a segment tree over its byte positions.  A leaf holds the rank of
the pair that starts there, the root the leftmost pair of lowest rank; a merge rewrites the leaves
of the merged position and its live neighbours and repairs their paths to the root.  Short pieces
of like length advance together, one merge of each at a time, in numpy; long ones go one by one.
Pieces repeat a lot, so each task remembers the ids of those it has met.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetscope.llm.common import with_columns

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for texts in Latin-1, spelled out in ranges for the faster standard module.
_LETTER, _NUMBER, _SPACE = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN1_SPLIT = (f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000
#: Pieces of more bytes are merged one by one.
LONG = 62
#: Short pieces merged together; their trees fit a core's cache.
TOGETHER = 2000
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes with one vocabulary; each Python worker builds its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.split_latin1 = re.compile(LATIN1_SPLIT).findall
        self.seen: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs or [(-1, -1)], dtype=np.int64).T.copy()

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens make, -1 where they make none or one is missing (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge_together(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed ids of pieces of 1 to ``size - 2`` bytes; ``size`` is a power of two.

        Positions count from 1; a token id of -1 stands at both ends and where a token was merged
        into the one on its left.
        """
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        padded = np.frombuffer(b"".join(x.ljust(size, b"\0") for x in pieces), dtype=np.uint8).reshape(count, size)
        token = np.full((count, size), -1, dtype=np.int64)
        token[:, 1:] = np.where(np.arange(size - 1) < lengths[:, None], self.byte_ids[padded[:, :-1]], -1)
        ends = np.tile(np.arange(1, size + 1), (count, 1))
        starts = np.tile(np.arange(-1, size - 1), (count, 1))
        tree = np.full((count, 2 * size), _NONE, dtype=np.int64)

        def node(rank, position):
            return np.where(rank < 0, _NONE, rank * size + position)

        tree[:, size:-1] = node(self._pair(token[:, :-1], token[:, 1:]), np.arange(size - 1))
        for i in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1], out=tree[:, i])
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] != _NONE]):
            best = tree[rows, 1]
            at, merged = best % size, best // size
            middle = ends[rows, at]
            stop, before = ends[rows, middle], starts[rows, at]
            token[rows, at], token[rows, middle] = merged, -1
            ends[rows, at], starts[rows, stop] = stop, at
            tree[rows, size + middle] = _NONE
            tree[rows, size + at] = node(self._pair(merged, token[rows, stop]), at)
            tree[rows, size + before] = node(self._pair(token[rows, before], merged), before)
            for leaf in (middle, at, before):
                i = (size + leaf) >> 1
                while i[0]:  # all leaves are equally deep
                    tree[rows, i] = np.minimum(tree[rows, 2 * i], tree[rows, 2 * i + 1])
                    i >>= 1
        live = token >= 0
        packed = token[live].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(live.sum(axis=1))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank = self.ranks.get
        n = len(piece)
        if n < 2:
            return [rank(piece)]
        size = 1 << (n - 2).bit_length()
        # A node is rank * size + position, so that the smaller node is the leftmost of equal ranks.
        tree = [_NONE] * (2 * size)
        for i in range(n - 1):
            r = rank(piece[i:i + 2])
            if r is not None:
                tree[size + i] = r * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        end = list(range(1, n + 1))  # end[i]: where the token that starts at i stops
        start = list(range(-1, n))  # start[i]: where the token that stops at i starts
        while (best := tree[1]) != _NONE:
            at = best % size
            middle = end[at]
            stop = end[middle]
            end[at], start[stop] = stop, at
            changed = [(at, at, end[stop] if stop < n else 0)]
            if middle < n - 1:
                changed.append((middle, 0, 0))
            if at:
                changed.append((start[at], start[at], stop))
            for leaf, low, high in changed:
                r = rank(piece[low:high]) if high else None
                value = _NONE if r is None else r * size + leaf
                i = size + leaf
                while tree[i] != value:
                    tree[i] = value
                    if i == 1:
                        break
                    other = tree[i ^ 1]
                    value = value if value < other else other
                    i >>= 1
        out, at = [], 0
        while at < n:
            out.append(rank(piece[at:end[at]]))
            at = end[at]
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces."""
        waiting: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            if whole is not None:
                self.seen[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONG:
                self.seen[piece] = np.array(self.merge(data), dtype="<u4").tobytes()
            else:
                waiting.setdefault(1 << (len(data) + 1).bit_length(), []).append((piece, data))
        for size, group in waiting.items():
            for i in range(0, len(group), TOGETHER):
                names, data = zip(*group[i:i + TOGETHER])
                self.seen.update(zip(names, self.merge_together(data, size)))

    def pieces(self, text: str | None) -> list[str]:
        if not text:
            return []
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split(text)
        return self.split_latin1(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        pieces = list(map(self.pieces, texts))
        self._learn(set().union(*pieces).difference(self.seen))
        return [b"".join(map(self.seen.__getitem__, x)) for x in pieces]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


_ENCODERS: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """The worker's encoder for a broadcast vocabulary, kept between tasks."""
    if ranks.value_id not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[ranks.value_id] = Encoder(ranks.table())
    return _ENCODERS[ranks.value_id]


class _Vocabulary:
    """A broadcast vocabulary and the number that names it on the workers."""

    def __init__(self, df: DataFrame, path: str):
        ranks = read_ranks(path)
        self.value_id = hash(frozenset(ranks.items()))
        self.table = _Broadcast(df.sparkSession.sparkContext.broadcast(ranks))


class _Broadcast:
    def __init__(self, variable):
        self.variable = variable

    def __call__(self) -> dict[bytes, int]:
        return self.variable.value


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    The driver reads the vocabulary and broadcasts it (under 1 MB for 50,000 tokens).  Null and
    empty texts have no tokens.  Special tokens are treated as ordinary text.
    """
    vocabulary = _Vocabulary(df, ranks_path)

    def run(texts):
        encoder = _encoder(vocabulary)
        return [encoder.encode(texts)]

    return with_columns(df, text, run, [T.StructField(ids, T.BinaryType())])


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that packed token ids stand for; null ids decode to no bytes."""
    vocabulary = _Vocabulary(df, ranks_path)

    def run(rows):
        encoder = _encoder(vocabulary)
        return [[encoder.decode(x) for x in rows]]

    return with_columns(df, ids, run, [T.StructField(decoded, T.BinaryType())])
