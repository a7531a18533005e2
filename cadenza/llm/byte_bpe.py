"""Byte-level BPE by prefix tables: exact encoding, appends, edits and decoding."""

from __future__ import annotations

import base64
import re
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, words, numbers, symbols and white space, each with at most one leading space.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WIDE_GAP = re.compile(r" \s")

#: Words, prefixes and token pairs that a process remembers; each table starts anew beyond it.
REMEMBERED = 100_000


class Vocabulary:
    """Token ranks with the merges they imply, and the test whether two tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.width = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.width.values())
        self.ending = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.ending.add_word(token, rank)
        self.ending.make_automaton()
        self._halves: dict[str, list[str]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._prefixes: dict[str, int] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, data: str, least: int = 1) -> list[str]:
        """``data``, a character for each byte, merged pair by pair down to ``least`` parts: the lowest
        rank first, the leftmost among equals."""
        parts = list(data)
        while len(parts) > least:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that lie at one edge of ``token`` while it is merged, each with the rank of the
        merge that ends it."""
        edge, until = [], len(self.ranks)
        while True:
            edge.append((token, until))
            if len(token) == 1:
                return edge
            until = self.ranks[token]
            if token not in self._halves:
                self._halves[token] = self.merged(token, 2)
            token = self._halves[token][side]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two: no merge across their
        border comes before those that use up its sides."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        ranks, never, fits = self.ranks, len(self.ranks), True
        starts = self._edge(self.tokens[right].decode("latin-1"), 0)
        for x, x_until in self._edge(self.tokens[left].decode("latin-1"), 1):
            for y, y_until in starts:
                rank = ranks.get(x + y, never)
                if rank < x_until and rank <= y_until and rank < never:
                    fits = False
        self.pairs[left, right] = fits
        return fits

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; each piece of the split is encoded on its own.

        A space before anything but white space always opens a piece, so a text whose spaces are all
        of that sort is encoded word by word, and words are remembered.
        """
        if _WIDE_GAP.search(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        known = self._words
        return self._pieces(first) + list(chain.from_iterable(
            [known[w] if w in known else self._word(w) for w in words]))

    def _word(self, word: str) -> tuple[int, ...]:
        ids = tuple(self._pieces(" " + word))
        if len(word) <= 64:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            self._words[word] = ids
        return ids

    def _pieces(self, text: str) -> list[int]:
        ids = []
        for piece in _SPLIT.findall(text):
            data = piece if piece.isascii() else piece.encode().decode("latin-1")
            if len(data) > 64:
                ids += PrefixTable(self, piece.encode()).ids()
                continue
            found = []
            while data:
                token = self._prefixes.get(data)
                token = self._last(data) if token is None else token
                found.append(token)
                data = data[:-self.width[token]]
            ids += found[::-1]
        return ids

    def _last(self, prefix: str) -> int:
        """The last token of a short prefix. Words begin alike, so all share one table of prefixes."""
        token = self._prefixes.get(prefix)
        if token is None:
            for begin in range(len(prefix)):
                token = self.ranks.get(prefix[begin:])
                if token is not None:
                    if not begin:
                        break
                    before = self._last(prefix[:begin])
                    fits = self.pairs.get((before, token))
                    if fits or fits is None and self.adjacent(before, token):
                        break
            if len(self._prefixes) >= REMEMBERED:
                self._prefixes.clear()
            self._prefixes[prefix] = token
        return token

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTable:
    """The encoding of every prefix of a byte string, kept as the last token of each.

    A prefix has exactly one last token that its own remaining prefix can precede, so appending
    bytes adds entries and changes none, and an edit redoes only the entries behind its start.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, "", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        done, self.data = len(self.data), self.data + data.decode("latin-1")
        width, pairs, adjacent = self.vocabulary.width, self.vocabulary.pairs, self.vocabulary.adjacent
        last, behind = self.last, done + 1
        for end, token in self.vocabulary.ending.iter(self.data, max(0, behind - self.vocabulary.longest)):
            if end + 1 == behind:
                before = last[behind - width[token]]
                fits = before < 0 or pairs.get((before, token))
                if fits or fits is None and adjacent(before, token):
                    last.append(token)
                    behind += 1

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in place of bytes ``start`` to ``stop``."""
        rest = self.data[stop:].encode("latin-1")
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(data + rest)

    def ids(self) -> list[int]:
        end, found = len(self.data), []
        while end:
            found.append(self.last[end])
            end -= self.vocabulary.width[self.last[end]]
        return found[::-1]


@cache
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary.read(SparkFiles.get(name))


@cache
def _tokens(name: str) -> dict[int, bytes]:
    """Tokens by rank, all that decoding needs."""
    with open(SparkFiles.get(name), "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def _shipped(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file, a few hundred kilobytes, to every executor; its name there."""
    spark.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Token ids (``array<int>``) of a text column, null for a null text and empty for an empty one.

    ``ranks_path`` names a file of base64 tokens and ranks; special tokens are ordinary text.
    """
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = _vocabulary(name).encode
        # Arrays hold an id in 4 bytes, lists in 8 and more.
        return pa.array([np.array(encode(t.as_py()), np.int32) if t.is_valid else None for t in texts], pa.list_(pa.int32()))

    # Spark would put a deterministic function once more inside each Python function that reads its result.
    return ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes (``binary``) that a column of token ids stands for; null for null."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        token = _tokens(name).__getitem__
        return pa.array([b"".join(map(token, r.values.to_numpy().tolist())) if r.is_valid else None for r in rows], pa.binary())

    return data(ids)
