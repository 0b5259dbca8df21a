"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern that goes with the vocabulary files; white space is Unicode's.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_CACHED = 1 << 18  # pre-tokens remembered per Python worker, then it starts afresh
_SHORT = 64  # longest pre-token worth remembering, in characters
_GROUP = 1 << 20  # characters of text whose new pre-tokens are looked for together
_PORTION = 1 << 18  # bytes of new pre-tokens merged together
_ROWS = 1024  # rows handed back to Spark together


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a base64 token and its rank per line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}


class RankQueue:
    """Positions waiting to be merged, taken rank by rank, the lowest first.

    One bucket per rank. A bit tells which buckets have entries; over each
    256 of these bits stands one bit of the upper level, so the next rank is
    found by two find-first-set steps, however many entries wait.
    """

    def __init__(self, ranks: int) -> None:
        self.lower = [0] * ((ranks >> 8) + 1)
        self.upper = 0
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Make ``positions`` the bucket of a rank that has none."""
        self.buckets[rank] = positions
        high = rank >> 8
        self.lower[high] |= 1 << (rank & 255)
        self.upper |= 1 << high

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions from left to right; (-1, []) when nothing waits."""
        upper = self.upper
        if not upper:
            return -1, []
        high = (upper & -upper).bit_length() - 1
        word = self.lower[high]
        lowest = word & -word
        self.lower[high] = word = word ^ lowest
        if not word:
            self.upper = upper ^ (1 << high)
        rank = high << 8 | lowest.bit_length() - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class Encoder:
    """Encodes texts with one vocabulary; meant to live as long as a Python worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # Ranks of all single bytes and of all pairs of bytes; -1: no such token.
        self.bytes = np.array([ranks[bytes([a])] for a in range(256)])
        self.pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])
        self.queue = RankQueue(len(self.tokens))
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token: merge the lowest-ranked neighbours until none is left.

        All pre-tokens share one queue, but no merge crosses from one to the
        next, so each sees its own merges in its own order.
        """
        text = b"".join(pieces)
        n, ends = len(text), np.cumsum([len(piece) for piece in pieces])
        codes = np.frombuffer(text, np.uint8).astype(np.int64)
        # Token i reaches from i to after[i]; waiting[i] is the rank of merging it with the next.
        first = np.full(n, -1)
        first[:-1] = self.pairs[codes[:-1] << 8 | codes[1:]]
        first[ends - 1] = -1
        links = np.arange(-1, n)
        links[ends] = links[0] = -1  # nothing stands before a pre-token's first byte
        tokens, waiting, before, after = self.bytes[codes].tolist(), first.tolist(), links.tolist(), list(range(1, n + 1))
        queue, buckets, rank_of = self.queue, self.queue.buckets, self.ranks.get
        order = np.argsort(first, kind="stable")
        found, starts = np.unique(first[order], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(order, starts[1:])):
            if rank >= 0:
                queue.open(rank, positions.tolist())
        while True:
            rank, positions = queue.take()
            if rank < 0:
                break
            for at, i in enumerate(positions):
                if waiting[i] != rank:
                    continue  # one of the two tokens has merged since
                middle = after[i]
                after[i] = end = after[middle]
                tokens[i], tokens[middle] = rank, -1
                waiting[middle] = right = left = -1
                if before[end] >= 0:
                    before[end] = i
                    right = rank_of(text[i:after[end]], -1)
                    if right in buckets:
                        buckets[right].append(i)
                    elif right >= 0:
                        queue.open(right, [i])
                waiting[i] = right
                previous = before[i]
                if previous >= 0:
                    waiting[previous] = left = rank_of(text[previous:end], -1)
                    if left in buckets:
                        buckets[left].append(previous)
                    elif left >= 0:
                        queue.open(left, [previous])
                if 0 <= right < rank or 0 <= left < rank:
                    # A lower rank has turned up and goes before the rest of this bucket.
                    if at + 1 < len(positions):
                        queue.open(rank, positions[at + 1:])
                    break
        merged = np.array(tokens)
        alive = merged >= 0
        packed, cuts = merged[alive].astype("<u4").tobytes(), [0, *(np.cumsum(alive)[ends - 1] * 4).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pre-tokens, in portions of bounded size unless one alone is longer."""
        known, names, portion, size = self.known, [], [], 0
        for piece in pieces:
            data = piece.encode("utf-8")
            rank = self.ranks.get(data)
            if rank is not None:
                known[piece] = rank.to_bytes(4, "little")
                continue
            names.append(piece)
            portion.append(data)
            size += len(data)
            if size >= _PORTION:
                known.update(zip(names, self.merge(portion)))
                names, portion, size = [], [], 0
        if portion:
            known.update(zip(names, self.merge(portion)))

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known, pieces = self.known, list(map(self.split, texts))
        if len(known) >= _CACHED:
            known.clear()
        new = set().union(*pieces).difference(known)
        self._learn(new)
        ids = [b"".join(map(known.__getitem__, row)) for row in pieces]
        for piece in new:
            if len(piece) > _SHORT:
                del known[piece]
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes | None]:
        """Each text's token ids as little-endian unsigned 32-bit integers; None stays None.

        Texts are taken in groups of about a million characters, whose new
        pre-tokens are merged together.
        """
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= _GROUP:
                yield from self._encode_nullable(group)
                group, size = [], 0
        yield from self._encode_nullable(group)

    def _encode_nullable(self, group: list[str | None]) -> Iterator[bytes | None]:
        ids = iter(self._encode_group([text for text in group if text is not None]))
        return (None if text is None else next(ids) for text in group)

    def decode(self, rows: Iterable[bytes | None]) -> Iterator[bytes | None]:
        """The bytes that each row of packed token ids stands for."""
        token = self.tokens.__getitem__
        return (None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in rows)


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> Encoder:
    return Encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())})


def _mapped(rows: DataFrame, column: str, into: str, vocabulary: str, method: str) -> DataFrame:
    """Add binary column ``into``: an `Encoder` method applied to ``column``, which it may replace."""
    # Under a megabyte for 50,000 tokens; executors need not reach the file.
    lines = rows.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())
    if into != column:
        rows = rows.drop(into)
    place = rows.columns.index(column)
    kept = [i for i in range(len(rows.columns)) if i != place or into != column]
    fields = [rows.schema.fields[i] for i in kept]
    names = [*[field.name for field in fields], into]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(_encoder(lines.value), method)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                values = pa.array(work(x.as_py() for x in part.column(place)), pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], values], names)

    return rows.mapInArrow(apply, StructType([*fields, StructField(into, BinaryType())]))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian uint32.

    ``vocabulary`` is the path of a rank file that the driver can read. A null
    text gives null ids, an empty one no ids. An existing column ``into`` is
    replaced, the text itself too if it has that name; all others are kept.
    """
    return _mapped(docs, text, into, vocabulary, "encode")


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for (UTF-8 for whole texts)."""
    return _mapped(rows, ids, into, vocabulary, "decode")
