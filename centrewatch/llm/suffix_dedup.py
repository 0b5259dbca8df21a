"""Removing passages that earlier documents already hold, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.suffix_array import suffix_array
from centrewatch.session import materialize

MATCH = 50  # bytes of a string that counts as repeated
GRAM = 8  # bytes of an anchor
_SPAN = MATCH - GRAM + 1  # anchors within one string
_PIECE = 8  # strings whose anchors lie so close together are compared at once
_SHARED = MATCH + 1 - _PIECE  # bytes around the anchor that all such strings have in common if they're equal
BIN_BYTES = 4 << 20  # text per bin, on average
_BLOCK = 1 << 20  # bytes searched at a time
_FLUSH = 16 << 20  # bytes of text per set of packed bins
_PORTION = 1 << 16  # bytes per suffix array, unless runs that have to be compared are longer
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number (no copy)."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", buffer=data, strides=(1,))


def _mixed(*values: np.ndarray) -> np.ndarray:
    h = np.zeros_like(values[0])
    for value in values:
        h = (h ^ value) * _MIX
        h ^= h >> np.uint64(29)
    return h


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of `MATCH` bytes of ``data`` into runs with a common anchor.

    A string's anchor is its eight-byte piece with the lowest hash, the last
    one if several are lowest, so equal strings have it at the same offset.
    Returns each run's first start, number of starts and anchor position.
    ``ends`` are the ends of the texts in ``data``; no string crosses them.
    """
    h = (_mixed(_words(data)) & ~_PLACE) | (_PLACE - np.arange(len(data) - 7, dtype=np.uint64))
    width = 1
    while 2 * width <= _SPAN:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    h = np.minimum(h[:len(h) - (_SPAN - width)], h[_SPAN - width:])
    valid = np.ones(len(h), bool)
    for end in ends[:-1]:
        valid[max(end - MATCH + 1, 0):end] = False
    starts = np.flatnonzero(valid)
    anchors = (_PLACE - (h[starts] & _PLACE)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), anchors[first]


def _string_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    last = lengths - 8
    return _mixed(lengths.astype(np.uint64), *[words[starts + np.minimum(at, last)] for at in range(0, 2 * MATCH, 8)])


_FIELDS = (("doc", np.int64), ("start", np.int64), ("count", np.uint8), ("offset", np.uint8))


class _Bins:
    """Runs waiting to be sent to their bins."""

    def __init__(self, n_bins: int) -> None:
        self.n_bins, self.size = n_bins, 0
        # Only bins that have runs, so the work doesn't grow with the number of bins.
        self.parts: dict[int, list[tuple[dict[str, np.ndarray], np.ndarray]]] = {}

    def add(self, texts: list[tuple[int, int, bytes]]) -> None:
        data = np.frombuffer(b"".join(t for _, _, t in texts), np.uint8)
        ends = np.cumsum([len(t) for _, _, t in texts])
        start, count, anchor = anchored_runs(data, ends)
        text = np.searchsorted(ends, start, side="right")
        doc = np.array([d for d, _, _ in texts])[text]
        at = start + (np.array([base for _, base, _ in texts]) - np.concatenate(([0], ends[:-1])))[text]
        words, length = _words(data), count + MATCH - 1
        bins = (_mixed(words[anchor]) >> np.uint64(20)) % np.uint64(self.n_bins)
        # Of equal runs only the first document's has to be compared with other
        # texts; the others are covered by it, and so need no bytes and any bin.
        same = _string_hashes(words, start, length)
        order = np.lexsort((doc, same))
        new = np.concatenate(([True], np.diff(same[order]) != 0)) if len(order) else np.zeros(0, bool)
        lowest = np.empty_like(doc)
        lowest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else doc
        covered = doc > lowest
        length = np.where(covered, 0, length)
        bins = np.where(covered, _mixed(doc.astype(np.uint64)) % np.uint64(self.n_bins), bins).astype(np.int64)
        order = np.argsort(bins, kind="stable")
        length, start = length[order], start[order]
        before = np.cumsum(length) - length
        gathered = data[np.arange(length.sum()) + np.repeat(start - before, length)]
        values = {"doc": doc[order], "start": at[order], "count": count[order],
                  "offset": np.where(covered[order], 255, anchor[order] - start)}
        names, first = np.unique(bins[order], return_index=True)
        byte = np.append(before, length.sum())
        for name, i, j in zip(names.tolist(), first, np.append(first[1:], len(bins))):
            self.parts.setdefault(name, []).append(({k: v[i:j] for k, v in values.items()}, gathered[byte[i]:byte[j]]))
        self.size += len(data)

    def flush(self) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        names, packed = [], []
        for name, parts in sorted(self.parts.items()):
            n = sum(len(values["doc"]) for values, _ in parts)
            columns = [np.concatenate([values[field] for values, _ in parts]).astype(kind).tobytes() for field, kind in _FIELDS]
            names.append(name)
            packed.append(pack(b"".join([n.to_bytes(8, "little"), *columns, *[text.tobytes() for _, text in parts]])))
        self.size, self.parts = 0, {}
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(packed, pa.binary())], ["bin", "runs"])


def _unpacked(blob: bytes) -> tuple[dict[str, np.ndarray], np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    n, at, values = int.from_bytes(raw[:8], "little"), 8, {}
    for name, kind in _FIELDS:
        values[name] = np.frombuffer(raw, kind, n, at).astype(np.int64)
        at += n * np.dtype(kind).itemsize
    return values, np.frombuffer(raw, np.uint8, offset=at)


def _slices(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each slice, one slice after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _first_holders(text: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each of ``starts``, the smallest document that holds the `MATCH` bytes of ``text`` from there.

    ``docs`` tells the document of each start. The suffix array brings equal
    strings side by side.
    """
    which = np.full(len(text), -1)
    which[starts] = np.arange(len(starts))
    order = which[np.array(suffix_array(text.tobytes()))]
    order = order[order >= 0]
    words, at = _words(text), starts[order]
    new = np.ones(len(order), bool)
    new[1:] = False
    for i in (*range(0, MATCH - 8, 8), MATCH - 8):
        here = words[at + i]
        new[1:] |= here[1:] != here[:-1]
    first = np.flatnonzero(new)
    holders = np.empty_like(docs)
    holders[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
    return holders


def _covered(values: dict[str, np.ndarray], data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(documents, first bytes, end bytes) that earlier documents hold too, among a bin's runs."""
    local = values["offset"] == 255
    yield tuple(a[local] for a in (values["doc"], values["start"], values["start"] + values["count"] + MATCH - 1))
    doc, at, count, offset = (values[name][~local] for name, _ in _FIELDS)
    length = count + MATCH - 1
    start = np.cumsum(length) - length
    words = _words(data)
    if not len(doc):
        return
    # Strings with their anchor at offset near to near + _PIECE - 1 all hold the
    # _SHARED bytes from near before the anchor on; only runs that agree there
    # can have such a string in common.
    for near in range(0, _SPAN, _PIECE):
        skip = np.maximum(offset - min(near + _PIECE, _SPAN) + 1, 0)
        some = np.minimum(offset - near + 1, count) - skip
        rows = np.flatnonzero(some > 0)
        if not len(rows):
            continue
        own, place, starts, size = start + skip, at + skip, some, some + MATCH - 1
        same = np.zeros(len(doc), np.uint64)
        same[rows] = _string_hashes(words, own[rows], size[rows])
        base = (start + offset)[rows] - near
        key = _mixed(*[words[base + i] for i in (*range(0, _SHARED - 8, 8), _SHARED - 8)])
        order = np.lexsort((doc[rows], key))
        rows, key = rows[order], key[order]
        edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        stop = np.append(edge[1:], len(rows))
        low, high = doc[rows[edge]], doc[rows[stop - 1]]
        alike = np.minimum.reduceat(same[rows], edge) == np.maximum.reduceat(same[rows], edge)
        whole = np.repeat(alike, stop - edge) & (doc[rows] > np.repeat(low, stop - edge))
        found = rows[whole]
        yield doc[found], place[found], place[found] + size[found]
        # The other groups' strings go through suffix arrays, whole groups together.
        group = np.repeat(np.arange(len(edge)), stop - edge)
        some_left = np.repeat(~alike & (low < high), stop - edge)
        members, group = rows[some_left], group[some_left]
        order = np.lexsort((doc[members], same[members], group))
        members, group = members[order], group[order]
        new = np.ones(len(members), bool)
        new[1:] = (group[1:] != group[:-1]) | (same[members][1:] != same[members][:-1])
        filled = np.cumsum(np.bincount(group, new * size[members])) if len(members) else np.zeros(0)
        portion = (filled // _PORTION)[group]
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(members)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield _repeats(data, members[a:b], new[a:b], doc, own, place, starts)


def _repeats(data: np.ndarray, members: np.ndarray, new: np.ndarray, doc: np.ndarray, own: np.ndarray,
             place: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`_covered` for some runs, sorted so that equal ones follow a ``new`` one, that of their first document."""
    firsts = members[new]
    size = starts[firsts] + MATCH - 1
    begin = np.cumsum(size) - size
    at = _slices(begin, starts[firsts])
    text = data[_slices(own[firsts], size)]
    holders = np.empty(len(text), np.int64)
    holders[at] = _first_holders(text, at, np.repeat(doc[firsts], starts[firsts]))
    number = starts[members]
    hit = holders[_slices(begin[np.cumsum(new) - 1], number)] < np.repeat(doc[members], number)
    member, start = np.repeat(members, number)[hit], _slices(place[members], number)[hit]
    apart = np.ones(len(start) + 1, bool)
    apart[1:-1] = (member[1:] != member[:-1]) | (start[1:] != start[:-1] + 1)
    return doc[member[apart[:-1]]], start[apart[:-1]], start[apart[1:]] + MATCH


def _joined(doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same byte ranges with each document's overlapping and touching ones made one."""
    if not len(doc):
        return doc, first, end
    order = np.lexsort((first, doc))
    doc, first, end = doc[order], first[order], end[order]
    # Documents are laid one after the other, so that no range reaches into the next.
    shift = np.cumsum(np.concatenate(([False], doc[1:] != doc[:-1]))) * (end.max() + 1)
    new = np.ones(len(doc), bool)
    new[1:] = (first + shift)[1:] > np.maximum.accumulate(end + shift)[:-1]
    at = np.flatnonzero(new)
    return doc[at], first[at], np.maximum.reduceat(end, at)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, first, end): byte ranges held by a document with a smaller key as well.

    Ranges are unions of strings of `MATCH` bytes and may overlap. Strings
    travel in runs with a common anchor to the anchor's bin; there, runs that
    also share the bytes beside it are compared by a suffix array, whose
    neighbours show equal strings and their first document. Equal runs are
    settled before they travel, so that a passage in a third of all documents
    doesn't fill its bin.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_bins = max(8, size // BIN_BYTES)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, waiting, size = _Bins(n_bins), [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = (value.as_py() or "").encode("utf-8", "surrogatepass")
                for base in range(0, len(content) - MATCH + 1, _BLOCK):
                    part = content[base:base + _BLOCK + MATCH - 1]
                    waiting.append((doc, base, part))
                    size += len(part)
                    if size >= _BLOCK:
                        bins.add(waiting)
                        waiting, size = [], 0
                        if bins.size >= _FLUSH:
                            yield from bins.flush()
        if waiting:
            bins.add(waiting)
        yield from bins.flush()

    def resolved(table: pa.Table) -> pa.Table:
        parts = [_unpacked(blob.as_py()) for blob in table.column("runs")]
        values = {name: np.concatenate([v[name] for v, _ in parts]) for name, _ in _FIELDS}
        found = zip(*_covered(values, np.concatenate([d for _, d in parts])))
        ranges = _joined(*map(np.concatenate, found))
        return pa.table([pa.array(column, pa.int64()) for column in ranges], ["id", "first", "end"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(packed, "bin int, runs binary")
            .groupBy("bin").applyInArrow(resolved, "id long, first long, end long"))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_bytes, spans, kept.

    ``spans`` are the removed byte ranges (first, end), in order and apart;
    ``kept`` the remaining bytes joined together (binary, since a cut may fall
    inside a character). A byte goes if a string of `MATCH` bytes that covers
    it also starts in a document with a smaller key. Null texts count as
    empty; texts shorter than `MATCH` are never cut. Keys are unique integers.
    """
    ranges = materialize(repeated_passages(docs, key, text).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("ranges")), "suffix_dedup")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, spans, kept = batch.column(0), [], [], []
            for value, found in zip(batch.column(1), batch.column(2)):
                content = (value.as_py() or "").encode("utf-8", "surrogatepass")
                removed: list[list[int]] = []
                if found.is_valid:
                    inner = found.values
                    for first, end in zip(inner.field(0).to_pylist(), inner.field(1).to_pylist()):
                        if removed and first <= removed[-1][1]:
                            removed[-1][1] = max(removed[-1][1], end)
                        else:
                            removed.append([first, end])
                edges = [0, *[x for span in removed for x in span], len(content)]
                sizes.append(len(content))
                spans.append([{"first": a, "end": b} for a, b in removed])
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text)).join(ranges, "id", "left")
            .mapInArrow(cut, "id long, n_bytes long, spans array<struct<first:long,end:long>>, kept binary")
            .withColumnRenamed("id", key))
