"""Joining documents whose sets of word n-grams overlap, by a blocked sparse matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import join_groups, running_totals
from centrewatch.operators.components import connected_components
from centrewatch.session import materialize, sized_broadcast

# A block of the matrix holds documents up to this weight: their n-grams, and
# so many more for each document.
BLOCK_WEIGHT = 200_000
_DOCUMENT_WEIGHT = 256
_COLUMNS = 2048  # n-grams multiplied at a time
_SHARES = 4  # n-grams are counted in so many steps
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``length`` words.

    A-Z count as lower case, words end at ASCII white space. A text with fewer
    words is one run, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = (runs ^ hashed[i:i + len(runs)]) * _MIX[i % len(_MIX)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def shingle_sets(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """(id, n, digest, shingles) of every document; equal sets have equal digests."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(t.as_py(), length) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["id", "n", "digest", "shingles"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(
        hashed, "id long, n long, digest binary, shingles array<long>")


def _within(overlap: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes are similar if they share ``overlap``."""
    return 100 * overlap >= percent * (sizes[:, None] + others[None, :] - overlap)


def block_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` are similar to which of ``right``: the product of their incidence matrices.

    Shared n-grams are added up a few columns at a time. A pair stays in play
    only while what its sizes still allow can make it similar; when none is
    left, the other columns are not multiplied.
    """
    sizes, others = (np.array([len(s) for s in side], np.int64) for side in (left, right))
    columns, frequency = np.unique(np.concatenate([*left, *right]), return_counts=True)
    columns = columns[frequency > 1]
    # Of each set only what another one has can be shared.
    rows = []
    for side in (left, right):
        doc = np.repeat(np.arange(len(side)), [len(s) for s in side])
        entry = np.concatenate(side)
        at = np.minimum(np.searchsorted(columns, entry), max(len(columns) - 1, 0))
        real = columns[at] == entry if len(columns) else np.zeros(len(entry), bool)
        order = np.argsort(at[real], kind="stable")
        rows.append((doc[real][order], at[real][order], np.bincount(doc[real], minlength=len(side))))
    (doc_l, at_l, rest_l), (doc_r, at_r, rest_r) = rows
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(columns), _COLUMNS):
        if not _within(overlap + np.minimum(rest_l[:, None], rest_r[None, :]), sizes, others, percent).any():
            return np.zeros(overlap.shape, bool)
        parts = []
        for doc, at, rest in ((doc_l, at_l, rest_l), (doc_r, at_r, rest_r)):
            some = slice(*np.searchsorted(at, [start, start + _COLUMNS]))
            part = np.zeros((len(rest), min(_COLUMNS, len(columns) - start)), np.float32)
            part[doc[some], at[some] - start] = 1
            rest -= np.bincount(doc[some], minlength=len(rest))
            parts.append(part)
        overlap += (parts[0] @ parts[1].T).astype(np.int64)
    return _within(overlap, sizes, others, percent)


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Fewest links that reach what a symmetric matrix of links reaches."""
    open_ = np.ones(len(linked), bool)
    for first in range(len(linked)):
        front = [first] if open_[first] else []
        open_[first] = False
        while front:
            node = front.pop()
            found = np.flatnonzero(linked[node] & open_)
            open_[found] = False
            front.extend(found)
            yield from ((first, int(other)) for other in found)


def _candidates(docs: DataFrame, groups: DataFrame, length: int, percent: int, key: str, text: str) -> DataFrame:
    """(id, n, shingles) of one document per set that might be similar to another one.

    An n-gram that no other document has can't be shared, so a document with
    many of them is settled by counting. The n-grams are counted a share at a
    time, each only over the documents that the shares before left open: a
    settled document is similar to none, so what only it shares doesn't matter.
    """
    open_ = groups.select(F.col("first").alias("id"), "n", F.lit(0).cast("long").alias("alone"))
    for share in range(_SHARES):
        grams = shingle_sets(docs, length, key, text).select("id", F.explode("shingles").alias("gram")).where(
            F.pmod("gram", F.lit(_SHARES)) == share)
        found = (grams.groupBy("gram").agg(F.count("*").alias("documents"), F.min("id").alias("id")).where("documents = 1")
                 .groupBy("id").agg(F.count("*").alias("more")))
        open_ = open_.join(found, "id", "left").select(
            "id", "n", (F.col("alone") + F.coalesce("more", F.lit(0))).alias("alone"))
        open_ = materialize(open_.where(100 * (F.col("n") - F.col("alone")) >= percent * F.col("n")), "jaccard")
        docs = materialize(docs.join(sized_broadcast(open_.select(F.col("id").alias(key))), key, "left_semi"), "jaccard")
    return materialize(shingle_sets(docs, length, key, text).drop("digest"), "jaccard")


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, cluster): similar sets are in one cluster; a set alone in its own is left out.

    Of two similar sets each shares ``percent`` of its n-grams, so among the
    others and one more, in any order, both have an n-gram in common. In the
    order from rare to frequent few sets meet by chance.
    """
    grams = materialize(sets.select("id", "n", F.explode("shingles").alias("gram")), "jaccard")
    frequency = materialize(grams.groupBy("gram").agg(F.count("*").alias("documents")).where("documents > 1"), "jaccard")
    shared = join_groups(grams, frequency, ["gram"], "documents").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("documents", "gram"))).alias("grams"))
    needed = F.ceil(F.col("n") * percent / 100)
    spare = (F.size("grams") - needed + 1).cast("int")
    first = materialize(shared.where(spare > 0).select("id", "n", F.explode(F.slice("grams", F.lit(1), spare)["gram"]).alias("gram")), "jaccard")
    columns = materialize(first.groupBy("gram").agg(F.min("id").alias("low"), F.count("*").alias("size")).where("size > 1"), "jaccard")
    links = join_groups(first, columns, ["gram"], "size").select(F.col("id").alias("a"), F.col("low").alias("b"))
    roots = connected_components(links)
    return first.select("id", "n").distinct().join(roots.select(F.col("node").alias("id"), F.col("root").alias("cluster")), "id")


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that reach from each set all sets similar to it.

    A cluster's sets are cut into blocks in order of size, and each two blocks
    whose sizes allow it are multiplied in a task of their own.
    """
    weight = F.col("n") + _DOCUMENT_WEIGHT
    placed = running_totals(clusters, [F.col("cluster"), F.col("n"), F.col("id")], weight, "start")
    placed = materialize(placed, "jaccard")
    whole = placed.groupBy("cluster").agg(F.min("start").alias("first"), F.count("*").alias("size"))
    block = F.floor((F.col("start") - F.col("first")) / BLOCK_WEIGHT)
    placed = materialize(join_groups(placed, materialize(whole, "jaccard"), ["cluster"], "size").select("id", "n", "cluster", block.alias("block")), "jaccard")

    blocks = materialize(placed.groupBy("cluster", "block").agg(F.min("n").alias("least"), F.max("n").alias("most")), "jaccard")
    larger = blocks.select("cluster", F.col("block").alias("high"), F.col("least").alias("high_least"))
    pairs = blocks.withColumnRenamed("block", "low").join(larger, "cluster").where(
        (F.col("low") <= F.col("high")) & (percent * F.col("high_least") <= 100 * F.col("most")))
    sides = pairs.select("cluster", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    rows = sides.join(placed, ["cluster", "block"]).join(sets.select("id", "shingles"), "id")

    def linked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        content = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        cut = int((table["block"].to_numpy() == key[1].as_py()).sum())
        links = np.zeros((len(ids), len(ids)), bool)
        if key[1] == key[2]:
            links[:] = block_links(content, content, percent)
        elif 0 < cut < len(ids):
            links[:cut, cut:] = block_links(content[:cut], content[cut:], percent)
            links |= links.T
        found = np.array(list(spanning_links(links)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return rows.select("cluster", "low", "high", "block", "id", "shingles").groupBy("cluster", "low", "high").applyInArrow(linked, "a long, b long")


def similar_documents(docs: DataFrame, length: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id.

    Two documents are linked when their sets of ``length``-word shingles have
    at least ``percent`` % of their union in common; component_id is the
    smallest ``key`` reachable over links. Equal sets are one row of the
    matrix, however many documents have them. A text with fewer words is one
    shingle; null, empty and blank texts have none and are linked with
    nothing. ``key`` must be unique and integer, other columns are ignored,
    and an empty table gives an empty result.
    """
    docs = docs.select(key, text)
    sized = materialize(shingle_sets(docs, length, key, text).drop("shingles"), "jaccard")
    groups = materialize(sized.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("size")), "jaccard")
    sets = _candidates(docs, groups, length, percent, key, text)
    links = materialize(_links(sets, materialize(_clusters(sets, percent), "jaccard"), percent), "jaccard")
    roots = connected_components(links)
    named = groups.join(roots, groups["first"] == roots["node"], "left").select(
        "digest", "size", F.coalesce("root", "first").alias("component_id"))
    found = join_groups(sized.where("n > 0"), materialize(named, "jaccard"), ["digest"], "size")
    return found.select("id", "n", "component_id").union(sized.where("n = 0").select("id", "n", "id")).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")
