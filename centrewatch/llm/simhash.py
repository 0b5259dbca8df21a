"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import join_groups
from centrewatch.operators.components import connected_components
from centrewatch.session import materialize

SEED = 42
BITS = 64
# Buckets up to this many fingerprints are compared pair by pair, larger ones
# by shared neighbours, which is as exact and grows with the bucket only.
PAIRWISE = 64
_SLICE = 1 << 16  # shingle hashes turned into bits at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; zero without words.

    A-Z count as lower case, words end at ASCII white space, repeats count.
    A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at:at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def simhash_fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint's 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(hashed, "id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints. They are cut into max_bits + 2
    blocks; two close ones agree on at least two blocks, so they meet in one
    of the buckets named by a pair of blocks, where the Hamming distance is
    verified. In a bucket with many fingerprints each one instead visits the
    values half of ``max_bits`` flips away (of the bits the bucket leaves
    open); two that visit the same value are within ``max_bits``, and two
    within ``max_bits`` visit a common value. These are linked in a star, so
    links follow the size of the bucket and not its square, and reach the
    same fingerprints.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    n_blocks = max_bits + 2
    edges = [round(BITS * i / n_blocks) for i in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    shared = [x | y for x, y in combinations(blocks, 2)]
    keys = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in shared])).alias("pair", "bucket"))
    keys = materialize(keys, "simhash")
    sizes = materialize(keys.groupBy("pair", "bucket").count().where("count > 1"), "simhash")
    met = join_groups(keys, sizes, ["pair", "bucket"], "count")

    members = met.where(F.col("count") <= PAIRWISE).groupBy("pair", "bucket").agg(F.collect_list("fingerprint").alias("f"))
    pairs = F.flatten(F.transform("f", lambda a: F.transform(
        F.filter("f", lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))
    small = members.select(F.explode(pairs).alias("p")).select("p.a", "p.b")

    flips = []
    for mask in shared:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips.append([_signed(sum(some)) for n in range(max_bits // 2 + 1) for some in combinations(free, n)])
    by_pair = F.element_at(F.array(*[F.array(*[F.lit(x).cast("long") for x in some]) for some in flips]), F.col("pair") + 1)
    # No more fingerprints can visit a value than there are flips, so these sets are small.
    visited = (met.where(F.col("count") > PAIRWISE).select("fingerprint", F.explode(by_pair).alias("flip"))
               .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
               .agg(F.collect_set("fingerprint").alias("f")).where(F.size("f") > 1))
    large = visited.select(F.array_min("f").alias("a"), F.explode("f").alias("b")).where("a != b")
    return small.union(large).distinct()


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, fingerprint (long), component_id.

    Fingerprints at most ``max_bits`` apart are linked; component_id is the
    smallest ``key`` among all documents reachable over links. Equal
    fingerprints are one node of the graph, so thousands of copies cost no
    more than one. Null, empty and blank texts have fingerprint zero and are
    linked like any other; ``key`` must be unique and integer; other columns
    are ignored and an empty table gives an empty result.
    """
    prints = materialize(simhash_fingerprints(docs, shingle, key, text), "simhash")
    nodes = materialize(prints.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), F.count("*").alias("size")), "simhash")
    roots = materialize(connected_components(close_pairs(nodes.select("fingerprint"), max_bits)), "simhash")
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", "size", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fingerprint", "size", "component_id"), "simhash")
    return join_groups(prints, named, ["fingerprint"], "size").select(F.col("id").alias(key), "fingerprint", "component_id")
