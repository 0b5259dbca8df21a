"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import join_groups
from centrewatch.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_CHARS = 64
# Groups that survive the prefix test are announced to the second scan as
# bucket numbers. There are this many at most, so they can always be
# broadcast; two groups in one bucket only cost a hash that was not needed.
BUCKETS = 1 << 17


def normalised(text: Column) -> Column:
    """The text that decides equality: null as empty, A-Z in lower case."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept.

    Documents are grouped by byte length, then by a hash of their first
    characters, and only what still has company gets its full text hashed
    (SHA-256). Of equal texts the row with the largest key stays. Null and
    empty texts are equal to each other. ``key`` must be unique; other
    columns are ignored. Only lengths and hashes are shuffled, never texts,
    and groups are counted before they meet, so a text that fills a third of
    the table is no burden.
    """
    body = normalised(F.col(text))
    shape = docs.select(F.col(key).alias("_id"), F.octet_length(body).alias("_bytes"),
                        F.xxhash64(F.substring(body, 1, PREFIX_CHARS)).alias("_prefix"))
    shape = materialize(shape, "exact_dedup")
    lengths = shape.groupBy("_bytes").count().where("count > 1").select("_bytes")
    prefixes = (shape.groupBy("_bytes", "_prefix").count().where("count > 1")
                .join(lengths, "_bytes", "left_semi"))
    bucket = F.pmod(F.xxhash64("_bytes", "_prefix"), F.lit(BUCKETS))
    alive = materialize(prefixes.select(bucket.alias("_bucket")).distinct(), "exact_dedup")

    full = materialize(
        docs.select(F.col(key).alias("_id"), body.alias("_body"))
        .withColumn("_bytes", F.octet_length("_body"))
        .withColumn("_prefix", F.xxhash64(F.substring("_body", 1, PREFIX_CHARS)))
        .withColumn("_bucket", bucket)
        .join(F.broadcast(alive), "_bucket", "left_semi")
        .select("_id", "_bytes", F.unhex(F.sha2("_body", 256)).alias("_hash")), "exact_dedup")
    groups = materialize(
        full.groupBy("_bytes", "_hash").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"), "exact_dedup")
    members = join_groups(full, groups, ["_bytes", "_hash"], "group_size").select("_id", "keep_id", "group_size")
    return shape.select("_id").join(members, "_id", "left").select(
        F.col("_id").alias(key),
        F.coalesce("keep_id", "_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "_id") == F.col("_id")).alias("kept"))
