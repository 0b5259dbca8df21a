"""Finding stored batches that repeat what earlier ones hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.operators.store import CONTENT_COLUMNS
from centrewatch.session import materialize


def _contents(ops: DataFrame) -> DataFrame:
    """(batch_id, low, high, n, first_id): how often each batch holds a content, named by 128 bits."""
    cells = [x for c in CONTENT_COLUMNS for x in (F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit("")))]
    return ops.groupBy(
        F.col("upload_batch_id").alias("batch_id"), F.xxhash64(F.lit(1), *cells).alias("low"), F.xxhash64(F.lit(2), *cells).alias("high")
    ).agg(F.count("*").alias("n"), F.min("id").alias("first_id"))


def _batches(contents: DataFrame) -> DataFrame:
    """(batch_id, rows, first_id, leader): of batches with equal contents the earliest leads."""
    digest = [F.sum(F.xxhash64(F.lit(seed), "low", "high", "n").cast("decimal(38,0)")).alias(f"_d{seed}") for seed in (1, 2)]
    batches = contents.groupBy("batch_id").agg(F.sum("n").alias("rows"), F.min("first_id").alias("first_id"), *digest)
    alike = ["rows", "_d1", "_d2"]
    leaders = batches.groupBy(*alike).agg(F.min_by("batch_id", "first_id").alias("leader"))
    return batches.join(leaders, alike).drop("_d1", "_d2")


def _containments(contents: DataFrame, batches: DataFrame, percent: int) -> DataFrame:
    """(batch_id, first_id, other, other_first, shared): leading batches of whose rows another one has ``percent`` %.

    Contents that one batch alone holds are only counted. They settle nearly
    all batches, so few take part in the join.
    """
    leaders = batches.where("batch_id = leader").select("batch_id", "rows", F.col("first_id").alias("batch_first"))
    held = contents.join(leaders, "batch_id")
    several = held.groupBy("low", "high").agg(F.count("*").alias("_batches")).where("_batches > 1").drop("_batches")
    common = materialize(held.join(several, ["low", "high"]).select("batch_id", "batch_first", "rows", "low", "high", "n"), "repeats")
    open_ = common.groupBy("batch_id").agg((100 * F.sum("n") >= percent * F.first("rows")).alias("_open")).where("_open").select("batch_id")
    others = common.select(F.col("batch_id").alias("other"), F.col("batch_first").alias("other_first"), "low", "high", F.col("n").alias("_other_n"))
    pairs = common.join(open_, "batch_id").join(others, ["low", "high"]).where("batch_id != other")
    return pairs.groupBy("batch_id", F.col("batch_first").alias("first_id"), "rows", "other", "other_first").agg(
        F.sum(F.least("n", "_other_n")).alias("shared")).where(100 * F.col("shared") >= percent * F.col("rows")).drop("rows")


def _repeating(containments: DataFrame) -> DataFrame:
    """The batches that go when each is judged after all earlier ones: those contained in an earlier one that stays.

    Each round settles every batch that is contained in one known to stay, and
    with it those whose last reason to go is gone. The earliest open batch
    is always among them, so the rounds end; their number follows the longest
    chain of batches that each repeat the one before, not the number of batches.
    """
    open_ = materialize(containments.where("other_first < first_id").select("batch_id", "other"), "repeats")
    gone = [open_.select("batch_id").limit(0)]
    while not open_.isEmpty():
        undecided = open_.select(F.col("batch_id").alias("other")).distinct()
        found = materialize(open_.join(undecided, "other", "left_anti").select("batch_id").distinct(), "repeats")
        gone.append(found)
        left = open_.join(found, "batch_id", "left_anti")
        open_ = materialize(left.join(found.withColumnRenamed("batch_id", "other"), "other", "left_anti"), "repeats")
    return reduce(DataFrame.union, gone)


def repeated_batches(ops: DataFrame, percent: int = 90) -> DataFrame:
    """Batches of whose rows at least ``percent`` % are in one earlier batch that stays itself.

    Batches are judged in the order of their smallest id, and compared as
    multisets of row contents. One row per batch that should go: batch_id,
    repeats (the earlier staying batch with which it shares most rows, ties
    by smallest id), rows, shared_rows.
    """
    contents = materialize(_contents(ops), "repeats")
    batches = materialize(_batches(contents), "repeats")
    containments = materialize(_containments(contents, batches, percent), "repeats")
    gone = materialize(_repeating(containments), "repeats")

    # A batch equal to an earlier one goes in any case: with its leader, or because that one stays.
    itself = batches.where("batch_id = leader").select(
        "leader", F.col("batch_id").alias("other"), F.col("first_id").alias("other_first"), F.col("rows").alias("shared"))
    reasons = containments.select(F.col("batch_id").alias("leader"), "other", "other_first", "shared").union(itself)
    staying = reasons.join(gone.withColumnRenamed("batch_id", "other"), "other", "left_anti")
    removed = batches.join(gone, "batch_id").unionByName(batches.where("batch_id != leader"))
    best = F.struct("shared", (-F.col("other_first")).alias("_early"), "other")
    return removed.join(staying, "leader").where("other_first < first_id").groupBy("batch_id", "rows").agg(F.max(best).alias("_best")).select(
        "batch_id", F.col("_best.other").alias("repeats"), "rows", F.col("_best.shared").alias("shared_rows"))
