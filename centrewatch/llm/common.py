"""Shared pieces of the corpus jobs: reading, let-bindings and global numbering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from centrewatch.session import materialize

# ASCII white space; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# monotonically_increasing_id() keeps the partition above this bit and the
# row's place within the partition below it.
_PLACE_BITS = 33


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are range-partitioned and sorted; each partition's total moves the
    partitions after it, so no task sees more than its own range. ``order``
    must identify a row. The rows are written once to the shared folder,
    because range bounds are sampled anew whenever a plan runs.
    """
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_value", value.cast("long")).withColumn("_at", F.monotonically_increasing_id()),
        "running_totals",
    ).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    # One row per partition: bounded by the number of partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.sum("_value").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_inner"))
            .drop("_part", "_at", "_value", "_inner", "_start"))


def row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 0 in ``order``, which must identify a row.

    As `running_totals`, but a row's place within its partition is known
    without a window.
    """
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()), "row_numbers",
    ).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1))
            .drop("_part", "_at", "_start"))


# A group is large when it holds more than this share of all rows, so fewer
# than 1 / _LARGE groups are, and they can always be broadcast.
_LARGE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """Add to each of ``rows`` the columns of its group; rows without a group go.

    ``groups`` holds one row per group, with the number of its rows in
    ``size``. The few large groups are broadcast to where their rows are, and
    only rows of the others are shuffled, so no task gets a whole large group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total * _LARGE
    few = groups.where(large)
    rest = rows.join(F.broadcast(few.select(on)), on, "left_anti").join(groups.where(~large), on)
    return rows.join(F.broadcast(few), on).unionByName(rest)
