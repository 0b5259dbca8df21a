"""A reproducible global shuffle of documents into equally filled shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import row_numbers
from centrewatch.llm.permutation import permute


def assign_shards(rows: DataFrame, key: str, n_shards: int, seed: int = 7) -> DataFrame:
    """Give every row a shard and a slot in it; row counts differ by one at most.

    Rows are numbered in the order of ``key`` (unique; nulls first), the
    number goes through a seeded permutation, and the permuted number modulo
    ``n_shards`` is the shard, divided by it the slot. Anyone can so compute
    where row number i lies, and a rerun gives the same shuffle. Slots run
    from 0 without gaps. Other columns are kept (pass only the narrow ones;
    the text need not travel); an empty input gives an empty result. Equal
    texts are spread like any other rows.
    """
    numbered = row_numbers(rows, [F.col(key)], "_row")
    total = numbered.count()
    place = permute(F.col("_row"), F.lit(max(total, 1)), F.lit(seed))
    return (numbered.withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("_row", "_place"))


def write_shards(documents: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write documents as one folder per shard, each file ordered by slot.

    ``shards`` holds ``key``, ``shard`` and ``slot`` of each row. Rows go out
    by ranges of (shard, slot), so a large shard becomes several files.
    """
    (documents.drop("shard", "slot").join(shards.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
