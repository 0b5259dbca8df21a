"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "_version"


def table_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file source; the schema is read once from the files present."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def store_source(store_dir: str, name: str) -> str:
    """Path pattern a file stream source uses for one table of a store folder."""
    return f"{store_dir.rstrip('/')}/{name}*.parquet"


def run_to_end(df: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process all available input in micro-batches, then stop.

    The checkpoint folder records progress, so a rerun after a stop resumes
    where the last committed micro-batch ended.
    """
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own partition, replacing any earlier try.

    A micro-batch retried after a failure rewrites the same partition, so the
    rows are stored exactly once.
    """
    (
        df.withColumn(VERSION_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION_COL)
        .parquet(root)
    )


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole table as a new version, then record that version as written.

    The record stands beside the rows, so a version may be empty.
    """
    write_batch_part(df, root, batch_id)
    write_batch_part(df.sparkSession.range(1), f"{root}_versions", batch_id)


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """All micro-batch partitions written so far, or None before the first."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a table written by `write_version`, or the newest ``before`` one."""
    parts, versions = read_parts(spark, root), read_parts(spark, f"{root}_versions")
    if parts is None or versions is None:
        return None
    if before is not None:
        versions = versions.filter(F.col(VERSION_COL) < before)
    newest = versions.agg(F.max(VERSION_COL)).first()[0]
    return parts.filter(F.col(VERSION_COL) == F.lit(newest)).drop(VERSION_COL)


def newest_per_key(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """From micro-batch partitions of changed rows, the newest row of each key.

    Jobs in update mode write only the rows that changed in a micro-batch;
    the current table is the newest version of every key.
    """
    parts = read_parts(spark, root)
    if parts is None:
        return None
    values = [c for c in parts.columns if c not in (key, VERSION_COL)]
    newest = parts.groupBy(key).agg(F.max_by(F.struct(*values), VERSION_COL).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in values])
