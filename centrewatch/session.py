"""Session-level helpers: shared work folders, lineage cuts and sized broadcasts."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting naming a shared folder for job outputs; falls back to
# spark.checkpoint.dir.
WORK_DIR_CONF = "centrewatch.work.dir"

# Largest number of rows a computed lookup table may have to be broadcast.
# Beyond it the join falls back to a shuffle join that AQE can split on skew.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads spark.checkpoint.dir from the session and makes it the context's
    checkpoint folder. There is deliberately no fallback to a machine-local
    temporary folder: on a cluster such a folder is not visible to every
    executor and disappears with a lost node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder shared by all executors"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared work folder."""
    base = spark.conf.get(WORK_DIR_CONF, None) or (checkpoint_root(spark) + "/centrewatch")
    return f"{base.rstrip('/')}/{job}/{run_name()}"


def run_name() -> str:
    """A folder name that no other run has, in order of time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str = "intermediate") -> DataFrame:
    """Write a DataFrame once as Parquet in the shared work folder and read it back.

    Used where an intermediate result must be computed exactly once (its
    values depend on a sampled range partitioning) and read several times. It
    also cuts the lineage: a lost executor later re-reads files instead of
    recomputing the plan. Parquet keeps the copy columnar and compressed.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a small computed lookup table only when its row count is small.

    The table is written to the shared work folder and read back: the check
    counts an already small result, Spark knows its size, and a later job
    computes its own lookup instead of finding a stale one in the cache. Above
    the limit the table is returned as is and Spark plans a shuffle join (with
    AQE's skew handling) instead.
    """
    kept = materialize(df, "lookup")
    if kept.count() <= limit:
        return F.broadcast(kept)
    return kept


def run_timestamp():
    """One timestamp literal for a whole job run, so every row of a run agrees."""
    return F.lit(_dt.datetime.now(_dt.timezone.utc))
