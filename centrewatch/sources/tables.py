"""Reading the audit store's tables.

A store is a folder holding each table as ``<name>.parquet``, as a ``<name>/``
folder (for example partitioned by batch), or as both: jobs that append to a
store write to ``<name>/``, and readers see the rows of both. Readers never infer types: the Parquet schema is the contract.

A job that replaces tables writes their new versions to a folder of their own
and then records it in the store's ``current_tables``. From then on that folder
is read and appended to. The record is one small file, so readers see all
tables of a change or none, and a job that stops earlier changes nothing.
One job at a time may replace tables of a store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.schema import STORE_TABLES, TABLE_SCHEMAS
from centrewatch.session import run_name


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def _dataset(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # no such path, or no file in it yet
        return None


def _record_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/current_tables"


def new_version_dir(store_dir: str) -> str:
    """A new folder inside the store for new versions of its tables."""
    return f"{store_dir.rstrip('/')}/versions/{run_name()}"


def table_root(spark: SparkSession, store_dir: str, name: str) -> str:
    """The folder that holds a table's current version: the store itself until a job replaced the table."""
    record = _dataset(spark, _record_path(store_dir))
    if record is None:
        return store_dir
    return record.where(F.col("table_name") == name).agg(F.max_by("root", "change")).first()[0] or store_dir


def make_current(spark: SparkSession, store_dir: str, root: str, names: tuple[str, ...]) -> None:
    """Let readers of the store find the named tables in ``root`` from now on."""
    record = _dataset(spark, _record_path(store_dir))
    last = record.agg(F.max("change")).first()[0] if record is not None else 0
    rows = [(last + 1, name, root) for name in names]
    spark.createDataFrame(rows, "change long, table_name string, root string").coalesce(1).write.mode("append").parquet(
        _record_path(store_dir))


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """The current version of a store's table: ``name.parquet`` and what was appended in ``name/``.

    A known table whose folder exists but holds no rows yet (a new store)
    reads as empty with its declared schema.
    """
    store_dir = table_root(spark, store_dir, name)
    folder = f"{store_dir.rstrip('/')}/{name}"
    base, appended = _dataset(spark, table_path(store_dir, name)), _dataset(spark, folder)
    if base is not None and appended is not None:
        return base.unionByName(appended, allowMissingColumns=True)
    if base is not None or appended is not None:
        return base if appended is None else appended
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder) if name in TABLE_SCHEMAS else spark.read.parquet(folder)


def store_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The four store tables: facts, batch ledger, audit log and score cache."""
    return {name: read_table(spark, store_dir, name) for name in STORE_TABLES}
