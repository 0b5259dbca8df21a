"""Deciding which uploaded files are stored, and shaping the rows that record it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.operators.cleaning import ingest_clean_lines
from centrewatch.session import materialize
from centrewatch.operators.uploads import validate_files

MSG_BATCH_COMPLETED = "Batch id already completed"
MSG_BATCH_USED = "Batch id already used"
MSG_EMPTY = "Cannot insert empty DataFrame"


def ingest_outcomes(files: DataFrame, lines: DataFrame, ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Per uploaded file: 'invalid', 'refused' or 'completed', with message and stored lines.

    A file is invalid when its upload check fails. A valid file is refused
    when its batch id is already completed in the ledger, when an earlier
    upload (by upload time, then file id) carries the same batch id, or when
    it has no line. Every other file is stored; ``records_inserted`` counts
    its distinct lines with a valid date, and ``last_dated_line`` is the
    largest number of these. ``distinct`` says the lines are already one per
    (file_id, line_no).
    """
    verdict = validate_files(files, lines, distinct)
    completed = ledger.filter(F.col("status") == "completed").select("batch_id").distinct().withColumn("_done", F.lit(True))
    order = F.struct("uploaded_at", "file_id")
    # Aggregate-and-join instead of a window: a batch id reused by many files
    # still combines map-side.
    first_use = files.groupBy("batch_id").agg(F.min(order).alias("_first"))
    j = (
        files.select("file_id", "batch_id", "file_name", "uploaded_at")
        .join(verdict, "file_id", "left")
        .join(completed, "batch_id", "left")
        .join(first_use, "batch_id", "left")
    )
    valid = F.coalesce(F.col("is_valid"), F.lit(False))
    done = F.coalesce(F.col("_done"), F.lit(False))
    used = order > F.col("_first")
    empty = F.coalesce(F.col("lines"), F.lit(0)) == 0
    outcome = (
        F.when(~valid, F.lit("invalid"))
        .when(done | used | empty, F.lit("refused"))
        .otherwise(F.lit("completed"))
    )
    inserted = F.coalesce(F.col("dated_lines"), F.lit(0).cast("bigint"))
    message = (
        F.when(~valid, F.col("message"))
        .when(done, F.lit(MSG_BATCH_COMPLETED))
        .when(used, F.lit(MSG_BATCH_USED))
        .when(empty, F.lit(MSG_EMPTY))
        .otherwise(F.format_string("Successfully inserted %d records", inserted))
    )
    return j.select(
        "file_id",
        "batch_id",
        "file_name",
        "uploaded_at",
        outcome.alias("outcome"),
        message.alias("message"),
        F.when(outcome == "completed", inserted).otherwise(F.lit(0).cast("bigint")).alias("records_inserted"),
        F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
        "last_dated_line",
    )


def prefix_offsets(df: DataFrame, order_cols: tuple[str, ...], size_col: str) -> DataFrame:
    """Add ``_offset``: the sum of ``size_col`` over all rows before each row in order.

    A distributed prefix sum, so no task sees every row: rows are
    range-partitioned on the order and written once (the range bounds come
    from a sample, so the partition of each row must be fixed), one total per
    partition gives each partition its start (a table with one row per
    partition, which is what is broadcast), and a running sum inside each
    partition adds the rest.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_m", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright(F.col("_m"), 33))
    )
    fixed = materialize(ordered, "offsets")
    totals = fixed.groupBy("_p").agg(F.sum(size_col).alias("_t"))
    before_part = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_p", F.coalesce(F.sum("_t").over(before_part), F.lit(0)).cast("bigint").alias("_start"))
    before_row = Window.partitionBy("_p").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    out = fixed.join(F.broadcast(starts), "_p").withColumn(
        "_offset", F.col("_start") + F.coalesce(F.sum(size_col).over(before_row), F.lit(0)).cast("bigint")
    )
    return out.drop("_m", "_p", "_start")


def new_fact_rows(
    lines: DataFrame,
    completed: DataFrame,
    base_id,
    created_at,
    keep_source: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Cleaned lines of completed files as store rows with new unique ids.

    ``completed`` holds outcomes that `ingest_outcomes` gave for these lines.
    Ids are ``base_id + offset(file) + line_no``: the offset of a file is the
    sum of the largest line numbers of the completed files uploaded before
    it, a distributed prefix sum over the per-file table (one row per file).
    Lines get their id from their own line number, with no row numbering
    over the lines, so a huge file costs nothing extra. Ids leave gaps where
    lines were dropped, which the store allows. ``keep_source`` adds the file id
    and line number each row came from.
    """
    # Lines of other files are left out before they are cleaned, which costs most.
    clean = ingest_clean_lines(lines.join(completed.select("file_id"), "file_id", "left_semi"), distinct)
    files = completed.where("last_dated_line is not null").select("file_id", "batch_id", "uploaded_at", "last_dated_line")
    offsets = prefix_offsets(files, ("uploaded_at", "file_id"), "last_dated_line")
    rows = clean.join(offsets.select("file_id", "batch_id", "_offset"), "file_id")
    return rows.select(
        (F.lit(base_id).cast("bigint") + F.col("_offset") + F.col("line_no")).alias("id"),
        "operator_id",
        "pincode",
        "state",
        "date",
        "enrol_adult",
        "enrol_child",
        "bio_update",
        "demo_update",
        F.col("batch_id").alias("upload_batch_id"),
        created_at.alias("created_at"),
        *(["file_id", "line_no"] if keep_source else []),
    )


def ledger_rows(completed: DataFrame, written_at) -> DataFrame:
    """One 'completed' ledger row per stored batch."""
    return completed.select(
        "batch_id",
        written_at.alias("upload_timestamp"),
        F.col("records_inserted").alias("record_count"),
        "file_name",
        F.lit("completed").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )


def id_high_water(facts: DataFrame, audit: DataFrame) -> int:
    """The largest fact id ever given out.

    Audit rows carry the mark in ``last_id``, so ids of deleted batches are
    never given out again even when they were the largest.
    """
    stored = facts.agg(F.max("id")).first()[0] or 0
    logged = audit.agg(F.max("last_id")).first()[0] if "last_id" in audit.columns else None
    return int(max(stored, logged or 0))


def audit_rows(
    changes: DataFrame,
    base_id,
    at,
    action: str,
    template: str,
    count_col: str,
    order_cols: tuple[str, ...] = ("batch_id",),
    last_id=None,
) -> DataFrame:
    """Audit log rows for a small table of changes, ids continuing after ``base_id``.

    ``changes`` has one row per batch, which may be many: `prefix_offsets`
    numbers them without a task that sees them all.
    """
    numbered = prefix_offsets(changes.withColumn("_size", F.lit(1)), order_cols, "_size")
    return numbered.select(
        (F.lit(base_id).cast("bigint") + F.col("_offset") + 1).alias("id"),
        F.lit(action).alias("action"),
        F.lit("operations").alias("table_name"),
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(None).cast("string").alias("user_info"),
        F.format_string(template, F.col("batch_id"), F.col(count_col)).alias("details"),
        at.alias("timestamp"),
        (last_id if last_id is not None else F.lit(None)).cast("bigint").alias("last_id"),
    )


def run_key(batches: DataFrame) -> F.Column:
    """Aggregate giving a stable key for a set of batch ids (order-free, 128 bits).

    The same set of stored batches always gives the same key, so a rerun of
    an interrupted ingest writes into the same fact partition.
    """
    h1 = F.sum(F.xxhash64(F.lit(1), F.col("batch_id")).cast("decimal(20,0)"))
    h2 = F.sum(F.xxhash64(F.lit(2), F.col("batch_id")).cast("decimal(20,0)"))
    return F.concat_ws("-", F.count("*").cast("string"), h1.cast("string"), h2.cast("string"))
