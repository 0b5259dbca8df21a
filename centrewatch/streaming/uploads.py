"""Streaming upload jobs: file validation, line ingest and daily volume."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.operators import ingest
from centrewatch.operators.cleaning import ingest_clean_lines
from centrewatch.operators.uploads import MSG_VALID, line_flags, verdict_message
from centrewatch.schema import BATCH_METADATA_SCHEMA
from centrewatch.session import run_timestamp, work_dir
from centrewatch.sources.reports import distinct_lines
from centrewatch.sources.tables import read_table
from centrewatch.streaming.common import (
    VERSION_COL,
    newest_per_key,
    read_parts,
    run_to_end,
    store_source,
    table_stream,
    write_batch_part,
)


def file_check_state(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Streaming aggregation of everything the upload check needs, per file.

    File rows and line rows are unioned into one stream of events keyed by
    file id; the aggregation keeps one small state row per file in Spark's
    state store. The "any cell fails" flags do not change when a line is
    delivered twice, so redelivery needs no deduplication here.
    """
    flags = list(line_flags())
    from_files = files.select(
        "file_id",
        F.lit(True).alias("has_file"),
        F.col("header"),
        *[F.lit(False).alias(k) for k in flags],
    )
    from_lines = lines.select(
        "file_id",
        F.lit(False).alias("has_file"),
        F.lit(None).cast("string").alias("header"),
        *[c.alias(k) for k, c in line_flags().items()],
    )
    return from_files.unionByName(from_lines).groupBy("file_id").agg(
        F.max("has_file").alias("has_file"),
        F.max("header").alias("header"),
        *[F.max(k).alias(k) for k in flags],
    )


def verdicts_of(state: DataFrame) -> DataFrame:
    message = verdict_message(F.col("header"), {k: F.col(k) for k in line_flags()})
    return state.filter(F.col("has_file")).select(
        "file_id", (message == F.lit(MSG_VALID)).alias("is_valid"), message.alias("message")
    )


def run_file_validation(
    spark: SparkSession,
    files_source: str,
    lines_source: str,
    out_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Validate files as their metadata and lines arrive; returns the final verdicts.

    The aggregation runs in update mode: each micro-batch writes only the
    verdicts of files whose state changed, as its own partition, and the
    current verdict of a file is its newest one. Invalid files are routed to
    the quarantine table the same way. A restart resumes from the checkpoint
    in ``out_dir``.
    """
    state = file_check_state(table_stream(spark, files_source, max_files), table_stream(spark, lines_source, max_files))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        v = verdicts_of(df)
        write_batch_part(v, f"{out_dir}/verdicts", batch_id)
        write_batch_part(v.filter(~F.col("is_valid")), f"{out_dir}/quarantine", batch_id)

    run_to_end(state, on_batch, f"{out_dir}/_checkpoint", mode="update")
    return newest_per_key(spark, f"{out_dir}/verdicts", "file_id")


def stream_file_validation(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upload checks run continuously over the store's upload tables."""
    out_dir = out_dir or work_dir(spark, "stream_file_validation")
    return run_file_validation(
        spark, store_source(store_dir, "upload_files"), store_source(store_dir, "report_lines"), out_dir
    )


# Added to the last micro-batch's id, this names the step that closes a run.
CLOSING = 1_000_000_000


class LineIngest:
    """Stores the cleaned lines of each valid file once, as lines arrive.

    Lines are first staged per micro-batch. A file is judged once it is
    closed: when the newest arrival time seen is more than ``settle`` past
    its upload time (lines of one upload arrive together), or at the end of
    the input. Judging a file uses all of its staged lines, so a bad line
    anywhere in it keeps the whole file out. Stored rows, ledger rows, audit
    rows and the list of judged files are written as the micro-batch's own
    partitions, so a retried micro-batch replaces its earlier try.
    """

    def __init__(self, spark: SparkSession, store_dir: str, out_dir: str, settle: _dt.timedelta):
        self.spark = spark
        self.out_dir = out_dir
        self.settle = settle
        self.files = read_table(spark, store_dir, "upload_files")
        self.ledger = read_table(spark, store_dir, "batch_metadata")
        facts = read_table(spark, store_dir, "operations")
        audit = read_table(spark, store_dir, "audit_log")
        self.fact_base = ingest.id_high_water(facts, audit)
        self.audit_base = int(audit.agg(F.max("id")).first()[0] or 0)

    def _path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _max_written(self, name: str, col: str, base: int, before: int) -> int:
        """Largest value written by any step but ``before``.

        A retried micro-batch ignores its own earlier try, so it assigns the
        same ids again.
        """
        parts = read_parts(self.spark, self._path(name))
        if parts is None:
            return base
        earlier = parts.filter(F.col(VERSION_COL) != F.lit(before))
        return max(base, int(earlier.agg(F.max(col)).first()[0] or 0))

    def close(self, batch_id: int, until=None) -> None:
        """Judge every open file uploaded at or before ``until`` (all open files when None).

        Open files come from the small table of files seen per micro-batch,
        minus those already judged. Only staged partitions from the oldest
        open file's first micro-batch onward are read, so the work per
        micro-batch follows the open files, not the whole history.
        """
        seen = read_parts(self.spark, self._path("seen"))
        if seen is None:
            return
        first_seen = seen.groupBy("file_id").agg(F.min(VERSION_COL).alias("_first"), F.max(VERSION_COL).alias("_last"))
        judged = read_parts(self.spark, self._path("judged"))
        if judged is not None:
            # All but this step's own earlier try count. A closing step has
            # judged the lines of the micro-batches up to the one it follows.
            judged = judged.filter(F.col(VERSION_COL) != F.lit(batch_id)).groupBy("file_id").agg(
                F.max(F.col(VERSION_COL) % F.lit(CLOSING)).alias("_judged"))
            first_seen = first_seen.join(judged, "file_id", "left").filter(
                F.col("_judged").isNull() | (F.col("_last") > F.col("_judged")))
        candidates = self.files.join(first_seen, "file_id")
        if until is not None:
            candidates = candidates.filter(F.col("uploaded_at") <= F.lit(until))
        candidates = candidates.select("file_id", "_first").persist()
        try:
            oldest = candidates.agg(F.min("_first")).first()[0]
            if oldest is None:
                return
            staged = read_parts(self.spark, self._path("staging"))
            staged = staged.filter(F.col(VERSION_COL) >= F.lit(oldest)).drop(VERSION_COL)
            lines = staged.join(candidates.select("file_id"), "file_id", "left_semi")
            self._judge(batch_id, lines, candidates.select("file_id"))
        finally:
            candidates.unpersist()

    def _judge(self, batch_id: int, lines: DataFrame, candidates: DataFrame) -> None:
        outcomes = (
            ingest.ingest_outcomes(self.files, lines, self.ledger)
            .join(candidates, "file_id", "left_semi")
            .cache()
        )
        try:
            if outcomes.isEmpty():
                return
            now = run_timestamp()
            completed = outcomes.filter(F.col("outcome") == "completed")
            base = self._max_written("operations", "id", self.fact_base, batch_id)
            facts = ingest.new_fact_rows(lines, completed, base, now, keep_source=True)
            stored = read_parts(self.spark, self._path("operations"))
            if stored is not None:
                # A file that got late lines is judged again; its other lines are stored already.
                earlier = stored.filter(F.col(VERSION_COL) != F.lit(batch_id)).select("file_id", "line_no")
                facts = facts.join(earlier, ["file_id", "line_no"], "left_anti").select(*facts.columns)
            write_batch_part(facts, self._path("operations"), batch_id)
            written = read_parts(self.spark, self._path("operations")).filter(F.col(VERSION_COL) == F.lit(batch_id))
            totals = written.groupBy("file_id", "date").agg(
                F.sum("bio_update").alias("bio_update"), F.sum("enrol_adult").alias("enrol_adult"))
            write_batch_part(totals, self._path("daily_volume"), batch_id)
            ledger_rows = ingest.ledger_rows(completed, now).select(*BATCH_METADATA_SCHEMA.names)
            write_batch_part(ledger_rows, self._path("batch_metadata"), batch_id)
            audit_base = self._max_written("audit_log", "id", self.audit_base, batch_id)
            audit_rows = ingest.audit_rows(
                completed, audit_base, now, "INSERT_BATCH", "Batch %s: %d records", "records_inserted",
                ("uploaded_at", "file_id"),
            ).drop("last_id")
            write_batch_part(audit_rows, self._path("audit_log"), batch_id)
            rejected = outcomes.filter(F.col("outcome") != "completed").select("file_id", "outcome", "message")
            write_batch_part(distinct_lines(lines).join(rejected, "file_id"), self._path("quarantine"), batch_id)
            judged_now = outcomes.select("file_id", "outcome", "message", "records_inserted")
            write_batch_part(judged_now, self._path("judged"), batch_id)
        finally:
            outcomes.unpersist()

    def on_batch(self, df: DataFrame, batch_id: int) -> None:
        write_batch_part(df, self._path("staging"), batch_id)
        # One row per file, so that the lines are read once for both.
        arrived = df.groupBy("file_id").agg(F.max("received_at").alias("newest")).persist()
        try:
            write_batch_part(arrived.select("file_id"), self._path("seen"), batch_id)
            newest = arrived.agg(F.max("newest")).first()[0]
        finally:
            arrived.unpersist()
        if newest is not None:
            self.close(batch_id, newest - self.settle)

    def finish(self) -> None:
        """Judge every remaining file once the input has ended."""
        seen = read_parts(self.spark, self._path("seen"))
        if seen is None:
            return
        last = int(seen.agg(F.max(VERSION_COL)).first()[0])
        # A partition id above every micro-batch id, for the closing step.
        closing = last + CLOSING
        judged = read_parts(self.spark, self._path("judged"))
        # Judgements are what a step writes last: with these, nothing arrived since it ended.
        if judged is None or judged.filter(F.col(VERSION_COL) == F.lit(closing)).isEmpty():
            self.close(closing, None)

    def stored(self, table: str = "operations") -> DataFrame | None:
        """Rows of a table (stored facts or their daily totals) of the files whose latest judgement let them in."""
        rows = read_parts(self.spark, self._path(table))
        if rows is None:
            return None
        # A step's order: after its micro-batch, and a closing step after that.
        order = F.struct(F.col(VERSION_COL) % F.lit(CLOSING), F.col(VERSION_COL))
        latest = read_parts(self.spark, self._path("judged")).groupBy("file_id").agg(F.max_by("outcome", order).alias("_outcome"))
        return rows.join(latest.filter(F.col("_outcome") == "completed").select("file_id"), "file_id", "left_semi")


STORED_LINE_COLUMNS = (
    "file_id", "line_no", "operator_id", "pincode", "state", "date",
    "enrol_adult", "enrol_child", "bio_update", "demo_update", "upload_batch_id",
)


def _ingest(
    spark: SparkSession, store_dir: str, lines_source: str, out_dir: str, settle: _dt.timedelta, max_files: int | None
) -> LineIngest:
    job = LineIngest(spark, store_dir, out_dir, settle)
    run_to_end(table_stream(spark, lines_source, max_files), job.on_batch, f"{out_dir}/_checkpoint")
    job.finish()
    return job


def run_line_ingest(
    spark: SparkSession,
    store_dir: str,
    lines_source: str,
    out_dir: str,
    settle: _dt.timedelta = _dt.timedelta(days=1),
    max_files: int | None = None,
) -> DataFrame:
    """Ingest report lines continuously; returns the stored rows with their source line."""
    stored = _ingest(spark, store_dir, lines_source, out_dir, settle, max_files).stored()
    if stored is None:
        empty = ingest_clean_lines(read_table(spark, store_dir, "report_lines")).limit(0)
        return empty.withColumn("upload_batch_id", F.lit(None).cast("string")).select(*STORED_LINE_COLUMNS)
    return stored.select(*STORED_LINE_COLUMNS)


def stream_ingest_report_lines(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines of the store ingested as a stream; returns the stored rows."""
    out_dir = out_dir or work_dir(spark, "stream_ingest")
    return run_line_ingest(spark, store_dir, store_source(store_dir, "report_lines"), out_dir)


def run_daily_volume(
    spark: SparkSession,
    store_dir: str,
    lines_source: str,
    out_dir: str,
    settle: _dt.timedelta = _dt.timedelta(days=1),
    max_files: int | None = None,
) -> DataFrame:
    """Daily totals of the rows the line ingest stores, kept up to date as it runs.

    Each step of the ingest adds the totals of what it stores, per file and
    date, as its own partition, so a retried step counts once and a rerun
    adds nothing. Late rows count for their own date, and the totals of a file
    that late lines make invalid leave with it.
    """
    totals = _ingest(spark, store_dir, lines_source, out_dir, settle, max_files).stored("daily_volume")
    if totals is None:
        return spark.createDataFrame([], "date date, bio_update bigint, enrol_adult bigint")
    return totals.groupBy("date").agg(
        F.sum("bio_update").alias("bio_update"), F.sum("enrol_adult").alias("enrol_adult")).orderBy("date")


def stream_daily_volume(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily volume of the lines the streaming ingest stores, kept up to date."""
    out_dir = out_dir or work_dir(spark, "stream_daily_volume")
    return run_daily_volume(spark, store_dir, store_source(store_dir, "report_lines"), out_dir)
