"""Jobs over uploaded reports: reading, checking, profiling, cleaning, ingesting."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.operators import cleaning, ingest, uploads
from centrewatch.schema import BATCH_METADATA_SCHEMA, FACT_PARTITION, INITIAL_PARTITION
from centrewatch.session import materialize, run_timestamp, work_dir
from centrewatch.sources import reports
from centrewatch.sources.tables import read_table, table_root


def _lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_table(spark, store_dir, "report_lines")


def _files(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_table(spark, store_dir, "upload_files")


def read_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """Report lines under canonical names, one row per line, values as sent."""
    return reports.read_reports(_lines(spark, store_dir), _files(spark, store_dir))


def validate_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pass or fail per uploaded file with the first failing reason."""
    return uploads.validate_files(_files(spark, store_dir), _lines(spark, store_dir)).select(
        "file_id", "is_valid", "message"
    )


def missing_headers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Required report columns each file's header lacks, and its extra columns."""
    return uploads.missing_headers(_files(spark, store_dir))


def ingest_clean_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every report line cleaned the way the store keeps it; bad dates dropped."""
    return cleaning.ingest_clean_lines(_lines(spark, store_dir))


def sanitize_report_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every report line cleaned the way analysis reads it; bad dates dropped."""
    return cleaning.sanitize_lines(_lines(spark, store_dir))


def quality_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cells cleaning must repair, per file and column."""
    return uploads.quality_counts(_lines(spark, store_dir))


def upload_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines, operators and date text range of each upload, before cleaning."""
    return uploads.upload_profile(_files(spark, store_dir), _lines(spark, store_dir))


def preview_uploads(spark: SparkSession, store_dir: str, n: int = 10) -> DataFrame:
    """The first n lines of each uploaded file, as sent."""
    return uploads.preview_lines(_lines(spark, store_dir), n)


def repeated_report_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Uploads that repeat an earlier upload's lines exactly."""
    return uploads.repeated_files(_lines(spark, store_dir))


def ingest_outcomes(
    spark: SparkSession,
    store_dir: str,
    files: DataFrame,
    lines: DataFrame,
    out_dir: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    ledger = read_table(spark, store_dir, "batch_metadata")
    if out_dir is not None:
        earlier = _optional(spark, f"{out_dir}/batch_metadata")
        if earlier is not None:
            ledger = ledger.unionByName(earlier.select(*ledger.columns))
    return ingest.ingest_outcomes(files, lines, ledger, distinct)


def rejected_report_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Uploads that must not be ingested, with the reason, for quarantine."""
    return (
        ingest_outcomes(spark, store_dir, _files(spark, store_dir), _lines(spark, store_dir))
        .filter(F.col("outcome").isin("invalid", "refused"))
        .select("file_id", "batch_id", "outcome", "message", "lines")
    )


def _optional(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def store_files(spark: SparkSession, store_dir: str, files: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Check uploaded files and append the good ones to ``out_dir`` as batches; returns the outcome of each.

    ``files`` and ``lines`` are as in the upload tables, with one row per
    line. Written are the new fact rows, the ledger and audit rows of stored
    batches, and the quarantined files with their message.

    Facts are written first, as one partition per run whose key is derived
    from the batches the run stores, with dynamic partition overwrite: a rerun
    after a stop computes the same batches and rewrites the same partition
    instead of adding copies. The ledger rows are written after the facts,
    and a rerun refuses every batch the ledger already lists as completed.
    """
    facts = read_table(spark, store_dir, "operations")
    audit = read_table(spark, store_dir, "audit_log")
    earlier_facts = _optional(spark, f"{out_dir}/operations")
    earlier_audit = _optional(spark, f"{out_dir}/audit_log")
    base_fact_id = max(
        ingest.id_high_water(facts, audit),
        _max_id(earlier_facts, "id") if earlier_facts is not None else 0,
    )
    base_audit_id = max(_max_id(audit, "id"), _max_id(earlier_audit, "id") if earlier_audit is not None else 0)

    # Written, not cached: Spark computes a cached table anew when a table it
    # reads is appended to, here the ledger, which would then refuse every file.
    outcomes = materialize(ingest_outcomes(spark, store_dir, files, lines, out_dir, distinct=True), "ingest_outcomes")
    now = run_timestamp()
    completed = outcomes.filter(F.col("outcome") == "completed")
    # Which file a batch came from, told before its facts are written.
    completed.select("file_id", "batch_id").write.mode("append").parquet(f"{out_dir}/accepted")
    missing = completed
    if earlier_facts is not None:
        # A stopped run wrote these batches' facts, but not their ledger rows.
        written = written_by_ingest(earlier_facts).select(F.col("upload_batch_id").alias("batch_id")).distinct()
        missing = completed.join(written, "batch_id", "left_anti")
    key = missing.agg(ingest.run_key(missing).alias("k")).first()[0]
    new_facts = ingest.new_fact_rows(lines, missing, base_fact_id, now, distinct=True)
    (
        new_facts.withColumn(FACT_PARTITION, F.lit(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FACT_PARTITION)
        .parquet(f"{out_dir}/operations")
    )
    ingest.ledger_rows(completed, now).select(*BATCH_METADATA_SCHEMA.names).write.mode("append").parquet(
        f"{out_dir}/batch_metadata"
    )
    # Every stored batch without an audit row gets one, also those of a stopped run.
    unlogged = spark.read.parquet(f"{out_dir}/batch_metadata").filter("status = 'completed'")
    if earlier_audit is not None:
        logged = earlier_audit.select(F.regexp_extract("details", "^Batch (.*): [0-9]+ records$", 1).alias("batch_id"))
        unlogged = unlogged.join(logged, "batch_id", "left_anti")
    ingest.audit_rows(
        unlogged, base_audit_id, now, "INSERT_BATCH", "Batch %s: %d records", "record_count",
        ("upload_timestamp", "batch_id"),
    ).write.mode("append").parquet(f"{out_dir}/audit_log")
    # A file that an earlier run stored is refused now, but it is no reject.
    accepted = spark.read.parquet(f"{out_dir}/accepted").select("file_id").distinct()
    rejected = outcomes.filter(F.col("outcome") != "completed").join(accepted, "file_id", "left_anti").drop("last_dated_line")
    rejected.write.mode("append").parquet(f"{out_dir}/quarantine/files")
    lines.join(rejected.select("file_id"), "file_id", "left_semi").write.mode(
        "append"
    ).parquet(f"{out_dir}/quarantine/lines")
    return outcomes


def written_by_ingest(facts: DataFrame) -> DataFrame:
    """Stored facts that an ingest run wrote; a store may hold older ones."""
    return facts.where(F.col(FACT_PARTITION) != INITIAL_PARTITION) if FACT_PARTITION in facts.columns else facts.limit(0)


def _distinct_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """The uploaded lines without redelivered copies.

    Written once to the shared folder: validation, new rows and quarantine all
    read these lines, and a shuffle of every line is the dominant cost of an
    ingest.
    """
    return materialize(reports.distinct_lines(_lines(spark, store_dir)), "ingest_lines")


def ingest_report_files(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every uploaded file and append the good ones to the store as batches, as `store_files` does.

    Writes under ``out_dir`` (a new folder in the shared work area when not
    given), also the outcome per file, which is returned read back. With
    ``out_dir`` the store itself, the batches are appended to its current
    tables.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    if out_dir == store_dir:
        out_dir = table_root(spark, store_dir, "operations")
    outcomes = store_files(spark, store_dir, _files(spark, store_dir), _distinct_lines(spark, store_dir), out_dir)
    outcomes.select("file_id", "batch_id", "outcome", "message", "records_inserted").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def ingest_csv_reports(spark: SparkSession, store_dir: str, folder: str, uploads: DataFrame) -> DataFrame:
    """Take uploaded CSV files to stored facts; returns the facts this run added to the store.

    ``uploads`` has one row per file below ``folder``: file_id, path (as in
    Spark's ``_metadata.file_path``), batch_id, file_name and uploaded_at.
    Each file that passes the upload check and whose batch id is new becomes a
    batch of the store, with ledger and audit row; the others go to quarantine
    with their message (see `store_files`, also for a rerun after a stop).
    """
    files, lines = reports.read_csv_uploads(spark, folder, uploads)
    out_dir = table_root(spark, store_dir, "operations")
    outcomes = store_files(spark, store_dir, files, lines, out_dir)
    added = outcomes.filter(F.col("outcome") == "completed").select(F.col("batch_id").alias("upload_batch_id"))
    facts = written_by_ingest(read_table(spark, store_dir, "operations"))
    return facts.join(added, "upload_batch_id", "left_semi").select(
        "upload_batch_id", "operator_id", "pincode", "state", "date", "enrol_adult", "enrol_child", "bio_update", "demo_update")


def upload_quality_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per upload day: files, files passing the check, lines and cells needing repair."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return uploads.upload_quality_daily(_files(spark, store_dir), _lines(spark, store_dir), tz)
