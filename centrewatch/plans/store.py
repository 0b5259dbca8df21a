"""Jobs over the audit store: lookups, reconciliations and upkeep.

Upkeep jobs never overwrite a table they read: they write the new version of
each changed table to a fresh folder and return what they wrote, read back.
With ``replace=True`` the new versions then become the store's current ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import ingest, repeats, scoring, uploads
from centrewatch.operators.cleaning import ingest_clean
from centrewatch.operators import store as ops_store
from centrewatch.plans.analytics import facts_view, score_operations
from centrewatch.schema import BATCH_METADATA_SCHEMA, FACT_PARTITION, INITIAL_PARTITION, OPERATIONS_SCHEMA, REPORT_HEADERS, STORE_TABLES
from centrewatch.session import materialize, run_timestamp, sized_broadcast, work_dir
from centrewatch.sources.reports import read_report_csv
from centrewatch.sources.tables import make_current, new_version_dir, read_table, table_path, table_root


def _t(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    return read_table(spark, store_dir, name)


def _version_dir(spark: SparkSession, store_dir: str, out_dir: str | None, replace: bool, job: str) -> str:
    """Where a job writes new versions: inside the store if they are to stay."""
    return out_dir or (new_version_dir(store_dir) if replace else work_dir(spark, job))


def fetch_operations(
    spark: SparkSession,
    store_dir: str,
    start_date=None,
    end_date=None,
    state: str | None = None,
    operator_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Stored facts with optional date, state and operator filters, for display."""
    return ops_store.fetch_operations(_t(spark, store_dir, "operations"), start_date, end_date, state, operator_id, limit)


def batch_info(spark: SparkSession, store_dir: str, batch_id: str | None = None) -> DataFrame:
    """One batch's ledger entry; the newest batch when no id is given."""
    return ops_store.batch_info(_t(spark, store_dir, "batch_metadata"), batch_id)


def list_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """All ledger entries, newest upload first."""
    return ops_store.list_batches(_t(spark, store_dir, "batch_metadata"))


def table_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """Store-wide row counts, date coverage and distinct states and operators."""
    return ops_store.table_stats(_t(spark, store_dir, "operations"), _t(spark, store_dir, "batch_metadata"))


def daily_volume(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily totals of biometric updates and adult enrolments."""
    return ops_store.daily_volume(_t(spark, store_dir, "operations"))


def cached_anomalies(spark: SparkSession, store_dir: str, min_risk_score: float = 70) -> DataFrame:
    """Facts whose cached score is at or above the minimum, highest first."""
    return ops_store.cached_anomalies(
        _t(spark, store_dir, "operations"), _t(spark, store_dir, "anomaly_cache"), min_risk_score
    )


def write_by_id(df: DataFrame, key: str, name: str, path: str, buckets: int) -> DataFrame:
    """Write rows as a table of ``buckets`` files by ``key``, each sorted, and read it back.

    Tables written so with equal ``buckets`` are joined on their keys without
    moving a row. The session's catalog has to know the table under ``name``.
    """
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def bucketed_score_join(
    spark: SparkSession, store_dir: str, min_risk_score: float = 70, buckets: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """As `cached_anomalies`, over facts and scores that are first stored in buckets by id.

    Worth it where the same tables are joined often: the shuffle is paid once,
    when they are written.
    """
    out_dir = out_dir or work_dir(spark, "by_id")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = out_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    facts = write_by_id(_t(spark, store_dir, "operations"), "id", f"facts_{run}", f"{out_dir}/facts", buckets)
    scores = write_by_id(_t(spark, store_dir, "anomaly_cache"), "operation_id", f"scores_{run}", f"{out_dir}/scores", buckets)
    return ops_store.cached_anomalies(facts, scores.hint("merge"), min_risk_score)


def batch_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Recorded against stored rows per batch id."""
    return ops_store.batch_reconciliation(_t(spark, store_dir, "batch_metadata"), _t(spark, store_dir, "operations"))


def audit_log_reconciliation(spark: SparkSession, store_dir: str) -> DataFrame:
    """Audit log batch entries checked against the ledger and the facts."""
    return ops_store.audit_log_reconciliation(
        _t(spark, store_dir, "audit_log"), _t(spark, store_dir, "batch_metadata"), _t(spark, store_dir, "operations")
    )


def cache_orphans(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cached scores whose fact row is gone."""
    return ops_store.cache_orphans(_t(spark, store_dir, "anomaly_cache"), _t(spark, store_dir, "operations"))


def cache_staleness(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Drift between cached scores and a fresh scoring."""
    return ops_store.cache_staleness(_t(spark, store_dir, "anomaly_cache"), score_operations(spark, store_dir, settings))


def duplicate_fact_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Fact contents stored more than once."""
    return ops_store.duplicate_fact_rows(_t(spark, store_dir, "operations"))


def pincode_state_conflicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Postal codes reported under more than one state."""
    return ops_store.pincode_state_conflicts(_t(spark, store_dir, "operations"))


def late_row_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """Days between activity date and insert time, per batch."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return ops_store.late_row_profile(_t(spark, store_dir, "operations"), tz)


def _append_facts(rows: DataFrame, out_dir: str) -> None:
    """Write new facts as their run's own partition; a rerun replaces only that partition."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FACT_PARTITION)
        .parquet(f"{out_dir}/operations")
    )


def _numbered(df: DataFrame, base: int) -> DataFrame:
    """Give rows consecutive ids after ``base`` without a global row number.

    Rows are numbered inside each partition; a table of partition sizes (one
    row per partition) gives each partition its offset. The rows are written
    once first, so both passes see the same partitions.
    """
    fixed = materialize(df.withColumn("_mid", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright(F.col("_mid"), 33)
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql import Window

    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint"))
    j = fixed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return j.withColumn(
        "id", F.lit(base).cast("bigint") + F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    ).drop("_part", "_n", "_first", "_offset", "_mid")


def ingest_batch(
    spark: SparkSession,
    store_dir: str,
    report: DataFrame,
    batch_id: str,
    file_name: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append one report to the store as a batch; returns (batch_id, records_inserted).

    Refuses a batch id the ledger already lists as completed, an empty
    report, and a report with no row left after cleaning. Rows whose date is
    in no accepted format are dropped. New facts get ids after the largest
    stored id. By default the rows are appended to the store's current
    tables, where its readers find them; a write failure leaves a
    'failed' ledger row with the error and is raised again.
    """
    # These three tables are only ever replaced together.
    out_dir = out_dir or table_root(spark, store_dir, "operations")
    ledger = _t(spark, store_dir, "batch_metadata")
    done = ledger.filter((F.col("batch_id") == F.lit(batch_id)) & (F.col("status") == "completed"))
    if not done.isEmpty():
        raise ValueError(f"Batch id already completed: {batch_id}")
    if report.isEmpty():
        raise ValueError("Cannot insert empty DataFrame")
    clean = ingest_clean(report)
    count = clean.count()
    if count == 0:
        raise ValueError("No valid records remaining after validation")
    audit = _t(spark, store_dir, "audit_log")
    base = ingest.id_high_water(_t(spark, store_dir, "operations"), audit)
    now = run_timestamp()
    rows = _numbered(clean.select(*[c for c in OPERATIONS_SCHEMA.names if c in clean.columns]), base).select(
        "id", "operator_id", "pincode", "state", "date", "enrol_adult", "enrol_child", "bio_update", "demo_update",
        F.lit(batch_id).alias("upload_batch_id"), now.alias("created_at"), F.lit(batch_id).alias(FACT_PARTITION),
    )
    ledger_cols = "batch_id string, record_count bigint, file_name string, status string, error_message string"
    try:
        _append_facts(rows, out_dir)
    except Exception as error:
        failed = spark.createDataFrame([(batch_id, 0, file_name, "failed", str(error))], ledger_cols)
        failed.select("batch_id", now.alias("upload_timestamp"), "record_count", "file_name", "status",
                      "error_message").select(*BATCH_METADATA_SCHEMA.names).write.mode("append").parquet(
            f"{out_dir}/batch_metadata"
        )
        raise
    done_row = spark.createDataFrame([(batch_id, count, file_name, "completed", None)], ledger_cols)
    done_row.select("batch_id", now.alias("upload_timestamp"), "record_count", "file_name", "status",
                    "error_message").select(*BATCH_METADATA_SCHEMA.names).write.mode("append").parquet(
        f"{out_dir}/batch_metadata"
    )
    audit_base = int(audit.agg(F.max("id")).first()[0] or 0)
    change = done_row.select("batch_id", F.col("record_count").alias("records_inserted"))
    ingest.audit_rows(
        change, audit_base, now, "INSERT_BATCH", "Batch %s: %d records", "records_inserted",
        last_id=F.lit(base + count),
    ).write.mode("append").parquet(f"{out_dir}/audit_log")
    return change


def ingest_csv_report(
    spark: SparkSession,
    store_dir: str,
    path: str,
    batch_id: str,
    null_tokens: Iterable[str] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Check an uploaded CSV report and append it to the store as a batch.

    A report that fails the upload check is not stored; the error tells the
    first reason. Otherwise as `ingest_batch`.
    """
    report = read_report_csv(spark, [path], null_tokens)
    header = F.lit(",".join(c for c in report.columns if c != "source_file"))
    padded = report.select("*", *[F.lit(None).cast("string").alias(h) for h in REPORT_HEADERS if h not in report.columns])
    flags = padded.agg(*[F.max(flag).alias(name) for name, flag in uploads.line_flags().items()])
    message = flags.select(uploads.verdict_message(header, {name: F.col(name) for name in flags.columns})).first()[0]
    if message != uploads.MSG_VALID:
        raise ValueError(message)
    return ingest_batch(spark, store_dir, report, batch_id, path.rsplit("/", 1)[-1], out_dir)


def upsert_scores(
    spark: SparkSession,
    store_dir: str,
    scores: DataFrame,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Insert or replace cached scores by operation id; ids with no fact are not stored.

    ``scores`` has operation_id, risk_score, risk_level, deviation_score and
    is_ghost_pattern; calculated_at is set to the run time. The merged cache
    is written to ``out_dir/anomaly_cache``; with ``replace`` the store uses it.
    """
    out_dir = _version_dir(spark, store_dir, out_dir, replace, "score_cache")
    facts = _t(spark, store_dir, "operations")
    cache = _t(spark, store_dir, "anomaly_cache")
    fresh = scores.select(
        "operation_id", "risk_score", "risk_level", "deviation_score", "is_ghost_pattern",
        run_timestamp().alias("calculated_at"),
    )
    merged = ops_store.merge_scores(cache, fresh, facts)
    merged.write.mode("overwrite").parquet(f"{out_dir}/anomaly_cache")
    if replace:
        make_current(spark, store_dir, out_dir, ("anomaly_cache",))
    return spark.read.parquet(f"{out_dir}/anomaly_cache")


def refresh_score_cache(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    replace: bool = False,
) -> DataFrame:
    """Score every fact anew and write the scores as the new cache, which is returned.

    Every fact gets a fresh score and ids without a fact have no place in the
    cache, so nothing of the old cache is read. The new one is written to
    its own folder (``out_dir/anomaly_cache``), never over the old; with
    ``replace`` the store then uses it.
    """
    out_dir = _version_dir(spark, store_dir, out_dir, replace, "score_cache")
    facts = _t(spark, store_dir, "operations").where("id is not null")
    now = run_timestamp()
    fresh = scoring.score_operations(facts, settings).select(
        F.col("id").alias("operation_id"),
        "risk_score",
        "risk_level",
        "deviation_score",
        "is_ghost_pattern",
        now.alias("calculated_at"),
    )
    fresh.write.mode("overwrite").parquet(f"{out_dir}/anomaly_cache")
    if replace:
        make_current(spark, store_dir, out_dir, ("anomaly_cache",))
    return spark.read.parquet(f"{out_dir}/anomaly_cache")


def repair_store(spark: SparkSession, store_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Bring the ledger and the score cache into agreement with the stored facts.

    Every batch with facts gets a 'completed' ledger row without an error and
    with their number; a ledger row without facts keeps its status and counts
    0. Scores of facts that are gone leave the cache. Returns the ledger rows
    that were added or changed: batch_id, old_status, old_count, new_status,
    new_count. With ``replace`` the store uses both repaired tables, which
    become current together, once they are written.
    """
    out_dir = _version_dir(spark, store_dir, out_dir, replace, "repair")
    facts = _t(spark, store_dir, "operations")
    ledger = _t(spark, store_dir, "batch_metadata").withColumn("_old", F.lit(True))
    stored = facts.groupBy(F.col("upload_batch_id").alias("batch_id")).agg(F.count("*").alias("_stored"))
    has_facts = F.col("_stored").isNotNull()
    judged = materialize(ledger.join(stored, "batch_id", "full").withColumns({
        "new_status": F.when(has_facts, F.lit("completed")).otherwise(F.col("status")),
        "new_count": F.coalesce("_stored", F.lit(0).cast("bigint")),
        "new_error": F.when(~has_facts, F.col("error_message")),
    }), "repair")
    judged.select(
        "batch_id", "upload_timestamp", F.col("new_count").alias("record_count"), "file_name",
        F.col("new_status").alias("status"), F.col("new_error").alias("error_message"),
    ).write.mode("overwrite").parquet(f"{out_dir}/batch_metadata")
    cache = _t(spark, store_dir, "anomaly_cache")
    cache.join(facts.select(F.col("id").alias("operation_id")), "operation_id", "left_semi").write.mode("overwrite").parquet(
        f"{out_dir}/anomaly_cache")
    if replace:
        make_current(spark, store_dir, out_dir, ("batch_metadata", "anomaly_cache"))
    same = (F.col("status").eqNullSafe(F.col("new_status")) & F.col("record_count").eqNullSafe(F.col("new_count"))
            & F.col("error_message").eqNullSafe(F.col("new_error")))
    return judged.where(F.col("_old").isNull() | ~same).select(
        "batch_id", F.col("status").alias("old_status"), F.col("record_count").alias("old_count"), "new_status", "new_count")


def rescore_changed_states(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    replace: bool = False,
) -> DataFrame:
    """Bring the score cache up to date by scoring only states that have facts without a cached score.

    A state's baseline depends on its own facts alone, so all other entries
    hold and are kept as they are. Returns the facts that are new or whose
    risk_score changed: id, state, old_score, risk_score, risk_level. The
    updated cache is written as by `upsert_scores`; a run that stops before
    that leaves the old one, from which the next run starts again.
    """
    view = facts_view(spark, store_dir)
    cached = _t(spark, store_dir, "anomaly_cache").select(F.col("operation_id").alias("id"), F.col("risk_score").alias("old_score"))
    touched = view.select("id", "state").join(cached, "id", "left_anti").select("state").distinct()
    scored = scoring.score(view.join(sized_broadcast(touched), "state", "left_semi"), settings)
    fresh = materialize(scored.select("id", "state", "risk_score", "risk_level", "deviation_score", "is_ghost_pattern"), "rescored")
    upsert_scores(spark, store_dir, fresh.withColumnRenamed("id", "operation_id"), out_dir, replace)
    changed = ~F.col("old_score").eqNullSafe(F.col("risk_score"))
    return fresh.join(cached, "id", "left").where(changed).select("id", "state", "old_score", "risk_score", "risk_level")


def _remove_batches(spark: SparkSession, store_dir: str, removed: DataFrame, out_dir: str, replace: bool) -> DataFrame:
    """Write new versions of the store's tables without some batches; returns the audit rows this adds.

    ``removed`` has batch_id and the number of its facts, deleted_records.
    """
    facts = _t(spark, store_dir, "operations")
    ledger = _t(spark, store_dir, "batch_metadata")
    cache = _t(spark, store_dir, "anomaly_cache")
    audit = _t(spark, store_dir, "audit_log")
    ids = sized_broadcast(removed.select("batch_id"))
    by_batch = F.col("upload_batch_id") == F.col("batch_id")
    run = F.coalesce(FACT_PARTITION, F.lit(INITIAL_PARTITION)) if FACT_PARTITION in facts.columns else F.lit(INITIAL_PARTITION)
    facts.join(ids, by_batch, "left_anti").withColumn(FACT_PARTITION, run).write.mode("overwrite").partitionBy(
        FACT_PARTITION).parquet(f"{out_dir}/operations")
    ledger.join(ids, "batch_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/batch_metadata")
    gone = facts.join(ids, by_batch, "left_semi").select(F.col("id").alias("operation_id"))
    cache.join(gone, "operation_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/anomaly_cache")
    base = audit.agg(F.max("id")).first()[0] or 0
    log_rows = ingest.audit_rows(
        removed, base, run_timestamp(), "DELETE_BATCH", "Deleted batch %s: %d records", "deleted_records",
        last_id=F.lit(ingest.id_high_water(facts, audit)),
    )
    audit.unionByName(log_rows, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out_dir}/audit_log")
    if replace:
        make_current(spark, store_dir, out_dir, STORE_TABLES)
    return spark.read.parquet(f"{out_dir}/audit_log").filter(F.col("id") > F.lit(base))


def delete_batch(
    spark: SparkSession,
    store_dir: str,
    batch_id: str | None = None,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Remove one batch: its facts, ledger row and cached scores, logging the count.

    With no id given the newest ledger batch is removed (undo of the last
    upload). The new versions of the four tables are written under
    ``out_dir``; the source tables are only read. With ``replace`` the store
    uses the new versions once all are written. An unknown id succeeds and
    logs 0 records.
    """
    out_dir = _version_dir(spark, store_dir, out_dir, replace, "delete_batch")
    if batch_id is None:
        batch_id = ops_store.newest_batch_id(_t(spark, store_dir, "batch_metadata")).first()[0]
    deleted = _t(spark, store_dir, "operations").filter(F.col("upload_batch_id") == F.lit(batch_id)).count()
    change = spark.createDataFrame([(batch_id, deleted)], "batch_id string, deleted_records bigint")
    return _remove_batches(spark, store_dir, change, out_dir, replace).select(
        F.lit(batch_id).alias("batch_id"),
        F.regexp_extract("details", r": ([0-9]+) records$", 1).cast("bigint").alias("deleted_records"),
    )


def purge_repeated_batches(
    spark: SparkSession,
    store_dir: str,
    percent: int = 90,
    out_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Remove batches that merely repeat an earlier one, as left by uploading a report twice.

    Which batches go is told by `operators.repeats.repeated_batches`; they are
    removed as by `delete_batch`, all at once. Their facts are kept under
    ``out_dir/removed_operations``, written before any table changes.
    """
    out_dir = _version_dir(spark, store_dir, out_dir, replace, "purge")
    facts = _t(spark, store_dir, "operations")
    found = repeats.repeated_batches(facts, percent)
    found.write.parquet(f"{out_dir}/removed_batches")
    found = spark.read.parquet(f"{out_dir}/removed_batches")
    ids = sized_broadcast(found.select("batch_id"))
    facts.join(ids, F.col("upload_batch_id") == F.col("batch_id"), "left_semi").write.parquet(f"{out_dir}/removed_operations")
    _remove_batches(spark, store_dir, found.select("batch_id", F.col("rows").alias("deleted_records")), out_dir, replace)
    return found


def copy_store(spark: SparkSession, store_dir: str, dest: str) -> None:
    """Make ``dest`` a store of its own with the same tables, which jobs may change."""
    for name in STORE_TABLES:
        _t(spark, store_dir, name).write.mode("errorifexists").parquet(table_path(dest, name))


def snapshot_store(spark: SparkSession, store_dir: str, dest: str | None = None) -> DataFrame:
    """Copy the four store tables to a dated folder and report the copied rows.

    Each table is read once as a fixed list of files, so the copy is a
    consistent state of that table; counts are taken from the copies.
    """
    if dest is None:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
        dest = f"{work_dir(spark, 'snapshot')}/{stamp}"
    counts = []
    for name in STORE_TABLES:
        _t(spark, store_dir, name).write.mode("errorifexists").parquet(f"{dest}/{name}")
        counts.append(spark.read.parquet(f"{dest}/{name}").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_scored_operations(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write scored facts with their reasons as a table partitioned by date.

    A rerun into the same folder replaces the earlier output, but only when
    it has succeeded: until then `read_table` finds the earlier one there.
    """
    out_dir = out_dir or work_dir(spark, "export")
    scored = scoring.issue_tags(score_operations(spark, store_dir, settings), settings)
    version = new_version_dir(out_dir)
    path = f"{version}/scored_operations"
    # Rows of a date come together, so it gets few files; a large date is split over tasks.
    scored.select(
        "id", "state", "date", "pincode", "risk_score", "risk_level", "is_ghost_pattern", "issues"
    ).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
    make_current(spark, out_dir, version, ("scored_operations",))
    back = spark.read.parquet(path)
    return back.select("id", "state", "date", "pincode", "risk_score", "risk_level", "is_ghost_pattern", "issues")
