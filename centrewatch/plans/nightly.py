"""The nightly run: from waiting uploads to a store whose scores cover all facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.plans import store, uploads
from centrewatch.session import materialize, work_dir
from centrewatch.sources.reports import distinct_lines
from centrewatch.sources.tables import read_table, table_root


def nightly_store_update(
    spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS, replace: bool = False
) -> DataFrame:
    """Ingest the waiting uploads, score all facts anew and renew the score cache.

    Returns one row per batch that has facts: batch_id, rows, ingested_rows
    (of this run), high_risk_rows, avg_score, as readers of the updated store
    see them. With ``replace`` this is the store itself, else a copy of it.

    A run that stops can simply be started again: batches already in the
    ledger are not stored twice, facts without a ledger row get one, and the
    old score cache stays in use until the new one is complete.
    """
    target = store_dir
    if not replace:
        target = work_dir(spark, "nightly")
        store.copy_store(spark, store_dir, target)
    lines = materialize(distinct_lines(read_table(spark, store_dir, "report_lines")), "ingest_lines")
    outcomes = uploads.store_files(
        spark, target, read_table(spark, store_dir, "upload_files"), lines, table_root(spark, target, "operations"))
    store.refresh_score_cache(spark, target, settings=settings, replace=True)

    ingested = outcomes.filter("outcome = 'completed'").select("batch_id", F.col("records_inserted").alias("ingested_rows"))
    facts = read_table(spark, target, "operations").select("id", F.col("upload_batch_id").alias("batch_id"))
    scores = read_table(spark, target, "anomaly_cache").select(F.col("operation_id").alias("id"), "risk_score")
    per_batch = facts.join(scores, "id", "left").groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("risk_score") > settings.alert_score).alias("high_risk_rows"),
        F.avg("risk_score").alias("avg_score"))
    return per_batch.join(ingested, "batch_id", "left").select(
        "batch_id", "rows", F.coalesce("ingested_rows", F.lit(0)).cast("bigint").alias("ingested_rows"), "high_risk_rows", "avg_score")
