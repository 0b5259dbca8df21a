"""Queries and consistency checks over the audit store's four tables."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT_DETAILS = r"^Batch (.+): ([0-9]+) records$"
DELETE_DETAILS = r"^Deleted batch (.+): ([0-9]+) records$"


def _as_date(value):
    if value is None or value == "":
        return None
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value
    return F.to_date(F.lit(str(value)))


def fetch_operations(
    ops: DataFrame,
    start_date=None,
    end_date=None,
    state: str | None = None,
    operator_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Facts filtered by optional, ANDed conditions, ordered by date, state, id.

    Date bounds are inclusive; state and operator match stored text exactly.
    An empty value means no filter; a limit of 0 or below means no limit.
    The filters reach the Parquet scan; with a limit Spark keeps only the top
    rows of each task before merging.
    """
    df = ops
    start, end = _as_date(start_date), _as_date(end_date)
    if start is not None:
        df = df.filter(F.col("date") >= start)
    if end is not None:
        df = df.filter(F.col("date") <= end)
    if state:
        df = df.filter(F.col("state") == F.lit(state))
    if operator_id:
        df = df.filter(F.col("operator_id") == F.lit(operator_id))
    df = df.orderBy("date", "state", "id")
    if limit is not None and limit > 0:
        df = df.limit(int(limit))
    return df


def newest_batch_id(ledger: DataFrame) -> DataFrame:
    """One-row frame with the batch id of the newest ledger entry."""
    return ledger.agg(
        F.max_by("batch_id", F.struct(F.col("upload_timestamp"), F.col("batch_id"))).alias("_batch")
    )


def batch_info(ledger: DataFrame, batch_id: str | None = None) -> DataFrame:
    """The ledger row of one batch (the newest when no id is given); none when unknown."""
    if batch_id is not None:
        return ledger.filter(F.col("batch_id") == F.lit(batch_id))
    return ledger.join(newest_batch_id(ledger), F.col("batch_id") == F.col("_batch")).drop("_batch")


def list_batches(ledger: DataFrame) -> DataFrame:
    """Every ledger row without its error text, newest first."""
    return ledger.select("batch_id", "upload_timestamp", "record_count", "file_name", "status").orderBy(
        F.desc_nulls_last("upload_timestamp"), "batch_id"
    )


def table_stats(ops: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact and ledger rows, date coverage and exact distinct states and operators."""
    facts = ops.agg(
        F.count("*").alias("total_records"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("state").alias("unique_states"),
        F.count_distinct("operator_id").alias("unique_operators"),
    )
    batches = ledger.agg(F.count("*").alias("total_batches"))
    return facts.crossJoin(batches).select(
        "total_records", "total_batches", "min_date", "max_date", "unique_states", "unique_operators"
    )


def daily_volume(ops: DataFrame) -> DataFrame:
    """Sums of biometric updates and adult enrolments per date, ascending."""
    return (
        ops.groupBy("date")
        .agg(F.sum("bio_update").alias("bio_update"), F.sum("enrol_adult").alias("enrol_adult"))
        .orderBy("date")
    )


def cached_anomalies(ops: DataFrame, cache: DataFrame, min_risk_score: float = 70) -> DataFrame:
    """Facts with a cached score at or above the minimum, highest first.

    The score filter is applied to the cache before the join, so only
    qualifying cache rows are shuffled.
    """
    hits = cache.filter(F.col("risk_score") >= F.lit(float(min_risk_score))).select(
        F.col("operation_id").alias("id"),
        "risk_score",
        "risk_level",
        "deviation_score",
        "is_ghost_pattern",
        "calculated_at",
    )
    return ops.join(hits, "id").orderBy(F.desc("risk_score"), "id")


def batch_reconciliation(ledger: DataFrame, ops: DataFrame) -> DataFrame:
    """Ledger counts against stored rows per batch id, with a verdict."""
    stored = ops.groupBy("upload_batch_id").agg(F.count("*").alias("stored")).withColumnRenamed(
        "upload_batch_id", "batch_id"
    )
    led = ledger.select("batch_id", "status", F.col("record_count").alias("recorded"), F.lit(True).alias("_ledger"))
    j = led.join(stored, "batch_id", "full")
    stored_n = F.coalesce(F.col("stored"), F.lit(0).cast("bigint"))
    verdict = (
        F.when(F.col("_ledger").isNull(), F.lit("no_ledger"))
        .when((F.col("status") == "failed") & (stored_n > 0), F.lit("failed_with_rows"))
        .when(~F.col("recorded").eqNullSafe(stored_n), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("batch_id", "status", "recorded", stored_n.alias("stored"), verdict.alias("verdict"))


def audit_log_reconciliation(audit: DataFrame, ledger: DataFrame, ops: DataFrame) -> DataFrame:
    """Batch entries of the audit log, summed per batch and checked against ledger and facts."""
    details = F.col("details")
    ins_id = F.regexp_extract(details, INSERT_DETAILS, 1)
    del_id = F.regexp_extract(details, DELETE_DETAILS, 1)
    parsed = audit.select(
        F.when(details.rlike(INSERT_DETAILS), F.lit("insert"))
        .when(details.rlike(DELETE_DETAILS), F.lit("delete"))
        .alias("_kind"),
        F.when(details.rlike(INSERT_DETAILS), ins_id).otherwise(del_id).alias("batch_id"),
        F.when(details.rlike(INSERT_DETAILS), F.regexp_extract(details, INSERT_DETAILS, 2))
        .otherwise(F.regexp_extract(details, DELETE_DETAILS, 2))
        .try_cast("bigint")
        .alias("_n"),
    ).filter(F.col("_kind").isNotNull())
    per_batch = parsed.groupBy("batch_id").agg(
        F.count_if(F.col("_kind") == "insert").alias("inserts"),
        F.count_if(F.col("_kind") == "delete").alias("deletes"),
        F.coalesce(F.sum(F.when(F.col("_kind") == "insert", F.col("_n"))), F.lit(0)).cast("bigint").alias("inserted_records"),
        F.coalesce(F.sum(F.when(F.col("_kind") == "delete", F.col("_n"))), F.lit(0)).cast("bigint").alias("deleted_records"),
    )
    in_ledger = ledger.select("batch_id").distinct().withColumn("in_ledger", F.lit(True))
    stored = ops.groupBy("upload_batch_id").agg(F.count("*").alias("stored")).withColumnRenamed(
        "upload_batch_id", "batch_id"
    )
    j = per_batch.join(in_ledger, "batch_id", "left").join(stored, "batch_id", "left")
    return j.select(
        "batch_id",
        "inserts",
        "deletes",
        "inserted_records",
        "deleted_records",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("stored", F.lit(0).cast("bigint")).alias("stored"),
    )


def cache_orphans(cache: DataFrame, ops: DataFrame) -> DataFrame:
    """Cached scores whose fact row no longer exists."""
    return cache.join(ops.select(F.col("id").alias("operation_id")), "operation_id", "left_anti")


def cache_staleness(cache: DataFrame, scored: DataFrame) -> DataFrame:
    """Cached score and level against a fresh scoring, per cached fact."""
    c = cache.select(
        F.col("operation_id").alias("id"),
        F.col("risk_score").alias("cached_score"),
        F.col("risk_level").alias("cached_level"),
    )
    fresh = scored.select("id", F.col("risk_score").alias("fresh_score"), F.col("risk_level").alias("fresh_level"))
    j = c.join(fresh, "id")
    return j.select(
        "id",
        "cached_score",
        "fresh_score",
        (F.col("fresh_score") - F.col("cached_score")).alias("score_change"),
        "cached_level",
        "fresh_level",
        (~F.col("cached_level").eqNullSafe(F.col("fresh_level"))).alias("level_changed"),
    )


CONTENT_COLUMNS = (
    "operator_id",
    "pincode",
    "state",
    "date",
    "enrol_adult",
    "enrol_child",
    "bio_update",
    "demo_update",
)


def duplicate_fact_rows(ops: DataFrame) -> DataFrame:
    """Fact contents stored more than once, with copy count, batches and ids.

    Copies are counted first, with map-side combining; batches and ids are
    gathered only for contents stored more than once. Nulls equal each other.
    """
    repeated = ops.groupBy(*CONTENT_COLUMNS).agg(F.count("*").alias("copies")).filter("copies > 1").alias("r")
    same = reduce(and_, [F.col(f"o.{c}").eqNullSafe(F.col(f"r.{c}")) for c in CONTENT_COLUMNS])
    return (
        ops.alias("o").join(repeated, same).select("o.*", "copies")
        .groupBy(*CONTENT_COLUMNS, "copies")
        .agg(
            F.count_distinct("upload_batch_id").alias("batches"),
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
    )


def state_key(c) -> F.Column:
    """A state name without < and >, stripped and lower-cased."""
    from centrewatch.functions.cleaning import strip_whitespace

    return F.lower(strip_whitespace(F.regexp_replace(c, "[<>]", "")))


def pincode_state_conflicts(ops: DataFrame) -> DataFrame:
    """Postal codes reported under two or more states, with the main state's share."""
    coded = ops.filter(F.col("pincode").rlike("^[0-9]+$")).select("pincode", state_key(F.col("state")).alias("_key"))
    per_key = coded.groupBy("pincode", "_key").agg(F.count("*").alias("_rows"))
    per_code = per_key.groupBy("pincode").agg(
        F.count("*").alias("states"),
        F.sum("_rows").alias("rows"),
        F.min_by("_key", F.struct((-F.col("_rows")).alias("n"), F.col("_key").alias("k"))).alias("top_state"),
        F.max("_rows").alias("_top_rows"),
    )
    return per_code.filter(F.col("states") >= 2).select(
        "pincode",
        "states",
        F.col("rows").cast("bigint").alias("rows"),
        "top_state",
        (F.col("_top_rows") / F.col("rows")).alias("top_share"),
    )


def utc_date(ts: F.Column, session_tz: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def late_row_profile(ops: DataFrame, session_tz: str) -> DataFrame:
    """Per batch: how many days after the activity date its rows were stored."""
    lag = F.datediff(utc_date(F.col("created_at"), session_tz), F.col("date"))
    rows = ops.filter(F.col("created_at").isNotNull()).withColumn("_lag", lag)
    return rows.groupBy("upload_batch_id").agg(
        F.count("*").alias("rows"),
        F.min("_lag").cast("int").alias("min_lag"),
        F.max("_lag").cast("int").alias("max_lag"),
        F.count_if(F.col("_lag") > 7).alias("late_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def merge_scores(cache: DataFrame, fresh: DataFrame, facts: DataFrame) -> DataFrame:
    """Replace cached scores by fresh ones per operation id; drop ids with no fact.

    An anti join keeps cached rows that got no fresh score, a semi join keeps
    only ids that still exist, and the fresh rows are added.
    """
    ids = facts.select(F.col("id").alias("operation_id"))
    kept = cache.join(fresh.select("operation_id"), "operation_id", "left_anti").join(ids, "operation_id", "left_semi")
    return kept.unionByName(fresh.join(ids, "operation_id", "left_semi").select(*cache.columns))
