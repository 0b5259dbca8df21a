"""Streaming alert jobs over stored facts arriving in insert order.

Both alerts depend on more than the arriving rows: a surge depends on the
trailing rows of its postal code, a risk score on its state's baseline over
all rows. Each micro-batch therefore appends its rows to the job's own copy
of the facts and recomputes only what the new rows can change: the series
of the postal codes they touch, or the scores of the states they touch. The
alert table is kept as versions; version n is version n-1 without the
touched keys plus their recomputed alerts, so the final version equals a
batch computation over all rows, late rows included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import rolling, scoring
from centrewatch.session import sized_broadcast, work_dir
from centrewatch.streaming.common import (
    VERSION_COL,
    latest_version,
    read_parts,
    run_to_end,
    store_source,
    table_stream,
    write_batch_part,
    write_version,
)


def _run_keyed_alerts(
    spark: SparkSession,
    facts_source: str,
    out_dir: str,
    key: str,
    recompute: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
) -> DataFrame:
    """Drive a stream whose alerts are recomputed per touched key."""
    stream = scoring.analysis_view(table_stream(spark, facts_source, max_files))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch_part(df, f"{out_dir}/facts", batch_id)
        facts = read_parts(spark, f"{out_dir}/facts").filter(F.col(VERSION_COL) <= batch_id).drop(VERSION_COL)
        touched = df.select(key).distinct()
        fresh = recompute(facts.join(touched, key, "left_semi"))
        previous = latest_version(spark, f"{out_dir}/alerts", batch_id)
        if previous is not None:
            fresh = previous.join(touched, key, "left_anti").unionByName(fresh)
        write_version(fresh, f"{out_dir}/alerts", batch_id)

    run_to_end(stream, on_batch, f"{out_dir}/_checkpoint")
    latest = latest_version(spark, f"{out_dir}/alerts")
    if latest is None:
        # No alert was ever raised: an empty result with the alert columns.
        facts = read_parts(spark, f"{out_dir}/facts")
        base = facts.drop(VERSION_COL) if facts is not None else scoring.analysis_view(spark.read.parquet(facts_source))
        return recompute(base.limit(0))
    return latest


SPIKE_ALERT_COLUMNS = ("id", "date", "pincode", "bio_update", "rolling_mean", "spike_z_score", "spike_severity")


def _series_key() -> F.Column:
    return F.struct("date", "state", "id")


def update_spike_alerts(
    df: DataFrame, batch_id: int, out_dir: str, window: int, z: float | None, settings: AuditSettings
) -> None:
    """Store a micro-batch's facts and write the surge alerts that hold with them.

    A new row, late or not, changes the frames of its own series only from
    its position on. Each micro-batch therefore recomputes, per touched postal
    code, the rows from its earliest new row onwards, with the W-1 rows before
    that as context; alerts before that point are kept. Picking the W-1
    context rows is a top-(W-1) per postal code, which Spark limits within
    each task before shuffling, so a large series costs W-1 rows per task.
    """
    spark = df.sparkSession
    facts_root, alerts_root = f"{out_dir}/facts", f"{out_dir}/alerts"
    write_batch_part(df, facts_root, batch_id)
    facts = read_parts(spark, facts_root).filter(F.col(VERSION_COL) <= batch_id).drop(VERSION_COL)
    starts = sized_broadcast(df.groupBy("pincode").agg(F.min(_series_key()).alias("_from")))
    touched = facts.join(starts, "pincode")
    later = touched.filter(_series_key() >= F.col("_from")).withColumn("_new", F.lit(True))
    newest_first = Window.partitionBy("pincode").orderBy(F.desc("date"), F.desc("state"), F.desc("id"))
    context = (
        touched.filter(_series_key() < F.col("_from"))
        .withColumn("_r", F.row_number().over(newest_first))
        .filter(F.col("_r") < window)
        .drop("_r")
        .withColumn("_new", F.lit(False))
    )
    rows = later.unionByName(context).drop("_from")
    fresh = rolling.detect_spikes(rows, settings, window, z, carry=("operator_id", "_new")).filter(F.col("_new"))
    fresh = fresh.select(*SPIKE_ALERT_COLUMNS, "state")
    previous = latest_version(spark, alerts_root, batch_id)
    if previous is not None:
        kept = (
            previous.join(starts, "pincode", "left")
            .filter(F.col("_from").isNull() | (_series_key() < F.col("_from")))
            .drop("_from")
        )
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    write_version(fresh, alerts_root, batch_id)


def run_spike_alerts(
    spark: SparkSession,
    facts_source: str,
    out_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    max_files: int | None = None,
) -> DataFrame:
    """Surge alerts kept equal to a batch detection as facts arrive."""
    size = settings.spike_window if window is None else window
    stream = scoring.analysis_view(table_stream(spark, facts_source, max_files))
    run_to_end(stream, lambda df, batch_id: update_spike_alerts(df, batch_id, out_dir, size, z, settings), f"{out_dir}/_checkpoint")
    latest = latest_version(spark, f"{out_dir}/alerts")
    if latest is None:
        # No alert was ever raised: an empty result with the alert columns.
        empty = rolling.detect_spikes(stream.sparkSession.read.parquet(facts_source).transform(scoring.analysis_view).limit(0), settings, size, z)
        return empty.select(*SPIKE_ALERT_COLUMNS)
    return latest.select(*SPIKE_ALERT_COLUMNS)


def stream_spike_alerts(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surge alerts over the store's facts read as a stream."""
    out_dir = out_dir or work_dir(spark, "stream_spike_alerts")
    return run_spike_alerts(spark, store_source(store_dir, "operations"), out_dir)


RISK_ALERT_COLUMNS = ("id", "operator_id", "state", "pincode", "date", "risk_score", "risk_level", "issues")


def run_risk_alerts(
    spark: SparkSession,
    facts_source: str,
    out_dir: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    max_files: int | None = None,
) -> DataFrame:
    """High-risk alerts against the baselines of all facts seen so far."""

    def recompute(facts: DataFrame) -> DataFrame:
        scored = scoring.issue_tags(scoring.score(facts, settings), settings)
        return scored.filter(F.col("risk_score") > settings.alert_score).select(*RISK_ALERT_COLUMNS)

    out = _run_keyed_alerts(spark, facts_source, out_dir, "state", recompute, max_files)
    return out.select(*RISK_ALERT_COLUMNS)


def stream_risk_alerts(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """High-risk alerts over the store's facts read as a stream."""
    out_dir = out_dir or work_dir(spark, "stream_risk_alerts")
    return run_risk_alerts(spark, store_source(store_dir, "operations"), out_dir)
