"""The dashboard's headline counts, kept current while facts are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import scoring
from centrewatch.schema import COUNT_COLUMNS
from centrewatch.session import materialize, work_dir
from centrewatch.streaming.alerts import update_spike_alerts
from centrewatch.streaming.common import (
    VERSION_COL,
    latest_version,
    read_parts,
    run_to_end,
    store_source,
    table_stream,
    write_version,
)

HEADLINES = ("total_rows", "high_risk_rows", "high_bio_rows", "spike_rows")
_VIEW = ("id", "operator_id", "pincode", "state", "date", *COUNT_COLUMNS)
_PROFILE = ("state", *COUNT_COLUMNS)


def _unseen(df: DataFrame, facts_root: str, batch_id: int) -> DataFrame:
    """The micro-batch's facts, each id once, without those that earlier ones brought.

    Ids rise with time, so the range of the new ids leaves little of the
    stored facts to compare with.
    """
    new = materialize(df.select(*_VIEW).dropDuplicates(["id"]), "stream_dashboard")
    stored = read_parts(df.sparkSession, facts_root)
    if stored is None:
        return new
    low, high = new.agg(F.min("id"), F.max("id")).first()
    earlier = stored.filter((F.col(VERSION_COL) < batch_id) & F.col("id").between(low, high)).select("id")
    return new.join(earlier, "id", "left_anti").select(*_VIEW)


def headline_counts(profile: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row of counts over facts given as (state, counts, rows): how many rows have these values.

    A fact's risk follows from its counts and its state's baseline, and the
    baseline from how often each value occurs, so no single fact is needed.
    """
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")
    return scoring.with_risk(profile, settings, weight="rows").agg(
        rows(F.lit(True)).alias("total_rows"),
        rows(F.col("risk_score") > settings.alert_score).alias("high_risk_rows"),
        rows(F.col("bio_update") > settings.bio_threshold).alias("high_bio_rows"))


def run_dashboard(
    spark: SparkSession,
    facts_source: str,
    out_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
    max_files: int | None = None,
) -> DataFrame:
    """Headline counts equal to `plans.dashboard.dashboard_refresh` over all facts that have arrived.

    Every micro-batch publishes them as a new version of ``out_dir/headlines``,
    which `latest_version` reads. Between micro-batches the job keeps how
    often each combination of counts occurs in a state, to which new facts
    add, and the current surges. Every table is written per micro-batch, so one
    that is retried after a stop counts once, and so does a fact delivered again.
    """
    size = settings.spike_window if window is None else window
    profile_root, headline_root = f"{out_dir}/profile", f"{out_dir}/headlines"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        new = materialize(_unseen(df, f"{out_dir}/facts", batch_id), "stream_dashboard")
        update_spike_alerts(new, batch_id, out_dir, size, z, settings)
        profile = new.groupBy(*_PROFILE).agg(F.count("*").alias("rows"))
        previous = latest_version(spark, profile_root, batch_id)
        if previous is not None:
            profile = previous.unionByName(profile).groupBy(*_PROFILE).agg(F.sum("rows").alias("rows"))
        write_version(profile, profile_root, batch_id)
        # Nothing can be read as long as no surge was ever found.
        surges = latest_version(spark, f"{out_dir}/alerts", batch_id + 1)
        found = surges.count() if surges is not None else 0
        counts = headline_counts(latest_version(spark, profile_root, batch_id + 1), settings)
        write_version(counts.withColumn("spike_rows", F.lit(found).cast("bigint")).select(*HEADLINES), headline_root, batch_id)

    stream = scoring.analysis_view(table_stream(spark, facts_source, max_files))
    run_to_end(stream, on_batch, f"{out_dir}/_checkpoint")
    latest = latest_version(spark, headline_root)
    if latest is None:
        return spark.range(1).select(*[F.lit(0).cast("bigint").alias(name) for name in HEADLINES])
    return latest.select(*HEADLINES)


def stream_dashboard_refresh(
    spark: SparkSession, store_dir: str, out_dir: str | None = None, window: int | None = None, z: float | None = None
) -> DataFrame:
    """The dashboard's headline counts over the store's facts read as a stream."""
    out_dir = out_dir or work_dir(spark, "stream_dashboard")
    return run_dashboard(spark, store_source(store_dir, "operations"), out_dir, window, z)
