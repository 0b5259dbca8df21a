"""Dashboard and audit report jobs: headline counts, trend tables, findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import rolling, scoring
from centrewatch.operators import store as ops_store
from centrewatch.plans.analytics import facts_view
from centrewatch.schema import COUNT_COLUMNS
from centrewatch.session import materialize, work_dir


def _analysed(spark: SparkSession, store_dir: str) -> DataFrame:
    """The facts as analysis reads them, with the columns that scores and surges need.

    Written once, since baselines, scores, surges and totals each read them.
    """
    return materialize(facts_view(spark, store_dir).select(
        "id", "operator_id", "pincode", "state", "date", *COUNT_COLUMNS), "dashboard")


def _per_state(scored: DataFrame, cfg: AuditSettings) -> DataFrame:
    """One small row per state carrying everything the headline tables need.

    The dashboard's counts, level distribution and state deviation index all
    derive from this one aggregation, so the scored rows are read once.
    """
    return scored.groupBy("state").agg(
        F.count("*").alias("rows"),
        F.sum("deviation_score").alias("dev_sum"),
        F.count_if(F.col("risk_score") > cfg.alert_score).alias("high_risk_rows"),
        F.count_if((F.col("risk_score") > cfg.low_max) & (F.col("risk_score") <= cfg.alert_score)).alias("medium_risk_rows"),
        F.count_if(F.col("bio_update") > cfg.bio_threshold).alias("high_bio_rows"),
        F.count_if(F.col("is_ghost_pattern")).alias("ghost_rows"),
        *[F.count_if(F.col("risk_level") == lvl).alias(f"level_{lvl}") for lvl in ("Low", "Medium", "High")],
    )


def _totals(per_state: DataFrame) -> DataFrame:
    cols = ["rows", "high_risk_rows", "medium_risk_rows", "high_bio_rows", "ghost_rows"]
    return per_state.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def dashboard_refresh(
    spark: SparkSession,
    store_dir: str,
    out_dir: str | None = None,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the dashboard; returns its one row of headline counts.

    Also writes the tables the dashboard shows under ``out_dir``: daily
    volume, the state deviation index (8 states), the spike table and the
    risk level distribution.
    """
    out_dir = out_dir or work_dir(spark, "dashboard")
    view = _analysed(spark, store_dir)
    per_state = materialize(_per_state(scoring.score(view, settings), settings), "dashboard")
    spikes = rolling.detect_spikes(view, settings, window, z)
    spikes.select("date", "pincode", "state", "bio_update", "rolling_mean").orderBy(
        F.desc("rolling_mean"), "date", "pincode"
    ).write.mode("overwrite").parquet(f"{out_dir}/spikes")
    ops_store.daily_volume(view).write.mode("overwrite").parquet(
        f"{out_dir}/daily_volume"
    )
    per_state.select("state", (F.col("dev_sum") / F.col("rows")).alias("avg_deviation")).orderBy(
        F.desc("avg_deviation"), "state"
    ).limit(8).write.mode("overwrite").parquet(f"{out_dir}/state_deviation_index")
    levels = per_state.agg(*[F.coalesce(F.sum(f"level_{lvl}"), F.lit(0)).cast("bigint").alias(lvl) for lvl in ("Low", "Medium", "High")])
    levels.select(
        F.explode(F.array(*[F.struct(F.lit(lvl).alias("risk_level"), F.col(lvl).alias("rows")) for lvl in ("Low", "Medium", "High")])).alias("d")
    ).select("d.*").write.mode("overwrite").parquet(f"{out_dir}/risk_distribution")
    spike_rows = spark.read.parquet(f"{out_dir}/spikes").agg(F.count("*").alias("spike_rows"))
    return _totals(per_state).crossJoin(spike_rows).select(
        F.col("rows").alias("total_rows"), "high_risk_rows", "high_bio_rows", "spike_rows"
    )


def audit_summary(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rows analysed, high and medium risk, ghost patterns and spikes."""
    view = facts_view(spark, store_dir)
    counts = scoring.score_counts(scoring.score(view, settings), settings)
    spikes = rolling.detect_spikes(view, settings, window, z).agg(F.count("*").alias("spike_rows"))
    return counts.crossJoin(spikes).select(
        "total_rows", "high_risk_rows", "medium_risk_rows", "ghost_rows", "spike_rows"
    )


def daily_kpi_series(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The dashboard's headline counts per activity date."""
    view = facts_view(spark, store_dir)
    scored = scoring.score(view, settings)
    per_day = scored.groupBy("date").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("risk_score") > settings.alert_score).alias("high_risk_rows"),
        F.count_if(F.col("bio_update") > settings.bio_threshold).alias("high_bio_rows"),
    )
    spikes = rolling.detect_spikes(view, settings, window, z).groupBy("date").agg(F.count("*").alias("spike_rows"))
    j = per_day.join(spikes, "date", "left")
    return j.select(
        "date", "total_rows", "high_risk_rows", "high_bio_rows",
        F.coalesce("spike_rows", F.lit(0).cast("bigint")).alias("spike_rows"),
    ).orderBy("date")


SECTION_SCOPE = "Scope"
SECTION_FACTS = "Facts to audit"
SECTION_SURGES = "Surges to explain"


def audit_report(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    k: int = 10,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The audit report's findings as text (section, position, text), one row per finding.

    The scope tells what was looked at and how much was found. Then come the k
    riskiest facts, if any is at high risk, and the k most severe surges. Each
    finding starts with what is wrong and names the fact by id and date, so
    that an auditor can look it up. Facts are scored and surges sought once.
    """
    view = _analysed(spark, store_dir)
    scored = materialize(scoring.score(view, settings).select(
        "id", "operator_id", "state", "pincode", "date", "risk_score", "deviation_score", "ratio_score", "is_ghost_pattern", "bio_update"), "audit_report")
    surges = materialize(rolling.detect_spikes(view, settings, window, z), "audit_report")

    found = scoring.score_counts(scored, settings).crossJoin(scored.agg(F.min("date").alias("first"), F.max("date").alias("last"))).crossJoin(
        surges.agg(F.count("*").alias("spike_rows")))
    share = 100 * F.col("high_risk_rows") / F.greatest("total_rows", F.lit(1))
    scope = [
        F.format_string("%d facts dated %s to %s", "total_rows", F.coalesce(F.col("first").cast("string"), F.lit("-")), F.coalesce(F.col("last").cast("string"), F.lit("-"))),
        F.format_string("High risk: %d (%.2f%%). Medium risk: %d", "high_risk_rows", share, "medium_risk_rows"),
        F.format_string("Ghost patterns: %d. Surges: %d", "ghost_rows", "spike_rows"),
    ]
    scope_rows = found.select(F.lit(SECTION_SCOPE).alias("section"), F.posexplode(F.array(*scope)).alias("position", "text")).withColumn(
        "position", F.col("position") + 1)

    reasons = F.when(F.col("issues") == "", F.lit("Unusual activity")).otherwise(F.col("issues"))
    dated = scored.select("id", "date")
    risks = scoring.top_risks(scored, k, settings)
    # The few top facts are found again by id for their dates.
    fact_rows = dated.join(F.broadcast(risks), "id").select(
        F.lit(SECTION_FACTS).alias("section"), F.col("rank").alias("position"),
        F.format_string("%s (score %.0f): fact %d of %s, sent by %s for postal code %d, %s",
                        reasons, "risk_score", "id", F.col("date").cast("string"), "operator_id", "pincode", "state").alias("text"))
    times = F.try_divide(F.col("bio_update"), F.col("rolling_mean"))
    surge_rows = rolling.top_spikes(surges, k).select(
        F.lit(SECTION_SURGES).alias("section"), F.col("rank").alias("position"),
        F.format_string("%.1f times the usual biometric updates (%d): fact %d of %s, postal code %d, %s",
                        times, "bio_update", "id", F.col("date").cast("string"), "pincode", "state").alias("text"))
    order = F.array_position(F.array(*[F.lit(s) for s in (SECTION_SCOPE, SECTION_FACTS, SECTION_SURGES)]), F.col("section"))
    return scope_rows.union(fact_rows).union(surge_rows).orderBy(order, "position")
