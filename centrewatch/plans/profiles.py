"""Profile, trend and approximate-summary jobs over scored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import baselines, profiles, sampling, scoring, sketches, state_names
from centrewatch.plans.analytics import facts_view, score_operations
from centrewatch.session import materialize, sized_broadcast, work_dir
from centrewatch.sources.tables import read_table


def operator_risk_profile(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per operator: activity and how often it scored high or showed ghost patterns."""
    return profiles.operator_risk_profile(score_operations(spark, store_dir, settings), settings)


def pincode_risk_profile(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per postal code: volume and risk mix."""
    return profiles.pincode_risk_profile(score_operations(spark, store_dir, settings))


def state_daily_risk_trend(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily risk level counts per state (baselines over all dates)."""
    return profiles.state_daily_risk_trend(score_operations(spark, store_dir, settings))


def repeat_high_risk_operators(spark: SparkSession, store_dir: str, d: int = 3, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Operators flagged high risk on at least d different days."""
    return profiles.repeat_high_risk_operators(score_operations(spark, store_dir, settings), d, settings)


def ghost_pattern_hotspots(spark: SparkSession, store_dir: str, k: int = 20, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Postal codes ranked by ghost-pattern rows."""
    return profiles.ghost_pattern_hotspots(facts_view(spark, store_dir), k, settings)


def monthly_state_baseline(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Robust adult-enrolment baseline per state and calendar month."""
    view = facts_view(spark, store_dir).withColumn("month", F.trunc("date", "month"))
    rb = baselines.robust_baseline(view, ["state", "month"], ["enrol_adult"], settings.fence_factor)
    return rb.select("state", "month", "rows", "robust_avg", "std")


def approx_state_quartiles(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate adult-enrolment quartiles and fences per state."""
    return sketches.approx_quartiles(facts_view(spark, store_dir), "state", "enrol_adult", settings.fence_factor)


def approx_distinct_operators_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate distinct active operators per state and day."""
    return sketches.approx_distinct_daily(read_table(spark, store_dir, "operations"))


def approx_heavy_pincodes(spark: SparkSession, store_dir: str, k: int = 20) -> DataFrame:
    """Postal codes carrying the most activity."""
    return sketches.heavy_pincodes(read_table(spark, store_dir, "operations"), k)


def approx_risk_score_percentiles(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate risk score percentiles per state."""
    return sketches.approx_score_percentiles(score_operations(spark, store_dir, settings))


def operator_pincode_spread(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per operator: postal codes and states reported under, and the main code's share."""
    return profiles.operator_pincode_spread(facts_view(spark, store_dir))


def operator_reporting_gaps(spark: SparkSession, store_dir: str) -> DataFrame:
    """Periods in which an operator sent no daily report, also those that last to the end."""
    return profiles.reporting_gaps(read_table(spark, store_dir, "operations"))


def state_name_clusters(
    spark: SparkSession, store_dir: str, out_dir: str | None = None, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Spellings of states with the name they share, and their high-risk facts before and after.

    Spellings that share a name share a baseline, which changes scores. The
    facts under their unified names are written to ``out_dir/operations``.
    """
    out_dir = out_dir or work_dir(spark, "state_names")
    ops = read_table(spark, store_dir, "operations")
    names = materialize(state_names.state_names(ops), "state_names")
    renamed = ops.join(sized_broadcast(names.select(F.col("spelling").alias("state"), "name")), "state").withColumn("spelling", F.col("state"))
    renamed.withColumn("state", F.col("name")).drop("name").write.parquet(f"{out_dir}/operations")
    unified = spark.read.parquet(f"{out_dir}/operations")

    def high_risk(facts: DataFrame, name: str) -> DataFrame:
        scored = scoring.score_operations(facts, settings)
        return scored.groupBy("spelling").agg(F.count_if(F.col("risk_score") > settings.alert_score).alias(name))

    before = high_risk(ops.withColumn("spelling", F.col("state")), "high_risk_rows")
    after = high_risk(unified, "unified_high_risk_rows")
    return names.join(before, "spelling").join(after, "spelling").select(
        "spelling", "name", "rows", "high_risk_rows", "unified_high_risk_rows")


def audit_sample(
    spark: SparkSession, store_dir: str, n: int = 50, seed: int = 1, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """A random sample of n facts per state in which risky facts are likelier, with their chances."""
    return sampling.audit_sample(score_operations(spark, store_dir, settings), n, seed)


def operator_daily_volume_outliers(
    spark: SparkSession, store_dir: str, window: int = 14, z: float = 3.0, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Days on which an operator was far more active than on its days before."""
    return profiles.daily_volume_outliers(facts_view(spark, store_dir), window, z, settings.spike_lift)
