"""Scoring, baseline and surge jobs over the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import baselines, exponential, history, rolling, scoring
from centrewatch.schema import BASELINE_METRICS, OUTPUT_BASELINE_METRICS
from centrewatch.session import sized_broadcast
from centrewatch.sources.tables import read_table

SPIKE_COLUMNS = (
    "id",
    "date",
    "pincode",
    "state",
    "operator_id",
    "bio_update",
    "rolling_mean",
    "rolling_std",
    "spike_z_score",
    "spike_severity",
)


def facts_view(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored facts in the analysis view (numeric postal code, cleaned names)."""
    return scoring.analysis_view(read_table(spark, store_dir, "operations"))


def score_operations(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Risk score of every stored fact against its state's robust baseline."""
    return scoring.score(facts_view(spark, store_dir), settings).select(*scoring.SCORED_COLUMNS)


def iqr_fences(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Quartiles, IQR and fences per state and scored metric."""
    view = scoring.with_total_activity(facts_view(spark, store_dir))
    return baselines.iqr_fences(view, "state", BASELINE_METRICS, settings.fence_factor)


def robust_baseline(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fenced mean and sample std per state and scored metric."""
    view = scoring.with_total_activity(facts_view(spark, store_dir))
    return baselines.robust_baseline(view, "state", BASELINE_METRICS, settings.fence_factor)


def with_state_baseline(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each fact with its state's baseline mean and std for adult, child and bio counts."""
    view = facts_view(spark, store_dir)
    out = baselines.with_baseline(view, "state", OUTPUT_BASELINE_METRICS, settings.fence_factor)
    cols = ["id", "state"]
    for m in OUTPUT_BASELINE_METRICS:
        cols += [f"state_avg_{m}", f"state_std_{m}"]
    return out.select(*cols)


def scored_with_issues(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    return scoring.issue_tags(score_operations(spark, store_dir, settings), settings)


def issue_tags(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readable reasons per scored fact."""
    return scored_with_issues(spark, store_dir, settings).select("id", "tags", "issues")


def risk_distribution(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored facts per risk level, empty levels as zero."""
    return scoring.risk_distribution(score_operations(spark, store_dir, settings))


def risk_factor_counts(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many facts trigger each of the five rules."""
    return scoring.risk_factor_counts(score_operations(spark, store_dir, settings), settings)


def top_risks(spark: SparkSession, store_dir: str, k: int = 10, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The k riskiest facts with rank and reasons."""
    return scoring.top_risks(score_operations(spark, store_dir, settings), k, settings)


def state_deviation_index(spark: SparkSession, store_dir: str, k: int = 8, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """States with the highest mean deviation from their own baseline."""
    return scoring.state_deviation_index(score_operations(spark, store_dir, settings), k)


def rolling_bio_stats(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rolling mean, std, z-score and spike flag for every fact row."""
    stats = rolling.rolling_stats(facts_view(spark, store_dir), settings, window, z)
    return stats.select(
        "id", "pincode", "date", "bio_update", "rolling_mean", "rolling_std", "spike_z_score", "is_spike", "spike_severity"
    )


def spikes(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Spike rows with every column later reports need."""
    return rolling.detect_spikes(facts_view(spark, store_dir), settings, window, z)


def detect_spikes(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upward surges of biometric updates per postal code, most severe first."""
    found = spikes(spark, store_dir, window, z, settings)
    return found.select(*SPIKE_COLUMNS).orderBy(F.desc("spike_severity"), "date", "state", "id")


def detect_spikes_wide_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """Surges with a 14-row window, where a z above 3 becomes reachable."""
    return detect_spikes(spark, store_dir, window=14)


def top_spikes(
    spark: SparkSession,
    store_dir: str,
    k: int = 10,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The k most severe surges with rank."""
    return rolling.top_spikes(spikes(spark, store_dir, window, z, settings), k)


def spike_episodes(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Surges on consecutive days of one postal code, grouped into episodes."""
    return rolling.spike_episodes(spikes(spark, store_dir, window, z, settings))


def spike_window_sensitivity(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Spike counts for windows 3 to 21 and thresholds 2, 2.5 and 3."""
    return rolling.window_sensitivity(facts_view(spark, store_dir), lift=settings.spike_lift)


def pincode_spike_summary(
    spark: SparkSession,
    store_dir: str,
    window: int | None = None,
    z: float | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """How often and how badly each postal code surged."""
    view = facts_view(spark, store_dir)
    found = rolling.detect_spikes(view, settings, window, z)
    return rolling.pincode_spike_summary(view, found)


def top_spikes_wide_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """The most severe surges against a 14-row window, at which a surge can be found."""
    return top_spikes(spark, store_dir, window=14)


def spike_episodes_wide_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """Runs of consecutive surge days against a 14-row window."""
    return spike_episodes(spark, store_dir, window=14)


def pincode_spike_summary_wide_window(spark: SparkSession, store_dir: str) -> DataFrame:
    """How often and how badly each postal code surged against a 14-row window."""
    return pincode_spike_summary(spark, store_dir, window=14)


def exponential_surges(
    spark: SparkSession, store_dir: str, window: int = 30, z: float = 3.0, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Surges of biometric updates against an exponentially weighted mean."""
    return exponential.exponential_surges(facts_view(spark, store_dir), window, z, settings.spike_lift)


def audit_case_list(
    spark: SparkSession, store_dir: str, window: int = 14, z: float | None = None, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every fact that is at high risk, a surge, or both, with its reasons.

    The default window is one in which a surge can be found. Surges are few,
    so they join the scored facts by a small table.
    """
    scored = scored_with_issues(spark, store_dir, settings)
    surges = sized_broadcast(spikes(spark, store_dir, window, z, settings).select("id", "spike_severity", F.lit(True).alias("_spike")))
    cases = scored.join(surges, "id", "left").where((F.col("risk_score") > settings.alert_score) | F.col("_spike").isNotNull())
    return cases.select(
        "id", "operator_id", "state", "pincode", "date", "risk_score", "issues", F.col("_spike").isNotNull().alias("is_spike"), "spike_severity")


def risk_score_at_arrival(spark: SparkSession, store_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every fact's score as it stood on the day it was stored, beside its score today."""
    view = facts_view(spark, store_dir)
    at_arrival = history.score_at_arrival(view, spark.conf.get("spark.sql.session.timeZone"), settings)
    today = scoring.score(view, settings).select("id", F.col("risk_score").alias("current_score"))
    return at_arrival.join(today, "id")
