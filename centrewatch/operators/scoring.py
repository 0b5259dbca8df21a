"""Fraud-risk scoring of stored fact rows.

Each row is compared with its state's robust baseline and scored with five
fixed, explainable rules:

====  =====================================================  ======
rule  condition (strict)                                      points
====  =====================================================  ======
1     adult / (child + 1) above the ratio threshold           30
2     ghost pattern: bio_update > 50 and demo_update = 0      40
3     |z| of adult enrolments against the state above 2       30
4     |z| of total activity against the state above 2         20
5     more than 100 adults and no child                       15
====  =====================================================  ======

The sum is capped at 100. Levels: Low up to 30, Medium up to 60, else High.
Everything is a native column expression; the only wide operations are the
baseline aggregation and one join of a per-state table back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.functions.cleaning import analysis_name, analysis_pincode, drop_numeric_parts, with_numeric_parts
from centrewatch.operators.baselines import baseline_columns, robust_baseline, with_baseline
from centrewatch.schema import BASELINE_METRICS

SCORED_COLUMNS = (
    "id",
    "operator_id",
    "pincode",
    "state",
    "date",
    "enrol_adult",
    "enrol_child",
    "bio_update",
    "demo_update",
    "state_avg_enrol_adult",
    "state_std_enrol_adult",
    "state_avg_enrol_child",
    "state_std_enrol_child",
    "state_avg_bio_update",
    "state_std_bio_update",
    "ratio_score",
    "deviation_score",
    "is_ghost_pattern",
    "total_activity",
    "activity_z_score",
    "risk_score",
    "risk_level",
)

# Readable labels of the rules that have one, in report order.
TAG_GHOST = "Ghost Pattern"
TAG_DEVIATION = "High Baseline Deviation"
TAG_RATIO = "Unusual Adult/Child Ratio"


def analysis_view(operations: DataFrame) -> DataFrame:
    """Stored facts as analysis reads them.

    State and operator lose < > " ' ; & | ` $ and keep 100 characters (case
    and spaces kept); the postal code becomes a bigint, 0 when it is not a
    non-negative number. Stored counts are already clean bigints. Other
    columns pass through.
    """
    parsed = with_numeric_parts(operations, ["pincode"]).withColumns(
        {
            "operator_id": analysis_name(F.col("operator_id")),
            "state": analysis_name(F.col("state")),
            "pincode": analysis_pincode("pincode"),
        }
    )
    return drop_numeric_parts(parsed, ["pincode"])


def with_total_activity(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "total_activity", F.col("enrol_adult") + F.col("enrol_child") + F.col("bio_update")
    )


def _z(value: str, avg: str, std: str) -> F.Column:
    return F.when(F.col(std) > 0, (F.col(value) - F.col(avg)) / F.col(std)).otherwise(F.lit(0.0))


def risk_level(score: F.Column, cfg: AuditSettings = DEFAULT_SETTINGS) -> F.Column:
    """Low for [0, 30], Medium for (30, 60], High for (60, 100], else null."""
    return (
        F.when((score >= 0) & (score <= cfg.low_max), F.lit("Low"))
        .when((score > cfg.low_max) & (score <= cfg.medium_max), F.lit("Medium"))
        .when((score > cfg.medium_max) & (score <= cfg.max_score), F.lit("High"))
    )


def factor_conditions(cfg: AuditSettings = DEFAULT_SETTINGS) -> dict[str, tuple[F.Column, float]]:
    """The five rules as (condition, points), keyed by a short name."""
    return {
        "ratio": (F.col("ratio_score") > cfg.ratio_threshold, cfg.ratio_weight),
        "ghost": (F.col("is_ghost_pattern"), cfg.ghost_weight),
        "deviation": (F.col("deviation_score") > cfg.deviation_threshold, cfg.deviation_weight),
        "activity": (F.abs(F.col("activity_z_score")) > cfg.activity_threshold, cfg.activity_weight),
        "zero_child": (
            (F.col("enrol_adult") > cfg.adult_limit) & (F.col("enrol_child") == 0),
            cfg.zero_child_weight,
        ),
    }


def state_baseline_lookup(view: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS, weight: str | None = None) -> DataFrame:
    """One row per state with the baselines of all four scored metrics."""
    rb = robust_baseline(with_total_activity(view), "state", BASELINE_METRICS, cfg.fence_factor, weight)
    return baseline_columns(rb, "state", BASELINE_METRICS)


def with_risk(
    view: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS, weight: str | None = None, lookup: DataFrame | None = None
) -> DataFrame:
    """Add the scoring columns to rows of state and counts.

    Baselines cover exactly the rows given, so filtering before scoring
    changes them. ``weight`` names a column that tells how many facts a row
    stands for; without it each row is one. ``lookup`` gives other baselines.
    """
    v = with_total_activity(view)
    if lookup is None:
        lookup = state_baseline_lookup(view, cfg, weight)
    j = with_baseline(v, "state", BASELINE_METRICS, cfg.fence_factor, lookup=lookup)
    j = j.withColumns(
        {
            "ratio_score": F.col("enrol_adult").cast("double") / (F.col("enrol_child") + F.lit(1)).cast("double"),
            "deviation_score": F.abs(_z("enrol_adult", "state_avg_enrol_adult", "state_std_enrol_adult")),
            "is_ghost_pattern": (F.col("bio_update") > cfg.bio_threshold) & (F.col("demo_update") == 0),
            "activity_z_score": _z("total_activity", "state_avg_total_activity", "state_std_total_activity"),
        }
    )
    points = [F.when(cond, F.lit(float(w))).otherwise(F.lit(0.0)) for cond, w in factor_conditions(cfg).values()]
    total = points[0]
    for p in points[1:]:
        total = total + p
    j = j.withColumn("risk_score", F.least(total, F.lit(float(cfg.max_score))))
    return j.withColumn("risk_level", risk_level(F.col("risk_score"), cfg))


def score(view: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score analysis-view rows; keeps every row and adds the scoring columns (see `with_risk`)."""
    j = with_risk(view, cfg)
    extras = [c for c in view.columns if c not in SCORED_COLUMNS]
    return j.select(*SCORED_COLUMNS, *extras)


def score_operations(operations: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score every stored fact row; one row per fact with the contract columns."""
    return score(analysis_view(operations), cfg)


def issue_tags(scored: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``tags`` (labels of the triggered rules that have one) and ``issues``.

    The ratio label uses the fixed cut-off 2, as the report always did.
    """
    tags = F.array_compact(
        F.array(
            F.when(F.col("is_ghost_pattern"), F.lit(TAG_GHOST)),
            F.when(F.col("deviation_score") > cfg.deviation_threshold, F.lit(TAG_DEVIATION)),
            F.when(F.col("ratio_score") > 2, F.lit(TAG_RATIO)),
        )
    )
    return scored.withColumn("tags", tags).withColumn("issues", F.array_join(F.col("tags"), ", "))


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Rows per risk level; all three levels present, empty ones as 0."""
    counts = scored.agg(
        *[F.count_if(F.col("risk_level") == F.lit(lvl)).alias(lvl) for lvl in ("Low", "Medium", "High")]
    )
    return counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(lvl).alias("risk_level"), F.col(lvl).alias("rows")) for lvl in ("Low", "Medium", "High")]
            )
        ).alias("d")
    ).select("d.*")


def risk_factor_counts(scored: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows triggering each rule, with the rule's points."""
    facts = factor_conditions(cfg)
    counts = scored.agg(*[F.count_if(cond).alias(name) for name, (cond, _) in facts.items()])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("factor"),
                        F.col(name).alias("rows"),
                        F.lit(int(w)).alias("points"),
                    )
                    for name, (_, w) in facts.items()
                ]
            )
        ).alias("f")
    ).select("f.*")


def top_risks(scored: DataFrame, k: int = 10, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The k highest scores with rank and reasons; empty unless a score is above 70.

    When some row is above the alert line the k rows are the top k overall,
    not only those above it. Ties break by date, state, id. The top k come
    from a per-partition top-k and a merge (``TakeOrderedAndProject``). The
    first of them holds the highest score of all rows, so the gate is read
    from the k rows themselves and needs no second pass.
    """
    order = [F.desc("risk_score"), "date", "state", "id"]
    top = issue_tags(scored, cfg).orderBy(*order).limit(k)
    over_top = Window.orderBy(*order)
    ranked = top.withColumns(
        {
            "rank": F.row_number().over(over_top).cast("int"),
            "_best": F.max("risk_score").over(Window.partitionBy()),
        }
    ).filter(F.col("_best") > cfg.alert_score)
    return ranked.select(
        "rank",
        "id",
        "operator_id",
        "state",
        "pincode",
        "risk_score",
        "deviation_score",
        "ratio_score",
        "issues",
    )


def state_deviation_index(scored: DataFrame, k: int = 8) -> DataFrame:
    """The k states with the highest mean deviation score, ties by state."""
    return (
        scored.groupBy("state")
        .agg(F.avg("deviation_score").alias("avg_deviation"))
        .orderBy(F.desc("avg_deviation"), "state")
        .limit(k)
    )


def score_counts(scored: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row of headline counts over scored rows."""
    return scored.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("risk_score") > cfg.alert_score).alias("high_risk_rows"),
        F.count_if((F.col("risk_score") > cfg.low_max) & (F.col("risk_score") <= cfg.alert_score)).alias(
            "medium_risk_rows"
        ),
        F.count_if(F.col("is_ghost_pattern")).alias("ghost_rows"),
        F.count_if(F.col("bio_update") > cfg.bio_threshold).alias("high_bio_rows"),
    )


__all__ = [
    "analysis_view",
    "issue_tags",
    "risk_distribution",
    "risk_factor_counts",
    "risk_level",
    "score",
    "score_counts",
    "score_operations",
    "state_baseline_lookup",
    "state_deviation_index",
    "top_risks",
]
