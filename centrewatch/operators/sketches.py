"""Approximate summaries for very large stores.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which
combines map-side, so groups of any size cost one small sketch per task.
Where an exact answer is as cheap as a sketch (distinct operators per day,
heaviest postal codes), the exact one is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of percentile_approx is 1/accuracy of the group size; 1000 keeps
# it ten times inside a 1% bound.
QUANTILE_ACCURACY = 1000


def approx_quartiles(view: DataFrame, group_col: str = "state", metric: str = "enrol_adult", fence_factor: float = 1.5) -> DataFrame:
    """Approximate p25, p75 and fences per group; row counts exact."""
    q = view.groupBy(group_col).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(F.col(metric).cast("double"), [0.25, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    p25, p75 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        group_col,
        "rows",
        p25.alias("p25"),
        p75.alias("p75"),
        (p25 - F.lit(fence_factor) * (p75 - p25)).alias("lower_fence"),
        (p75 + F.lit(fence_factor) * (p75 - p25)).alias("upper_fence"),
    )


def approx_distinct_daily(ops: DataFrame) -> DataFrame:
    """Distinct operators per stored state and date, with row counts.

    Counted exactly, in two aggregations that both combine map-side: first
    one row per (state, date, operator), then a count per (state, date). The
    operators active in one state on one day are few, so the distinct triples
    are fewer than the registers a HyperLogLog sketch would ship per group
    (16K for a 1% error), and small groups need exact counts anyway: without a
    sparse mode, one register collision among a dozen operators is already
    more than 5% off.
    """
    per_operator = ops.groupBy("state", "date", "operator_id").agg(F.count("*").alias("_n"))
    return per_operator.groupBy("state", "date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("operator_id").alias("operators"),
    )


def heavy_pincodes(ops: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """Postal codes with the largest total activity.

    Totals are exact: a grouped sum over the postal codes combines map-side in
    the same single pass a frequency sketch would take, and exact totals are
    within any error bound. Returns the k largest, plus every code above
    ``min_share`` of the grand total should there be more than k of those.
    """
    activity = F.col("enrol_adult") + F.col("enrol_child") + F.col("bio_update")
    totals = ops.groupBy("pincode").agg(F.sum(activity).alias("total_activity"))
    grand = totals.agg(F.sum("total_activity").alias("_grand"))
    top = totals.orderBy(F.desc("total_activity"), "pincode").limit(k)
    heavy = totals.crossJoin(grand).filter(F.col("total_activity") > F.col("_grand") * F.lit(min_share)).select(
        "pincode", "total_activity"
    )
    return top.unionByName(heavy).distinct()


def approx_score_percentiles(scored: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of risk scores per state; row counts exact."""
    q = scored.groupBy("state").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("risk_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("state", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
