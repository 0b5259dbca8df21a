"""Outlier-resistant per-group baselines.

For every group (by default a state) and metric, the baseline is the mean of
the values inside the IQR fences and the sample standard deviation of all
values, outliers included.

Plan: the rows are first reduced to a histogram, one row per (group, metric,
value) with its frequency. This is the only pass over the full data and it
combines map-side, so a group holding a large share of all rows costs no more
than any other: what travels is one row per distinct value per task. The
exact quartiles (``percentile`` with a frequency argument, linear
interpolation between order statistics), the fenced mean and the two-pass
variance are then computed on the histogram, whose size depends on the
number of distinct values rather than on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.schema import BASELINE_METRICS


def _groups(group_col) -> list[str]:
    return [group_col] if isinstance(group_col, str) else list(group_col)


def metric_histogram(df: DataFrame, group_col, metrics: Sequence[str], weight: str | None = None) -> DataFrame:
    """Frequency of every (group, metric, value); null values are skipped.

    ``group_col`` is one column name or a list of them. ``weight`` names a
    column that tells how many rows each row stands for.
    """
    g = _groups(group_col)
    stacked = df.select(
        *[F.col(c) for c in g],
        (F.col(weight) if weight else F.lit(1).cast("bigint")).alias("_weight"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("_mv"),
    ).select(*g, "_weight", "_mv.metric", "_mv.value")
    return (
        stacked.filter(F.col("value").isNotNull())
        .groupBy(*g, "metric", "value")
        .agg(F.sum("_weight").alias("freq"))
    )


def _fences(hist: DataFrame, group_col, fence_factor: float) -> DataFrame:
    g = _groups(group_col)
    q = hist.groupBy(*g, "metric").agg(
        F.percentile(F.col("value"), [0.25, 0.75], F.col("freq")).alias("_q"),
        F.sum("freq").alias("rows"),
        (F.sum(F.col("value") * F.col("freq")) / F.sum("freq")).alias("_mean"),
    )
    p25, p75 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        *g,
        "metric",
        p25.alias("p25"),
        p75.alias("p75"),
        (p75 - p25).alias("iqr"),
        (p25 - F.lit(fence_factor) * (p75 - p25)).alias("lower_fence"),
        (p75 + F.lit(fence_factor) * (p75 - p25)).alias("upper_fence"),
        "rows",
        "_mean",
    )


def iqr_fences(
    df: DataFrame,
    group_col: str = "state",
    metrics: Sequence[str] = BASELINE_METRICS,
    fence_factor: float = 1.5,
) -> DataFrame:
    """Per group and metric: p25, p75, IQR and the outlier fences."""
    hist = metric_histogram(df, group_col, metrics)
    return _fences(hist, group_col, fence_factor).select(
        *_groups(group_col), "metric", "p25", "p75", "iqr", "lower_fence", "upper_fence"
    )


def robust_baseline(
    df: DataFrame,
    group_col: str = "state",
    metrics: Sequence[str] = BASELINE_METRICS,
    fence_factor: float = 1.5,
    weight: str | None = None,
) -> DataFrame:
    """Per group and metric: fenced mean, sample std of all values, row counts.

    ``robust_avg`` is the mean of values v with lower_fence <= v <= upper_fence,
    or the plain mean when none qualifies. ``std`` is null for a single row.
    Repeated rows count each time, and with ``weight`` as often as it says.
    """
    return histogram_baseline(metric_histogram(df, group_col, metrics, weight), group_col, fence_factor)


def histogram_baseline(hist: DataFrame, group_col, fence_factor: float = 1.5) -> DataFrame:
    """`robust_baseline` of values given by their frequencies, as `metric_histogram` gives them."""
    fences = _fences(hist, group_col, fence_factor)
    g = _groups(group_col)
    j = hist.join(fences, [*g, "metric"])
    inside = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    agg = j.groupBy(*g, "metric").agg(
        F.first("rows").alias("rows"),
        F.first("_mean").alias("_mean"),
        F.sum(F.when(inside, F.col("freq")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(inside, F.col("value") * F.col("freq"))).alias("_kept_sum"),
        F.sum(F.col("freq") * (F.col("value") - F.col("_mean")) ** 2).alias("_ss"),
    )
    return agg.select(
        *g,
        "metric",
        F.coalesce(F.col("_kept_sum") / F.col("kept_rows"), F.col("_mean")).alias("robust_avg"),
        F.when(F.col("rows") > 1, F.sqrt(F.col("_ss") / (F.col("rows") - 1))).alias("std"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
    )


def baseline_columns(
    baseline: DataFrame, group_col: str, metrics: Sequence[str]
) -> DataFrame:
    """One row per group with ``{group}_avg_{m}`` and ``{group}_std_{m}`` per metric."""
    aggs = []
    for m in metrics:
        aggs.append(F.max(F.when(F.col("metric") == m, F.col("robust_avg"))).alias(f"{group_col}_avg_{m}"))
        aggs.append(F.max(F.when(F.col("metric") == m, F.col("std"))).alias(f"{group_col}_std_{m}"))
    return baseline.groupBy(group_col).agg(*aggs)


def with_baseline(
    df: DataFrame,
    group_col: str = "state",
    metrics: Sequence[str] = BASELINE_METRICS[:3],
    fence_factor: float = 1.5,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Attach each row's group baseline as ``{group}_avg_{m}`` / ``{group}_std_{m}``.

    The per-group table is materialised in the checkpoint folder and
    broadcast only when its row count is under the broadcast limit;
    otherwise it is joined with a shuffle join. Groups compare null-safely.
    """
    from centrewatch.session import sized_broadcast

    if lookup is None:
        lookup = baseline_columns(robust_baseline(df, group_col, metrics, fence_factor), group_col, metrics)
    small = sized_broadcast(lookup.withColumnRenamed(group_col, "_g"))
    joined = df.join(small, df[group_col].eqNullSafe(small["_g"]), "left")
    return joined.drop("_g")
