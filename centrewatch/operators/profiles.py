"""Risk profiles of operators, postal codes and states, built on scored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings


def _levels() -> list[F.Column]:
    return [
        F.count_if(F.col("risk_level") == "Low").alias("low_rows"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium_rows"),
        F.count_if(F.col("risk_level") == "High").alias("high_rows"),
    ]


def operator_risk_profile(scored: DataFrame, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per cleaned operator id: activity, spread, score statistics and high-risk share."""
    out = scored.groupBy("operator_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("state").alias("states"),
        F.avg("risk_score").alias("avg_score"),
        F.max("risk_score").alias("max_score"),
        F.count_if(F.col("risk_score") > cfg.alert_score).alias("high_rows"),
        F.count_if(F.col("is_ghost_pattern")).alias("ghost_rows"),
    )
    return out.withColumn("share_high", F.col("high_rows") / F.col("rows"))


def pincode_risk_profile(scored: DataFrame) -> DataFrame:
    """Per numeric postal code: rows, operators, activity and risk mix."""
    return scored.groupBy("pincode").agg(
        F.count("*").alias("rows"),
        F.count_distinct("operator_id").alias("operators"),
        F.sum("total_activity").alias("total_activity"),
        *_levels(),
        F.max("risk_score").alias("max_score"),
    )


def state_daily_risk_trend(scored: DataFrame) -> DataFrame:
    """Per state and date: rows, risk level counts, mean score and ghost rows."""
    return scored.groupBy("state", "date").agg(
        F.count("*").alias("rows"),
        *_levels(),
        F.avg("risk_score").alias("avg_score"),
        F.count_if(F.col("is_ghost_pattern")).alias("ghost_rows"),
    )


def repeat_high_risk_operators(scored: DataFrame, d: int = 3, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Operators with high-risk rows on at least d different dates."""
    high = scored.filter(F.col("risk_score") > cfg.alert_score)
    out = high.groupBy("operator_id").agg(
        F.count_distinct("date").alias("high_days"),
        F.count("*").alias("high_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("risk_score").alias("max_score"),
    )
    return out.filter(F.col("high_days") >= d)


def ghost_pattern_hotspots(view: DataFrame, k: int = 20, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The k postal codes with the most ghost-pattern rows, ranked."""
    ghost = (F.col("bio_update") > cfg.bio_threshold) & (F.col("demo_update") == 0)
    per_code = view.groupBy("pincode").agg(
        F.count_if(ghost).alias("ghost_rows"),
        F.count("*").alias("rows"),
        F.count_distinct(F.when(ghost, F.col("operator_id"))).alias("operators"),
    ).filter(F.col("ghost_rows") >= 1)
    order = [F.desc("ghost_rows"), "pincode"]
    top = per_code.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "pincode", "ghost_rows", "rows", (F.col("ghost_rows") / F.col("rows")).alias("ghost_share"), "operators"
    )


def operator_pincode_spread(view: DataFrame) -> DataFrame:
    """Per operator: how many postal codes and states it reports under, and its main code.

    A centre reporting under many postal codes or states is either mobile or
    misreporting; the share of its main postal code tells which. Both counts
    come from pre-aggregated (operator, code) and (operator, state) rows, so
    a busy operator costs one row per code per task.
    """
    per_code = view.groupBy("operator_id", "pincode").agg(F.count("*").alias("_n"))
    codes = per_code.groupBy("operator_id").agg(
        F.count("*").alias("pincodes"),
        F.sum("_n").alias("rows"),
        F.min_by("pincode", F.struct((-F.col("_n")).alias("n"), F.col("pincode").alias("p"))).alias("top_pincode"),
        F.max("_n").alias("_top"),
    )
    states = (
        view.groupBy("operator_id", "state").agg(F.count("*").alias("_n"))
        .groupBy("operator_id").agg(F.count("*").alias("states"))
    )
    return codes.join(states, "operator_id").select(
        "operator_id",
        F.col("rows").cast("bigint").alias("rows"),
        "pincodes",
        "states",
        "top_pincode",
        (F.col("_top") / F.col("rows")).alias("top_share"),
    )


def reporting_gaps(ops: DataFrame) -> DataFrame:
    """Longest runs of days on which an operator sent no row, up to the table's last date.

    Operators compare without case and outer spaces. A gap that lasts to the
    last date of all operators has not ``resumed``. Days are counted once
    however many rows they have, so an operator's window holds days, not rows.
    """
    days = ops.select(F.lower(F.trim("operator_id")).alias("operator_id"), "date").distinct()
    last = ops.agg(F.date_add(F.max("date"), 1).alias("_end"))
    following = F.lead("date").over(Window.partitionBy("operator_id").orderBy("date"))
    spans = days.withColumn("_next", following).crossJoin(F.broadcast(last))
    start, end = F.date_add("date", 1), F.date_sub(F.coalesce("_next", "_end"), 1)
    return spans.select(
        "operator_id", start.alias("gap_start"), end.alias("gap_end"), (F.datediff(end, start) + 1).alias("days"),
        F.col("_next").isNotNull().alias("resumed")).where("days > 0")


def daily_volume_outliers(view: DataFrame, window: int = 14, z: float = 3.0, lift: float = 1.5) -> DataFrame:
    """Days on which an operator's activity is far above its own mean over the last ``window`` reported days.

    Activity is summed per operator and date first, so a window holds at most
    one row per day.
    """
    activity = F.sum(F.col("enrol_adult") + F.col("enrol_child") + F.col("bio_update"))
    days = view.groupBy("operator_id", "date").agg(activity.alias("activity"))
    trailing = Window.partitionBy("operator_id").orderBy("date").rowsBetween(1 - window, 0)
    std = F.stddev_samp("activity").over(trailing)
    days = days.withColumns({
        "trailing_mean": F.avg("activity").over(trailing),
        "trailing_std": F.coalesce(F.nullif(std, F.lit(0.0)), F.lit(1.0))})
    days = days.withColumn("z_score", (F.col("activity") - F.col("trailing_mean")) / F.col("trailing_std"))
    return days.where((F.col("z_score") > z) & (F.col("activity") > lift * F.col("trailing_mean")))
