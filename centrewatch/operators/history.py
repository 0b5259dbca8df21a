"""Scores as they stood when facts were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.operators import baselines, scoring
from centrewatch.operators.store import utc_date
from centrewatch.schema import BASELINE_METRICS
from centrewatch.session import materialize


def values_so_far(daily: DataFrame) -> DataFrame:
    """(state, _until, metric, value, freq): how often each state had each value up to the end of each of its days.

    ``daily`` has the frequencies (state, _day, metric, value, freq) of single
    days. A value's running total holds until the next day that has the value,
    so each row of the result is made once and nothing is summed up again.
    States that are null have no rows.
    """
    # One row per state, with its days in order.
    calendar = materialize(daily.groupBy("state").agg(F.array_sort(F.collect_set("_day")).alias("_days")), "history")
    days = Window.partitionBy("state", "metric", "value").orderBy("_day")
    totals = daily.withColumns({"freq": F.sum("freq").over(days), "_next": F.lead("_day").over(days)})
    start = F.array_position("_days", F.col("_day"))
    end = F.coalesce(F.array_position("_days", F.col("_next")), F.size("_days") + 1)
    return totals.join(calendar, "state").select(
        "state", F.explode(F.slice("_days", start.cast("int"), (end - start).cast("int"))).alias("_until"), "metric", "value", "freq")


def score_at_arrival(view: DataFrame, session_tz: str, cfg: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(id, arrival_date, arrival_score): each fact judged with those stored up to the end of its day (UTC).

    A fact without a time counts as earlier than all others. A state's
    baseline changes only on days on which it gets facts. For each of these
    `values_so_far` tells what the state had by then, so no fact is read once
    per later day.
    """
    arrived = view.withColumn("arrival_date", utc_date(F.col("created_at"), session_tz)).withColumn(
        "_day", F.coalesce(F.datediff("arrival_date", F.lit("1970-01-01").cast("date")), F.lit(-(1 << 30))))
    daily = materialize(baselines.metric_histogram(scoring.with_total_activity(arrived), ["state", "_day"], BASELINE_METRICS), "history")
    # The state as it stood on a day is a group of its own.
    as_of = lambda day: F.struct("state", F.col(day).alias("day"))
    # The baseline reads a group's values twice: this shuffle serves both.
    so_far = values_so_far(daily).select(as_of("_until").alias("state"), "metric", "value", "freq").repartition("state", "metric")
    lookup = baselines.baseline_columns(baselines.histogram_baseline(so_far, "state", cfg.fence_factor), "state", BASELINE_METRICS)
    scored = scoring.with_risk(arrived.withColumn("state", as_of("_day")), cfg, lookup=lookup)
    return scored.select("id", "arrival_date", F.col("risk_score").alias("arrival_score"))
