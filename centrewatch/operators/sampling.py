"""Random audit samples in which risky facts are likelier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.operators.ingest import prefix_offsets
from centrewatch.session import materialize, sized_broadcast

# Weights are counted in such parts, so that their sums are exact.
_PARTS = 1000


def _state_odds(weighed: DataFrame, n: int) -> DataFrame:
    """(state, shared, draws, total): facts above the weight ``shared`` are always drawn, the others share ``draws``.

    Chances in proportion to weight add up to n, but none can exceed 1. The
    heaviest facts that would are taken for sure and the rest shares what is
    left. Scores take few values, so this is settled on their counts.
    """
    counts = weighed.groupBy("state", "weight").agg(F.count("*").alias("facts"))
    heavier = Window.partitionBy("state").orderBy(F.desc("weight")).rowsBetween(Window.unboundedPreceding, -1)
    all_ = Window.partitionBy("state")
    counts = counts.withColumns({
        "before": F.coalesce(F.sum("facts").over(heavier), F.lit(0)),
        "rest": F.sum(F.col("facts") * F.col("weight")).over(all_) - F.coalesce(F.sum(F.col("facts") * F.col("weight")).over(heavier), F.lit(0)),
    })
    # Is this weight's chance below 1 once all heavier facts are taken?
    shares = (n - F.col("before")) * F.col("weight") < F.col("rest")
    light = F.max(F.when(shares, F.struct("weight", "before", "rest")))
    return counts.groupBy("state").agg(light.alias("light")).select(
        "state", F.coalesce("light.weight", F.lit(-1)).alias("shared"), (n - F.col("light.before")).alias("draws"),
        F.col("light.rest").alias("total"))


def audit_sample(scored: DataFrame, n: int = 50, seed: int = 1) -> DataFrame:
    """Per state exactly ``n`` scored facts, or all if there are no more, with their chance of being drawn.

    A fact's weight is its risk score plus one, and its chance follows its
    weight, up to 1. Facts are lined up in a random order that depends on id
    and seed alone, each as long as its weight, and marks at equal distances
    pick those they fall on: so many as there are marks, with chances that are
    exact. The line is a distributed running sum, however large a state is.
    """
    weighed = scored.select("id", "state", "operator_id", "pincode", "date", "risk_score",
                            F.round((F.col("risk_score") + 1) * _PARTS).cast("long").alias("weight"))
    weighed = materialize(weighed, "audit_sample")
    odds = sized_broadcast(_state_odds(weighed, n))
    known = weighed.join(odds, "state")
    sure = known.where(F.col("weight") > F.col("shared")).withColumn("inclusion_probability", F.lit(1.0))
    lined = prefix_offsets(known.where(F.col("weight") <= F.col("shared")).withColumn("_order", F.xxhash64(F.lit(seed), "id")),
                           ("state", "_order", "id"), "weight")
    lined = materialize(lined, "audit_sample")
    starts = lined.groupBy("state").agg(F.min("_offset").alias("_start"))
    placed = lined.join(sized_broadcast(starts), "state").withColumns({
        "_mark": F.pmod(F.xxhash64(F.lit(seed), "state", F.lit("mark")), F.col("total")),
        "_from": (F.col("_offset") - F.col("_start")).cast("decimal(28,0)")})
    drawn = placed.where("((_from + weight) * draws + _mark) div total > (_from * draws + _mark) div total").withColumn(
        "inclusion_probability", F.col("draws") * F.col("weight") / F.col("total"))
    columns = ["id", "state", "operator_id", "pincode", "date", "risk_score", "inclusion_probability"]
    return sure.select(*columns).union(drawn.select(*columns))
