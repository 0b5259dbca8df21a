"""Surges against an exponentially weighted mean, which follows recent trends.

With ``a = 2 / (W + 1)``, each row of a series moves the mean by ``a`` times
its distance from it and the variance likewise, so every earlier row counts,
ever less. A series may hold a large share of all rows, so it isn't walked
through by one task. It is cut into chunks so long that what lies before the
last whole chunk has a weight below 2^-60, less than a double can show. The
state at a row then follows from the running sums of its own chunk and the
end of the chunk before.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.operators.rolling import in_series_order
from centrewatch.session import materialize, sized_broadcast

_VANISHING_BITS = 60


def _placed(view: DataFrame, length: int, partitions: int | None) -> DataFrame:
    """Rows with ``_chunk`` and ``_place`` in their series, each chunk ``length`` rows long."""
    ordered = in_series_order(view, partitions)
    pieces = ordered.groupBy("pincode", "_piece").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    # At most as many pieces as postal codes and partitions together.
    before = Window.partitionBy("pincode").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    at = F.col("_before") + F.col("_pos") - F.col("_first")
    return ordered.join(sized_broadcast(pieces), ["pincode", "_piece"]).withColumns(
        {"_chunk": F.floor(at / length), "_place": at % length}).drop("_piece", "_first", "_before", "_pos")


def exponential_stats(view: DataFrame, window: int = 30, partitions: int | None = None) -> DataFrame:
    """Every row with exp_mean and exp_std (0 becomes 1) of its postal code's biometric updates up to it."""
    if window < 2:
        raise ValueError("the window must be at least 2")
    a = 2 / (window + 1)
    length = ceil(_VANISHING_BITS * log(2) / -log(1 - a))
    placed = _placed(view.select("id", "date", "pincode", "state", "operator_id", "bio_update"), length, partitions)

    chunk = Window.partitionBy("pincode", "_chunk").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_of_series = (F.col("_chunk") == 0) & (F.col("_place") == 0)
    weight = F.when(first_of_series, F.lit(1.0)).otherwise(F.lit(a)) * F.pow(F.lit(1 - a), -F.col("_place"))
    # Distances from the chunk's first value stay exact where nothing changes.
    apart = placed.withColumns({"_start": F.first("bio_update").over(chunk).cast("double"), "_w": weight}).withColumn(
        "_y", F.col("bio_update") - F.col("_start"))
    sums = apart.withColumns({
        "_sum_w": F.sum("_w").over(chunk), "_sum_y": F.sum(F.col("_w") * F.col("_y")).over(chunk),
        "_sum_yy": F.sum(F.col("_w") * F.col("_y") * F.col("_y")).over(chunk)})
    mean = F.col("_sum_y") / F.col("_sum_w")
    own = materialize(sums.select(
        "id", "date", "pincode", "state", "operator_id", "bio_update", "_chunk", "_place",
        (F.col("_start") + mean).alias("_mean"), F.greatest(F.col("_sum_yy") / F.col("_sum_w") - mean * mean, F.lit(0.0)).alias("_variance"),
        (F.col("_sum_w") * F.pow(F.lit(1 - a), F.col("_place"))).alias("_share")), "exponential")

    ends = own.where(F.col("_place") == length - 1).select(
        "pincode", (F.col("_chunk") + 1).alias("_chunk"), F.col("_mean").alias("_last_mean"), F.col("_variance").alias("_last_variance"))
    joined = own.join(ends, ["pincode", "_chunk"], "left")
    share, rest = F.col("_share"), 1 - F.col("_share")
    between = F.col("_mean") - F.col("_last_mean")
    variance = rest * F.col("_last_variance") + share * F.col("_variance") + rest * share * between * between
    std = F.sqrt(F.coalesce(variance, "_variance"))
    return joined.select(
        "id", "date", "pincode", "state", "operator_id", "bio_update",
        F.coalesce(rest * F.col("_last_mean") + share * F.col("_mean"), "_mean").alias("exp_mean"),
        F.when(std == 0, F.lit(1.0)).otherwise(std).alias("exp_std"))


def exponential_surges(view: DataFrame, window: int = 30, z: float = 3.0, lift: float = 1.5, partitions: int | None = None) -> DataFrame:
    """Facts far above the exponentially weighted mean: a z-score above ``z`` and more than ``lift`` times the mean.

    A z-score never exceeds the root of (window - 1) / 2, so short windows find nothing.
    """
    above = F.col("bio_update") - F.col("exp_mean")
    return exponential_stats(view, window, partitions).withColumns(
        {"z_score": above / F.col("exp_std"), "severity": F.try_divide(above, F.col("exp_mean")) * 100}
    ).where((F.col("z_score") > z) & (F.col("bio_update") > lift * F.col("exp_mean")))
