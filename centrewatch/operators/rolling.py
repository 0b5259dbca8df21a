"""Trailing rolling statistics per postal-code series, safe under skew.

A series is every row of one numeric postal code ordered by (date, state,
id); the frame is the W rows ending at the current row (fewer at the start).

A plain ``Window.partitionBy("pincode")`` would put a whole series into one
task, and one postal code may hold a large share of all rows (every junk
code is series 0). Instead the rows are cut into ordered chunks that are
never larger than one range partition:

1. ``repartitionByRange`` on the full sort key (which ends in the unique id,
   so a hot postal code is split across many partitions), sorted within
   partitions. ``monotonically_increasing_id`` then numbers rows in series
   order; its high bits are the partition, so (pincode, partition) is a
   contiguous piece of one series.
2. The last W-1 rows before each piece (its "halo") are found from a table
   of piece sizes. Only postal codes that span partitions have pieces with a
   halo, so that table has at most 2 x partitions rows and the halo rows at
   most 2 x partitions x (W-1): a proven bound, which is what gets
   broadcast.
3. Pieces plus their halos go through an ordinary window partitioned by
   (pincode, piece); halo rows only feed the frames and are then dropped.

Several window sizes are computed in the same window operator, over one
shuffle and one sort.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrewatch.config import DEFAULT_SETTINGS, AuditSettings
from centrewatch.session import materialize

SERIES_KEY = ("pincode", "date", "state", "id")

log = logging.getLogger(__name__)
_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition above bit 33


def in_series_order(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in series order, numbered (``_pos``), and materialised once.

    Range bounds come from a sample whose seed changes with every execution,
    so the numbered rows must be computed exactly once: they are written as
    Parquet to the shared work folder and read back, which also cuts the
    lineage before the window stage. Positions and pieces are stored values,
    so every later read agrees on them.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = ordered.withColumn("_piece", F.shiftright(F.col("_pos"), _PART_SHIFT))
    return materialize(ordered, "series")


def _halo_positions(ordered: DataFrame, halo: int) -> DataFrame:
    """Positions of rows that feed the frames of a later piece, with that piece."""
    pieces = ordered.groupBy("pincode", "_piece").agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    by_code = Window.partitionBy("pincode")
    spanning = pieces.withColumn("_pieces", F.count("*").over(by_code)).filter(F.col("_pieces") > 1)
    in_order = by_code.orderBy("_piece")
    spanning = spanning.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ),
    )
    spanning = spanning.withColumn(
        "_prev",
        F.collect_list(F.struct("_before", "_n", "_first")).over(in_order.rowsBetween(-halo, -1)),
    )
    wanted = (
        spanning.filter(F.col("_before") > 0)
        .select(
            F.col("_piece").alias("_target"),
            F.col("_before").alias("_start"),
            F.explode("_prev").alias("_src"),
        )
        .filter(F.col("_src._before") + F.col("_src._n") > F.col("_start") - halo)
    )
    lo = F.greatest(F.col("_src._before"), F.col("_start") - halo)
    hi = F.col("_src._before") + F.col("_src._n") - 1
    return wanted.select(
        "_target",
        F.explode(F.sequence(lo, hi)).alias("_q"),
        F.col("_src._before").alias("_sb"),
        F.col("_src._first").alias("_sf"),
    ).select((F.col("_sf") + F.col("_q") - F.col("_sb")).alias("_pos"), "_target")


def rolling_bio(
    view: DataFrame,
    windows: Sequence[int] = (7,),
    partitions: int | None = None,
    value_col: str = "bio_update",
    carry: Sequence[str] = ("operator_id",),
) -> DataFrame:
    """Add ``rolling_mean_{W}`` and ``rolling_std_{W}`` for every window size W.

    The std is the sample std of the frame, with null (one row) or exactly 0
    replaced by 1. Every input row is kept, with the series key, the value and
    the ``carry`` columns; gaps between dates change nothing.
    """
    windows = sorted(set(int(w) for w in windows))
    if windows[0] < 1:
        raise ValueError("window sizes must be at least 1")
    halo = windows[-1] - 1
    keep = list(SERIES_KEY) + [value_col] + [c for c in carry if c in view.columns and c not in SERIES_KEY]
    ordered = in_series_order(view.select(*keep), partitions)
    if halo > 0:
        # Bounded by 2 x partitions x (W - 1) rows, whatever the data size.
        targets = _halo_positions(ordered, halo).groupBy("_pos").agg(
            F.collect_list("_target").alias("_targets")
        )
        # One branch only: the row position is computed once per row, in the
        # stage that reads the range partitions, and each row is then sent to
        # its own piece and to every later piece whose frames it feeds.
        tagged = ordered.join(F.broadcast(targets), "_pos", "left")
        dest = F.explode(
            F.concat(
                F.array(F.struct(F.col("_piece").alias("p"), F.lit(True).alias("own"))),
                F.transform(
                    F.coalesce(F.col("_targets"), F.array().cast("array<bigint>")),
                    lambda t: F.struct(t.alias("p"), F.lit(False).alias("own")),
                ),
            )
        )
        rows = (
            tagged.withColumn("_dest", dest)
            .withColumn("_piece", F.col("_dest.p"))
            .withColumn("_own", F.col("_dest.own"))
            .drop("_dest", "_targets")
        )
    else:
        rows = ordered.withColumn("_own", F.lit(True))
    w = Window.partitionBy("pincode", "_piece").orderBy("_pos")
    stats = {}
    for size in windows:
        frame = w.rowsBetween(1 - size, 0)
        x = F.col(value_col).cast("double")
        stats[f"rolling_mean_{size}"] = F.avg(x).over(frame)
        sd = F.stddev_samp(x).over(frame)
        stats[f"rolling_std_{size}"] = F.coalesce(F.nullif(sd, F.lit(0.0)), F.lit(1.0))
    out = rows.withColumns(stats).filter(F.col("_own"))
    return out.drop("_own", "_pos", "_piece")


def spike_columns(
    df: DataFrame,
    window: int,
    z: float,
    lift: float = 1.5,
    value_col: str = "bio_update",
) -> DataFrame:
    """z-score, spike flag and severity for one (window, threshold) pair."""
    x = F.col(value_col).cast("double")
    mean = F.col(f"rolling_mean_{window}")
    std = F.col(f"rolling_std_{window}")
    zs = (x - mean) / std
    spike = (zs > F.lit(float(z))) & (x > mean * F.lit(float(lift)))
    return df.withColumns(
        {
            "rolling_mean": mean,
            "rolling_std": std,
            "spike_z_score": zs,
            "is_spike": spike,
            "spike_severity": F.when(spike, F.try_divide(x - mean, mean) * 100).otherwise(F.lit(0.0)),
        }
    )


def rolling_stats(
    view: DataFrame,
    cfg: AuditSettings = DEFAULT_SETTINGS,
    window: int | None = None,
    z: float | None = None,
    partitions: int | None = None,
    carry: Sequence[str] = ("operator_id",),
) -> DataFrame:
    """Every row with rolling mean, std, z-score, spike flag and severity."""
    w = cfg.spike_window if window is None else window
    threshold = cfg.spike_z if z is None else z
    rolled = rolling_bio(view, [w], partitions, carry=carry)
    return spike_columns(rolled, w, threshold, cfg.spike_lift).drop(f"rolling_mean_{w}", f"rolling_std_{w}")


def detect_spikes(
    view: DataFrame,
    cfg: AuditSettings = DEFAULT_SETTINGS,
    window: int | None = None,
    z: float | None = None,
    partitions: int | None = None,
    carry: Sequence[str] = ("operator_id",),
) -> DataFrame:
    """Spike rows only: upward surges above the z threshold and 1.5 x the mean.

    A value inside its own frame of at most W rows has z <= (W - 1) / sqrt(W),
    so when that bound does not exceed the threshold no row can be a spike; a
    warning then says so.
    """
    w = cfg.spike_window if window is None else window
    threshold = cfg.spike_z if z is None else z
    if not cfg.spike_reachable(w, threshold):
        log.warning("spike threshold z > %s is unreachable with a %s-row window; no spike can be found", threshold, w)
    return rolling_stats(view, cfg, window, z, partitions, carry).filter(F.col("is_spike"))


def top_spikes(spikes: DataFrame, k: int = 10) -> DataFrame:
    """The k most severe spikes with rank; ties by date, state, id."""
    order = [F.desc("spike_severity"), "date", "state", "id"]
    top = spikes.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "id", "date", "pincode", "state", "bio_update", "rolling_mean", "spike_severity"
    )


def spike_episodes(spikes: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days with spikes, per postal code.

    Days are first reduced to one row per (pincode, date); a run is found by
    the gaps-and-islands rule (date minus its rank is constant within a run).
    The window then sees one row per spike day, not per spike.
    """
    days = spikes.groupBy("pincode", "date").agg(
        F.count("*").alias("_spikes"), F.max("spike_severity").alias("_max")
    )
    w = Window.partitionBy("pincode").orderBy("date")
    islands = days.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return islands.groupBy("pincode", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("_spikes").alias("spikes"),
        F.max("_max").alias("max_severity"),
    ).select(
        "pincode",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        F.col("spikes").cast("bigint").alias("spikes"),
        "max_severity",
    )


def window_sensitivity(
    view: DataFrame,
    windows: Sequence[int] = tuple(range(3, 22)),
    thresholds: Sequence[float] = (2.0, 2.5, 3.0),
    lift: float = 1.5,
    partitions: int | None = None,
) -> DataFrame:
    """Spike counts for every (window, threshold) pair, and whether z can exceed it.

    All windows share one shuffle, one sort and one window operator; the
    counts are one aggregation over the result.
    """
    rolled = rolling_bio(view, sorted(set(windows)), partitions)
    x = F.col("bio_update").cast("double")
    aggs = []
    keys = []
    for w in windows:
        for t in thresholds:
            name = f"_c_{w}_{str(t).replace('.', '_')}"
            mean, std = F.col(f"rolling_mean_{w}"), F.col(f"rolling_std_{w}")
            hit = (((x - mean) / std) > F.lit(float(t))) & (x > mean * F.lit(float(lift)))
            aggs.append(F.count_if(hit).alias(name))
            keys.append((w, t, name))
    counts = rolled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(w).cast("int").alias("window"),
                F.lit(float(t)).alias("z_threshold"),
                F.col(name).alias("spikes"),
                F.lit((w - 1) / w ** 0.5 > t).alias("reachable"),
            )
            for w, t, name in keys
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def pincode_spike_summary(view: DataFrame, spikes: DataFrame) -> DataFrame:
    """Per postal code with a spike: rows, spikes, rate, first/last spike, worst, operators."""
    per_code = spikes.groupBy("pincode").agg(
        F.count("*").alias("spikes"),
        F.min("date").alias("first_spike"),
        F.max("date").alias("last_spike"),
        F.max("spike_severity").alias("max_severity"),
        F.count_distinct("operator_id").alias("operators"),
    )
    rows = view.groupBy("pincode").agg(F.count("*").alias("rows"))
    j = per_code.join(rows, "pincode")
    return j.select(
        "pincode",
        "rows",
        "spikes",
        (F.col("spikes") / F.col("rows")).alias("spike_rate"),
        "first_spike",
        "last_spike",
        "max_severity",
        "operators",
    )
