"""Rolling surge detection: golden series, the z bound, skew and partition independence."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from centrewatch.config import AuditSettings
from centrewatch.operators import exponential, rolling

VIEW_COLS = "id bigint, pincode bigint, date date, state string, operator_id string, bio_update bigint"


def series(spark, values, pincode=1, start=dt.date(2024, 1, 1), step=1):
    rows = [(i + 1, pincode, start + dt.timedelta(days=i * step), "S", "OP", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, VIEW_COLS)


@pytest.mark.parametrize(
    "n, mean, std, z, spike, severity",
    [
        (7, 80.0, 185.202592, 2.267787, False, 0.0),
        (10, 59.0, 154.951605, 2.846050, False, 0.0),
        (11, 54.545455, 147.740559, 3.015113, True, 816.666667),
    ],
)
def test_golden_last_row(spark, n, mean, std, z, spike, severity):
    df = series(spark, [10] * (n - 1) + [500], step=3)
    out = rolling.rolling_stats(df, AuditSettings(), window=n).orderBy("date").collect()
    last = out[-1]
    assert last.rolling_mean == pytest.approx(mean, abs=1e-6)
    assert last.rolling_std == pytest.approx(std, abs=1e-6)
    assert last.spike_z_score == pytest.approx(z, abs=1e-6)
    assert last.is_spike is spike
    assert last.spike_severity == pytest.approx(severity, abs=1e-6)
    for r in out[:-1]:
        assert (r.rolling_mean, r.rolling_std, r.spike_z_score) == (10.0, 1.0, 0.0)


def test_seven_row_window_reports_spike_at_lower_threshold(spark):
    df = series(spark, [10] * 6 + [500])
    last = rolling.rolling_stats(df, AuditSettings(), window=7, z=2).orderBy("date").collect()[-1]
    assert last.is_spike and last.spike_severity == pytest.approx(525.0)


def _plain(view, w):
    win = Window.partitionBy("pincode").orderBy("date", "state", "id").rowsBetween(1 - w, 0)
    sd = F.stddev_samp("bio_update").over(win)
    return view.select(
        "id",
        F.avg("bio_update").over(win).alias("m"),
        F.coalesce(F.nullif(sd, F.lit(0.0)), F.lit(1.0)).alias("s"),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up facts where one postal code holds half of all rows, with ties on date and state."""
    rnd = random.Random(7)
    rows = []
    for i in range(1, 3001):
        code = 0 if i % 2 == 0 else rnd.randint(1, 40)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((i * 3, code, day, rnd.choice(["A", "B"]), "OP", rnd.choice([0, 1, 5, 7, 60, 400])))
    return spark.createDataFrame(rows, VIEW_COLS)


@pytest.mark.parametrize("partitions", [1, 3, 16, 211])
def test_pieces_match_a_plain_window(skewed, partitions):
    want = {r.id: (r.m, r.s) for r in _plain(skewed, 9).collect()}
    got = rolling.rolling_bio(skewed, [9], partitions).collect()
    assert len(got) == len(want)
    for r in got:
        m, s = want[r.id]
        assert r.rolling_mean_9 == pytest.approx(m, abs=1e-9)
        assert r.rolling_std_9 == pytest.approx(s, abs=1e-9)


def test_z_never_exceeds_its_bound(skewed):
    w = 5
    out = rolling.rolling_stats(skewed, AuditSettings(), window=w, partitions=7).collect()
    bound = (w - 1) / math.sqrt(w)
    assert max(r.spike_z_score for r in out) <= bound + 1e-9
    assert AuditSettings().spike_reachable() is False
    assert AuditSettings().spike_reachable(window=11) is True


def test_episodes_join_consecutive_days(spark):
    rows = [(1, 5, dt.date(2024, 1, 1), 10.0), (2, 5, dt.date(2024, 1, 2), 20.0), (3, 5, dt.date(2024, 1, 2), 30.0),
            (4, 5, dt.date(2024, 1, 4), 5.0), (5, 6, dt.date(2024, 1, 3), 1.0)]
    spikes = spark.createDataFrame(rows, "id bigint, pincode bigint, date date, spike_severity double")
    got = sorted((r.pincode, r.start_date.day, r.end_date.day, r.days, r.spikes, r.max_severity)
                 for r in rolling.spike_episodes(spikes).collect())
    assert got == [(5, 1, 2, 2, 3, 30.0), (5, 4, 4, 1, 1, 5.0), (6, 3, 3, 1, 1, 1.0)]


def test_sensitivity_grid(skewed):
    grid = rolling.window_sensitivity(skewed, windows=[3, 11], thresholds=[1.0, 3.0]).collect()
    got = {(r.window, r.z_threshold): (r.spikes, r.reachable) for r in grid}
    assert set(got) == {(3, 1.0), (3, 3.0), (11, 1.0), (11, 3.0)}
    assert got[(3, 3.0)] == (0, False)
    assert got[(11, 3.0)][1] is True
    single = rolling.detect_spikes(skewed, AuditSettings(), window=11, z=1.0).count()
    assert got[(11, 1.0)][0] == single


def test_default_surge_queries_read_the_facts(spark, sf0001):
    from centrewatch.plans import analytics

    plan = analytics.detect_spikes(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation <empty>" not in plan
    top = analytics.top_spikes_wide_window(spark, sf0001)
    assert [r["rank"] for r in top.collect()] == list(range(1, top.count() + 1))


def test_lookups_follow_rows_added_from_outside(spark, scratch):
    from centrewatch.session import sized_broadcast

    spark.range(3).write.parquet(f"{scratch}/t/a.parquet")
    total = lambda: sized_broadcast(spark.read.parquet(f"{scratch}/t/*.parquet").groupBy().count()).first()[0]
    assert total() == 3
    spark.range(4).write.parquet(f"{scratch}/t/b.parquet")
    assert total() == 7


@pytest.mark.parametrize("window, partitions", [(30, 5), (30, 1), (2, 3), (8, 2)])
def test_exponential_mean_equals_a_loop(spark, window, partitions):
    rng = random.Random(window)
    long = [rng.choice([0, 3, 10, 11, 900]) if i % 50 else 4000 for i in range(2100)]
    wanted = {}
    for pincode, values in ((1, long), (2, [7] * 900 + [70]), (3, [5])):
        a, mean, variance = 2 / (window + 1), values[0], 0.0
        for i, x in enumerate(values):
            if i:
                d = x - mean
                mean, variance = mean + a * d, (1 - a) * (variance + a * d * d)
            wanted[pincode, i + 1] = (mean, math.sqrt(variance) or 1.0)
    view = series(spark, long).union(series(spark, [7] * 900 + [70], 2)).union(series(spark, [5], 3))
    got = {(r.pincode, r.id): (r.exp_mean, r.exp_std) for r in exponential.exponential_stats(view, window, partitions).collect()}
    assert got.keys() == wanted.keys()
    for key, (mean, std) in wanted.items():
        assert got[key] == pytest.approx((mean, std), rel=1e-9), key
    surges = exponential.exponential_surges(view, window, 3.0, partitions=partitions)
    expected = {(p, i) for (p, i), (m, s) in wanted.items() for x in [long[i - 1] if p == 1 else 70 if i == 901 else 7 if p == 2 else 5]
                if (x - m) / s > 3 and x > 1.5 * m}
    assert {(r.pincode, r.id) for r in surges.collect()} == expected and bool(expected) == (window == 30)
