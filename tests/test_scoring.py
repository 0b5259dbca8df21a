"""Risk scoring on a hand-sized set of facts with known scores."""

from __future__ import annotations

import datetime as dt

import pytest

from centrewatch.operators import baselines, scoring

FACT_COLS = ("id bigint, operator_id string, pincode string, state string, date date, enrol_adult bigint, "
             "enrol_child bigint, bio_update bigint, demo_update bigint, upload_batch_id string, created_at timestamp")


def facts(spark, rows):
    day = dt.date(2024, 1, 15)
    return spark.createDataFrame(
        [(i, f"OP{i}", "400001", st, day, a, c, b, d, "b1", None) for i, st, a, c, b, d in rows], FACT_COLS
    )


# Made-up facts for the test, sized so every rule and level edge is hit.
GOLDEN = [
    # id, state, adult, child, bio, demo
    *[(i, "A", 10, 10, 10, 5) for i in range(1, 7)],
    (7, "A", 200, 0, 60, 0),
    (8, "B", 30, 5, 51, 0),
    (9, "C", 20, 9, 50, 0),
    (10, "C", 20, 9, 51, 1),
    (11, "D", 101, 0, 0, 1),
    (12, "E", 100, 0, 0, 1),
    (13, "F", 0, 0, 51, 0),
]

# id -> ratio, deviation, activity z, ghost, score, level
EXPECTED = {
    1: (0.909091, 0.0, 0.0, False, 0.0, "Low"),
    7: (200.0, 2.645751, 2.645751, True, 100.0, "High"),
    8: (5.0, 0.0, 0.0, True, 70.0, "High"),
    9: (2.0, 0.0, -0.707107, False, 0.0, "Low"),
    10: (2.0, 0.0, 0.707107, False, 0.0, "Low"),
    11: (101.0, 0.0, 0.0, False, 45.0, "Medium"),
    12: (100.0, 0.0, 0.0, False, 30.0, "Low"),
    13: (0.0, 0.0, 0.0, True, 40.0, "Medium"),
}


@pytest.fixture(scope="module")
def scored(spark):
    return {r.id: r for r in scoring.score_operations(facts(spark, GOLDEN)).collect()}


@pytest.mark.parametrize("fact_id", sorted(EXPECTED))
def test_golden_scores(scored, fact_id):
    r = scored[fact_id]
    ratio, dev, az, ghost, score, level = EXPECTED[fact_id]
    assert r.ratio_score == pytest.approx(ratio, abs=1e-6)
    assert r.deviation_score == pytest.approx(dev, abs=1e-6)
    assert r.activity_z_score == pytest.approx(az, abs=1e-6)
    assert r.is_ghost_pattern is ghost
    assert r.risk_score == score
    assert r.risk_level == level


def test_outlier_is_dropped_from_mean_but_not_from_std(scored):
    r = scored[1]
    assert r.state_avg_enrol_adult == pytest.approx(10.0)
    assert r.state_std_enrol_adult == pytest.approx(71.813250, abs=1e-6)
    assert scored[8].state_std_enrol_adult is None


def test_summaries_use_their_own_lines(spark, scored):
    df = scoring.score_operations(facts(spark, GOLDEN))
    c = scoring.score_counts(df).first()
    assert (c.total_rows, c.high_risk_rows, c.medium_risk_rows, c.ghost_rows, c.high_bio_rows) == (13, 1, 3, 3, 4)
    dist = {r.risk_level: r.rows for r in scoring.risk_distribution(df).collect()}
    assert dist == {"Low": 9, "Medium": 2, "High": 2}
    factors = {r.factor: (r.rows, r.points) for r in scoring.risk_factor_counts(df).collect()}
    assert factors["zero_child"] == (2, 15) and factors["ghost"] == (3, 40)


def test_top_risks_order_and_gate(spark):
    df = scoring.score_operations(facts(spark, GOLDEN))
    ranks = [(r.rank, r.id) for r in scoring.top_risks(df).orderBy("rank").collect()]
    assert [i for _, i in ranks[:5]] == [7, 8, 11, 13, 12]
    assert [k for k, _ in ranks] == list(range(1, 11))
    top = {r.id: r.issues for r in scoring.top_risks(df).collect()}
    assert top[7] == "Ghost Pattern, High Baseline Deviation, Unusual Adult/Child Ratio"
    without_7 = scoring.score_operations(facts(spark, [g for g in GOLDEN if g[0] != 7]))
    assert scoring.top_risks(without_7).count() == 0


def test_empty_level_is_zero(spark):
    df = scoring.score_operations(facts(spark, [(1, "A", 10, 10, 10, 5)]))
    assert {r.risk_level: r.rows for r in scoring.risk_distribution(df).collect()} == {"Low": 1, "Medium": 0, "High": 0}


def test_quartiles_interpolate(spark):
    rows = [(i, "A", v, 0, 0, 1) for i, v in enumerate([1, 1, 1, 5, 10, 10], start=1)]
    view = scoring.with_total_activity(scoring.analysis_view(facts(spark, rows)))
    f = {r.metric: r for r in baselines.iqr_fences(view, "state", ["enrol_adult"]).collect()}["enrol_adult"]
    assert (f.p25, f.p75, f.iqr) == (1.0, 8.75, 7.75)
    b = baselines.robust_baseline(view, "state", ["enrol_adult"]).first()
    assert (b.rows, b.kept_rows) == (6, 6)
    assert b.robust_avg == pytest.approx(28 / 6)
