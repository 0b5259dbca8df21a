"""Jobs without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from centrewatch.plans import analytics, dashboard, profiles, store
from centrewatch.sources.tables import table_root


@pytest.fixture(scope="module")
def facts_pd(spark, sf001):
    return analytics.facts_view(spark, sf001).toPandas()


def _rank_ok(values: pd.Series, got: float, q: float, tolerance: float = 0.01) -> bool:
    """``got`` is a value of the group whose rank is within tolerance*n of q*(n-1)."""
    s = values.sort_values().reset_index(drop=True)
    n = len(s)
    target = q * (n - 1)
    ranks = s.index[s == got]
    return len(ranks) > 0 and min(abs(r - target) for r in ranks) <= tolerance * n + 1


def test_approx_state_quartiles_within_rank_error(spark, sf001, facts_pd):
    out = profiles.approx_state_quartiles(spark, sf001).toPandas()
    groups = facts_pd.groupby("state")["enrol_adult"]
    assert len(out) == groups.ngroups
    for r in out.itertuples():
        values = groups.get_group(r.state).astype(float)
        assert r.rows == len(values)
        assert _rank_ok(values, r.p25, 0.25) and _rank_ok(values, r.p75, 0.75)
        assert r.lower_fence == pytest.approx(r.p25 - 1.5 * (r.p75 - r.p25))


def test_approx_distinct_operators_within_five_percent(spark, sf001):
    out = profiles.approx_distinct_operators_daily(spark, sf001).toPandas()
    ops = pd.read_parquet(os.path.join(sf001, "operations.parquet"))
    exact = ops.groupby(["state", "date"]).agg(rows=("id", "size"), ops=("operator_id", "nunique")).reset_index()
    exact["date"] = pd.to_datetime(exact["date"]).dt.date
    m = out.merge(exact, on=["state", "date"])
    assert len(m) == len(exact) == len(out)
    assert (m["rows_x"] == m["rows_y"]).all()
    assert ((m["operators"] - m["ops"]).abs() <= 0.05 * m["ops"] + 1e-9).all()


def test_heavy_pincodes_cover_every_heavy_code(spark, sf001):
    out = {r.pincode: r.total_activity for r in profiles.approx_heavy_pincodes(spark, sf001).collect()}
    ops = pd.read_parquet(os.path.join(sf001, "operations.parquet"))
    totals = (ops.enrol_adult + ops.enrol_child + ops.bio_update).groupby(ops.pincode).sum()
    grand = totals.sum()
    heavy = set(totals[totals > 0.01 * grand].index)
    assert heavy <= set(out)
    assert len(out) >= 20 and totals[list(out)].min() >= totals.drop(list(out)).max()
    for code, value in out.items():
        assert abs(value - totals[code]) <= 0.001 * grand


def test_approx_score_percentiles_within_rank_error(spark, sf001):
    out = profiles.approx_risk_score_percentiles(spark, sf001).toPandas()
    scored = analytics.score_operations(spark, sf001).select("state", "risk_score").toPandas()
    groups = scored.groupby("state")["risk_score"]
    for r in out.itertuples():
        values = groups.get_group(r.state)
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, q)


def test_score_cache_refresh_equals_fresh_scores(spark, sf001, scratch):
    first = store.refresh_score_cache(spark, sf001, os.path.join(scratch, "a"))
    fresh = analytics.score_operations(spark, sf001).select(
        F.col("id").alias("operation_id"), "risk_score", "risk_level", "deviation_score", "is_ghost_pattern"
    )
    cols = ["operation_id", "risk_score", "risk_level", "deviation_score", "is_ghost_pattern"]
    assert first.select(cols).exceptAll(fresh).count() == 0
    assert fresh.exceptAll(first.select(cols)).count() == 0
    assert first.select("calculated_at").distinct().count() == 1
    second = store.refresh_score_cache(spark, sf001, os.path.join(scratch, "b"))
    assert second.select(cols).exceptAll(first.select(cols)).count() == 0


def test_export_rerun_replaces_output(spark, sf001, scratch):
    out = os.path.join(scratch, "export")
    a = store.export_scored_operations(spark, sf001, out).count()
    b = store.export_scored_operations(spark, sf001, out).count()
    assert a == b == spark.read.parquet(os.path.join(sf001, "operations.parquet")).count()
    folder = os.path.join(table_root(spark, out, "scored_operations"), "scored_operations")
    assert os.path.isdir(folder)
    assert any(name.startswith("date=") for name in os.listdir(folder))


def test_dashboard_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "dash")
    kpi = dashboard.dashboard_refresh(spark, sf001, out, window=14).first()
    summary = dashboard.audit_summary(spark, sf001, window=14).first()
    assert (kpi.total_rows, kpi.high_risk_rows, kpi.spike_rows) == (
        summary.total_rows, summary.high_risk_rows, summary.spike_rows)
    assert kpi.spike_rows > 0
    assert spark.read.parquet(os.path.join(out, "state_deviation_index")).count() == 8
    assert spark.read.parquet(os.path.join(out, "spikes")).count() == kpi.spike_rows
    levels = {r.risk_level: r.rows for r in spark.read.parquet(os.path.join(out, "risk_distribution")).collect()}
    assert sum(levels.values()) == kpi.total_rows
    assert spark.read.parquet(os.path.join(out, "daily_volume")).count() == store.daily_volume(spark, sf001).count()


def test_audit_report_findings(spark, sf001):
    rows = dashboard.audit_report(spark, sf001, window=14).collect()
    summary = dashboard.audit_summary(spark, sf001, window=14).first()
    found = {s: [r.text for r in rows if r.section == s] for s in (dashboard.SECTION_SCOPE, dashboard.SECTION_FACTS, dashboard.SECTION_SURGES)}
    assert [r.text for r in rows] == sum(found.values(), [])
    scope, facts, surges = found.values()
    assert scope[0].startswith(f"{summary.total_rows} facts") and scope[1].startswith(f"High risk: {summary.high_risk_rows} (")
    assert scope[2] == f"Ghost patterns: {summary.ghost_rows}. Surges: {summary.spike_rows}"
    for texts, top in ((facts, analytics.top_risks(spark, sf001)), (surges, analytics.top_spikes(spark, sf001, window=14))):
        ids = [r.id for r in top.orderBy("rank").collect()]
        assert len(ids) == 10 and all(f": fact {i} of 2025-" in text for i, text in zip(ids, texts, strict=True))
    quiet = dashboard.audit_report(spark, sf001).collect()
    assert not any(r.section == dashboard.SECTION_SURGES for r in quiet)
