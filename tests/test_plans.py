"""Checks on physical plans: native expressions only, pushdown, pruning, split windows."""

from __future__ import annotations

import pytest

from centrewatch.plans import analytics, dashboard, profiles, store, uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    analytics.score_operations, analytics.iqr_fences, analytics.robust_baseline, analytics.with_state_baseline,
    analytics.issue_tags, analytics.top_risks, analytics.state_deviation_index, analytics.rolling_bio_stats,
    analytics.detect_spikes, analytics.spike_episodes, analytics.pincode_spike_summary,
    dashboard.audit_summary, dashboard.daily_kpi_series, profiles.operator_risk_profile,
    profiles.pincode_risk_profile, profiles.monthly_state_baseline, profiles.approx_state_quartiles,
    profiles.approx_heavy_pincodes, store.cached_anomalies, store.batch_reconciliation,
    store.audit_log_reconciliation, store.duplicate_fact_rows, store.pincode_state_conflicts,
    uploads.validate_report, uploads.ingest_clean_lines, uploads.sanitize_report_lines, uploads.quality_counts,
    uploads.repeated_report_files, uploads.preview_uploads, uploads.upload_quality_daily,
    profiles.operator_pincode_spread, analytics.spike_window_sensitivity,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, sf0001):
    df = store.fetch_operations(spark, sf0001, start_date="2025-02-01", end_date="2025-02-28", state="Velmora")
    plan = plan_of(df)
    assert "PushedFilters" in plan
    pushed = plan[plan.index("PushedFilters"):]
    assert "date" in pushed.split("]")[0] and "state" in pushed.split("]")[0]


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(store.daily_volume(spark, sf0001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "bio_update" in schema and "enrol_adult" in schema and "date" in schema
    assert "operator_id" not in schema and "upload_batch_id" not in schema


def test_rolling_window_is_split_into_pieces(spark, sf0001):
    plan = plan_of(analytics.rolling_bio_stats(spark, sf0001))
    windows = [line for line in plan.split("\n") if "Window [" in line and "stddev_samp" in line]
    assert windows
    for line in windows:
        spec = line[line.index("windowspecdefinition("):]
        assert spec.startswith("windowspecdefinition(pincode") and "_piece" in spec.split(",")[1]


def test_quartiles_are_exact_aggregates(spark, sf0001):
    plan = plan_of(analytics.iqr_fences(spark, sf0001))
    assert "percentile(" in plan and "percentile_approx" not in plan


def test_tables_stored_by_id_join_without_a_shuffle(spark, sf0001, scratch):
    joined = store.bucketed_score_join(spark, sf0001, buckets=4, out_dir=f"{scratch}/by_id_test")
    _, _, below = plan_of(joined).partition("SortMergeJoin")
    assert "Scan parquet" in below and "Exchange" not in below
    assert joined.collect() == store.cached_anomalies(spark, sf0001).collect()
