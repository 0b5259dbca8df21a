"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from centrewatch.plans import analytics, dashboard, profiles, store, uploads
from centrewatch.plans.sql import names
from centrewatch.streaming import alerts as stream_alerts
from centrewatch.streaming import uploads as stream_uploads
from tests.compare import duckdb_over

JOBS = {
    **{n: getattr(analytics, n) for n in (
        "score_operations", "iqr_fences", "robust_baseline", "with_state_baseline", "risk_distribution", "issue_tags",
        "top_risks", "state_deviation_index", "risk_factor_counts", "rolling_bio_stats", "detect_spikes",
        "detect_spikes_wide_window", "top_spikes", "spike_episodes", "pincode_spike_summary",
        "spike_window_sensitivity", "audit_case_list")},
    **{n: getattr(dashboard, n) for n in ("audit_summary", "dashboard_refresh", "daily_kpi_series")},
    **{n: getattr(profiles, n) for n in (
        "operator_risk_profile", "pincode_risk_profile", "state_daily_risk_trend", "repeat_high_risk_operators",
        "ghost_pattern_hotspots", "monthly_state_baseline", "operator_pincode_spread", "operator_reporting_gaps",
        "operator_daily_volume_outliers")},
    **{n: getattr(store, n) for n in (
        "fetch_operations", "batch_info", "list_batches", "table_stats", "daily_volume", "cached_anomalies",
        "batch_reconciliation", "audit_log_reconciliation", "cache_orphans", "cache_staleness", "duplicate_fact_rows",
        "pincode_state_conflicts", "late_row_profile", "export_scored_operations", "snapshot_store", "delete_batch",
        "repair_store")},
    **{n: getattr(uploads, n) for n in (
        "read_reports", "validate_report", "missing_headers", "ingest_clean_lines", "sanitize_report_lines",
        "quality_counts", "upload_profile", "preview_uploads", "repeated_report_files", "rejected_report_files",
        "ingest_report_files", "upload_quality_daily")},
    "stream_file_validation": stream_uploads.stream_file_validation,
    "stream_ingest_report_lines": stream_uploads.stream_ingest_report_lines,
    "stream_daily_volume": stream_uploads.stream_daily_volume,
    "stream_spike_alerts": stream_alerts.stream_spike_alerts,
    "stream_risk_alerts": stream_alerts.stream_risk_alerts,
}


def test_every_reference_sql_has_a_job():
    assert set(names()) <= set(JOBS)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)
