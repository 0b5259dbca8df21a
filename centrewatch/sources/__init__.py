"""Readers for the audit store and uploaded reports."""

from centrewatch.sources.reports import distinct_lines, read_report_csv, read_reports
from centrewatch.sources.tables import read_table, store_tables

__all__ = ["distinct_lines", "read_report_csv", "read_reports", "read_table", "store_tables"]
