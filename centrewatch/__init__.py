"""Audit analytics for identity-enrolment centre activity, built on Spark.

The package validates and cleans daily centre reports, stores them as
traceable batches, scores every stored row for fraud risk against an
outlier-resistant regional baseline, finds surges per postal code with
rolling statistics, and produces the dashboard, ranking, reconciliation and
audit tables that reviewers work from.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own column functions, so Catalyst plans and codegens the whole job.
"""

from centrewatch.config import AuditSettings

__all__ = ["AuditSettings"]
