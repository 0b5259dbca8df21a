"""Column-level building blocks: lenient number and date parsing, key cleaning."""

from centrewatch.functions.cleaning import (
    analysis_count,
    analysis_name,
    analysis_pincode,
    drop_numeric_parts,
    ingest_count,
    ingest_key,
    lenient_double,
    parse_report_date,
    strip_whitespace,
    with_numeric_parts,
)

__all__ = [
    "analysis_count",
    "analysis_name",
    "analysis_pincode",
    "drop_numeric_parts",
    "ingest_count",
    "ingest_key",
    "lenient_double",
    "parse_report_date",
    "strip_whitespace",
    "with_numeric_parts",
]
