"""Row cleaning for ingest and for analysis, on whole DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.functions.cleaning import (
    analysis_count,
    analysis_name,
    analysis_pincode,
    ingest_count,
    ingest_key,
    drop_numeric_parts,
    parse_report_date,
    with_numeric_parts,
)
from centrewatch.schema import COUNT_COLUMNS, HEADER_TO_COLUMN
from centrewatch.sources.reports import distinct_lines


def canonical_columns(df: DataFrame, require_operator: bool = True) -> DataFrame:
    """Rename report headers to canonical names; fail naming what is missing.

    Canonical names pass through. Analysis needs every column but the
    operator, so ``require_operator=False`` accepts a report without one.
    """
    renamed = df
    for header, name in HEADER_TO_COLUMN.items():
        if header in df.columns and name not in df.columns:
            renamed = renamed.withColumnRenamed(header, name)
    required = [n for n in HEADER_TO_COLUMN.values() if require_operator or n != "operator_id"]
    missing = [n for n in required if n not in renamed.columns]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    return renamed


def ingest_clean(df: DataFrame) -> DataFrame:
    """Clean canonical report rows the way the store keeps them.

    Counts become non-negative bigints (truncated; junk is 0); operator,
    postal code and state are stripped, lose ; ' " and backslash, and keep 100
    characters; rows whose date is in no accepted format are dropped.
    """
    df = with_numeric_parts(canonical_columns(df), COUNT_COLUMNS)
    cleaned = df.withColumns(
        {
            **{c: ingest_count(c) for c in COUNT_COLUMNS},
            **{c: ingest_key(F.col(c)) for c in ("operator_id", "pincode", "state")},
            "date": parse_report_date(F.col("date").cast("string")),
        }
    )
    return drop_numeric_parts(cleaned, COUNT_COLUMNS).filter(F.col("date").isNotNull())


def sanitize(df: DataFrame) -> DataFrame:
    """Clean canonical report rows the way analysis reads them.

    Counts and the postal code become non-negative numbers (counts keep
    fractions as doubles, the postal code becomes a bigint); state and
    operator lose < > " ' ; & | ` $ and keep 100 characters, unstripped;
    invalid dates are dropped. Running it twice changes nothing.
    """
    numeric = [*COUNT_COLUMNS, "pincode"]
    df = with_numeric_parts(canonical_columns(df, require_operator=False), numeric)
    changes = {
        **{c: analysis_count(c) for c in COUNT_COLUMNS},
        "pincode": analysis_pincode("pincode"),
        "state": analysis_name(F.col("state")),
        "date": parse_report_date(F.col("date").cast("string")),
    }
    if "operator_id" in df.columns:
        changes["operator_id"] = analysis_name(F.col("operator_id"))
    return drop_numeric_parts(df.withColumns(changes), numeric).filter(F.col("date").isNotNull())


def ingest_clean_lines(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct report lines cleaned for storing, bad dates dropped.

    ``distinct`` says the lines are already one per (file_id, line_no).
    """
    d = lines if distinct else distinct_lines(lines)
    return ingest_clean(canonical_columns(d)).select(
        "file_id", "line_no", "operator_id", "pincode", "state", "date", *COUNT_COLUMNS
    )


def sanitize_lines(lines: DataFrame) -> DataFrame:
    """Distinct report lines cleaned for analysis, invalid dates dropped."""
    d = distinct_lines(lines)
    return sanitize(canonical_columns(d)).select(
        "file_id", "line_no", "operator_id", "pincode", "state", "date", *COUNT_COLUMNS
    )
