"""Cleaning of report cells, for storing and for analysis."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from centrewatch.operators.cleaning import canonical_columns, ingest_clean, sanitize
from centrewatch.sources.reports import distinct_lines

HEADERS = ["OperatorID", "Date", "State", "Pincode", "Adult_Enrolment", "Child_Enrolment", "Bio_Update", "Demo_Update"]


def report(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{h} string" for h in HEADERS))


def one(spark, **cells):
    # A made-up report line for the test; single cells are replaced by junk on purpose.
    base = dict(OperatorID="OP1", Date="2024-01-15", State="S", Pincode="400001",
                Adult_Enrolment="1", Child_Enrolment="1", Bio_Update="1", Demo_Update="1")
    base.update(cells)
    return report(spark, [tuple(base[h] for h in HEADERS)])


@pytest.mark.parametrize(
    "cell, stored, analysed",
    [
        ("12.7", 12, 12.7),
        ("1e2", 100, 100.0),
        (" 34 ", 34, 34.0),
        ("\t7\t", 7, 7.0),
        ("-5", 0, 0.0),
        ("abc", 0, 0.0),
        ("12d", 0, 0.0),
        ("NaN", 0, 0.0),
        ("NA", 0, 0.0),
        ("inf", 0, 0.0),
        ("-inf", 0, 0.0),
        (None, 0, 0.0),
        ("", 0, 0.0),
        ("1234567890123456789012345", 0, 1.2345678901234568e24),
        ("9223372036854775807", 9223372036854775807, 9.223372036854776e18),
        ("-0.5", 0, 0.0),
        ("+5", 5, 5.0),
        (".5", 0, 0.5),
    ],
)
def test_count_cells(spark, cell, stored, analysed):
    df = one(spark, Adult_Enrolment=cell)
    assert ingest_clean(df).select("enrol_adult").first()[0] == stored
    got = sanitize(df).select("enrol_adult").first()[0]
    assert got == pytest.approx(analysed)
    assert str(got) != "-0.0"


@pytest.mark.parametrize(
    "cell, stored, analysed",
    [
        ("011001", "011001", 11001),
        ("PIN?", "PIN?", 0),
        (None, "", 0),
        ("123456.0", "123456.0", 123456),
        (" 400001 ", "400001", 400001),
        ("-7", "-7", 0),
        ("nan", "nan", 0),
    ],
)
def test_pincode_cells(spark, cell, stored, analysed):
    df = one(spark, Pincode=cell)
    assert ingest_clean(df).select("pincode").first()[0] == stored
    assert sanitize(df).select("pincode").first()[0] == analysed


@pytest.mark.parametrize(
    "column, cell, stored, analysed",
    [
        ("OperatorID", " OP;1 ", "OP1", " OP1 "),
        ("OperatorID", "OP1 ;", "OP1 ", "OP1 "),
        ("OperatorID", "x" * 120, "x" * 100, "x" * 100),
        ("State", "J&K", "J&K", "JK"),
        ("State", "A\\B", "AB", "A\\B"),
        ("State", "<Velmora>", "<Velmora>", "Velmora"),
        ("State", "　Kōrava ", "Kōrava", "　Kōrava "),
        ("State", "\x1cX\x1f", "X", "\x1cX\x1f"),
        ("State", None, "", "nan"),
    ],
)
def test_name_cells(spark, column, cell, stored, analysed):
    target = {"OperatorID": "operator_id", "State": "state"}[column]
    df = one(spark, **{column: cell})
    assert ingest_clean(df).select(target).first()[0] == stored
    assert sanitize(df).select(target).first()[0] == analysed


@pytest.mark.parametrize(
    "cell, parsed",
    [
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-01-05 10:00:00", dt.date(2024, 1, 5)),
        ("2024-1-5 1:2:3", dt.date(2024, 1, 5)),
        ("2024-02-30", None),
        ("not-a-date", None),
        ("05/01/2024", None),
        ("", None),
        (None, None),
        (" 2024-01-05", None),
        ("2024-001-05", None),
        ("2024-01-05 24:00:00", None),
    ],
)
def test_date_cells(spark, cell, parsed):
    df = one(spark, Date=cell)
    rows = ingest_clean(df).select("date").collect()
    assert (rows[0][0] if rows else None) == parsed
    rows = sanitize(df).select("date").collect()
    assert (rows[0][0] if rows else None) == parsed


def test_sanitize_is_idempotent(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/report_lines.parquet")
    once = sanitize(canonical_columns(distinct_lines(lines)))
    twice = sanitize(once)
    cols = ["file_id", "line_no", "operator_id", "pincode", "state", "date",
            "enrol_adult", "enrol_child", "bio_update", "demo_update"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0


def test_missing_columns_are_named(spark):
    df = report(spark, [tuple("1" for _ in HEADERS)]).drop("State", "Bio_Update")
    with pytest.raises(ValueError, match="state.*bio_update"):
        canonical_columns(df)
    assert "operator_id" not in canonical_columns(df.withColumn("State", F.lit("S")).withColumn(
        "Bio_Update", F.lit("1")).drop("OperatorID"), require_operator=False).columns
