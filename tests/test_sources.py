"""Reading headed CSV reports and store tables."""

from __future__ import annotations

import os

import pytest

from centrewatch.operators.cleaning import canonical_columns, ingest_clean
from centrewatch.sources.reports import read_report_csv, read_reports
from centrewatch.sources.tables import read_table


def write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_columns_are_matched_by_name(spark, scratch):
    # Made-up report files for the test; the second orders its columns differently.
    a = write(os.path.join(scratch, "a.csv"),
              "OperatorID,Date,State,Pincode,Adult_Enrolment,Child_Enrolment,Bio_Update,Demo_Update\n"
              "OP001,2024-01-15,Maharashtra,007,150,45,20,10\n"
              " OP002 ,2024-01-16,Goa,NA,12.7,-5,abc,\n")
    b = write(os.path.join(scratch, "b.csv"),
              "Demo_Update,Bio_Update,Child_Enrolment,Adult_Enrolment,Pincode,State,Date,OperatorID,Remarks\n"
              "1,2,3,4,403001,Goa,2024-01-17,OP003,late\n")
    df = read_report_csv(spark, [a, b], null_tokens=["NA"])
    rows = {r.OperatorID: r for r in df.collect()}
    assert rows["OP001"].Pincode == "007"
    assert rows[" OP002 "].Pincode is None and rows[" OP002 "].Adult_Enrolment == "12.7"
    assert (rows["OP003"].Adult_Enrolment, rows["OP003"].Demo_Update, rows["OP003"].Remarks) == ("4", "1", "late")
    assert rows["OP001"].Remarks is None
    stored = {r.operator_id: r for r in ingest_clean(canonical_columns(df)).collect()}
    assert stored["OP002"].pincode == "" and stored["OP002"].enrol_adult == 12
    assert stored["OP001"].pincode == "007"


def test_csv_cells_may_hold_line_breaks_and_quotes(spark, scratch):
    # Made up for the test: a quoted cell with a line break, a comma and doubled quotes.
    header = "OperatorID,Date,State,Pincode,Adult_Enrolment,Child_Enrolment,Bio_Update,Demo_Update,Remarks\n"
    a = write(os.path.join(scratch, "a.csv"), header + 'OP1,2024-01-15,Goa,1,1,1,1,1,"late,\nsaid ""ok"""\nOP2,2024-01-15,Goa,1,1,1,1,1,\n')
    b = write(os.path.join(scratch, "b.csv"), header + "OP3,2024-01-15,Goa,1,1,1,1,1,x\n")
    rows = {r.OperatorID: (r.Remarks, r.source_file.rsplit("/", 1)[-1]) for r in read_report_csv(spark, [a, b]).collect()}
    assert rows == {"OP1": ('late,\nsaid "ok"', "a.csv"), "OP2": (None, "a.csv"), "OP3": ("x", "b.csv")}


def test_empty_csv_is_an_error(spark, scratch):
    empty = write(os.path.join(scratch, "empty.csv"), "")
    with pytest.raises(ValueError, match="empty"):
        read_report_csv(spark, [empty])


def test_read_reports_keeps_text_and_drops_headerless_files(spark, sf0001):
    lines = read_table(spark, sf0001, "report_lines")
    files = read_table(spark, sf0001, "upload_files")
    out = read_reports(lines, files)
    assert out.columns == ["file_id", "line_no", "operator_id", "date", "state", "pincode",
                           "enrol_adult", "enrol_child", "bio_update", "demo_update"]
    assert dict(out.dtypes)["enrol_adult"] == "string"
    assert out.count() == out.select("file_id", "line_no").distinct().count()
    headerless = files.filter("header IS NULL").select("file_id")
    assert out.join(headerless, "file_id").count() == 0
