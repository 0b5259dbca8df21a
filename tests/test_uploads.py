"""Upload checks, profiles and repeat detection on small made-up uploads."""

from __future__ import annotations

from pyspark.sql import functions as F

from centrewatch.operators import ingest, uploads

FULL = "OperatorID,Date,State,Pincode,Adult_Enrolment,Child_Enrolment,Bio_Update,Demo_Update"
LINE_COLS = ("file_id bigint, line_no bigint, received_at timestamp, OperatorID string, Date string, State string, "
             "Pincode string, Adult_Enrolment string, Child_Enrolment string, Bio_Update string, Demo_Update string, "
             "Remarks string")
FILE_COLS = "file_id bigint, batch_id string, file_name string, uploaded_at timestamp, header string, byte_size bigint"


# Report lines below are made up for the tests, including the deliberately broken cells.
def line(file_id, line_no, op="OP001", date="2024-01-15", state="Maharashtra", pin="400001",
         adult="150", child="45", bio="20", demo="10"):
    import datetime as dt

    return (file_id, line_no, dt.datetime(2024, 1, 16), op, date, state, pin, adult, child, bio, demo, None)


def files_df(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(fid, f"b{fid}" if batch is None else batch, None, dt.datetime(2024, 1, 16, 0, 0, fid), header, 1)
         for fid, header, batch in rows],
        FILE_COLS,
    )


def test_verdicts_in_order(spark):
    files = files_df(spark, [
        (1, FULL, None),
        (2, "OperatorID,Date,Pincode,Adult_Enrolment,Child_Enrolment,Demo_Update", None),
        (3, FULL, None),
        (4, FULL, None),
        (5, FULL, None),
        (6, FULL, None),
        (7, None, None),
        (8, "Demo_Update,Bio_Update,Child_Enrolment,Adult_Enrolment,Pincode,State,Date,OperatorID,Remarks", None),
    ])
    lines = spark.createDataFrame([
        line(1, 1),
        line(3, 1, state=None, op=None),
        line(4, 1, date="2024-02-30"),
        line(5, 1, pin=None, adult="-5", child="abc"),
        line(5, 1, pin=None, adult="-5", child="abc"),
        line(8, 1),
    ], LINE_COLS)
    got = {r.file_id: (r.is_valid, r.message, r.lines) for r in uploads.validate_files(files, lines).collect()}
    assert got[1] == (True, "Validation passed", 1)
    assert got[2] == (False, "Missing columns: State, Bio_Update", 0)
    assert got[3] == (False, "Column 'OperatorID' contains null values", 1)
    assert got[4] == (False, "Date column format invalid. Use YYYY-MM-DD", 1)
    assert got[5] == (True, "Validation passed", 1)
    assert got[6] == (True, "Validation passed", 0)
    assert got[7] == (False, "Read error", 0)
    assert got[8] == (True, "Validation passed", 1)


def test_missing_headers_keep_orders(spark):
    files = files_df(spark, [(1, "Date,Remarks,State,District,operatorid", None), (2, FULL, None)])
    got = {r.file_id: r for r in uploads.missing_headers(files).collect()}
    assert got[1].missing == ["OperatorID", "Pincode", "Adult_Enrolment", "Child_Enrolment", "Bio_Update", "Demo_Update"]
    assert got[1].extra == ["Remarks", "District", "operatorid"]
    assert got[1].analysis_ok is False
    assert got[2].missing == [] and got[2].extra == [] and got[2].analysis_ok is True


def test_profile_compares_dates_as_text(spark):
    files = files_df(spark, [(1, FULL, None), (2, FULL, None)])
    lines = spark.createDataFrame([
        line(1, 1, date="2024-1-5", op="A"),
        line(1, 2, date="2024-01-15", op="a"),
        line(1, 2, date="2024-01-15", op="a"),
        line(1, 3, date=None, op=None),
    ], LINE_COLS)
    got = {r.file_id: r for r in uploads.upload_profile(files, lines).collect()}
    assert (got[1].rows, got[1].operators, got[1].min_date, got[1].max_date) == (3, 2, "2024-01-15", "2024-1-5")
    assert (got[2].rows, got[2].operators, got[2].min_date) == (0, 0, None)


def test_profile_counts_any_line_numbers_without_sorting_lines(spark):
    numbers = [-65, -64, -1, 0, 1, 63, 64, 64, 2**40, 2**40 + 63]
    lines = spark.createDataFrame([line(1, n, op=f"OP{n % 3}") for n in numbers], LINE_COLS)
    profile = uploads.upload_profile(files_df(spark, [(1, FULL, None)]), lines)
    assert [(r.rows, r.operators) for r in profile.collect()] == [(len(set(numbers)), 3)]
    # Several distinct counts in one aggregation would copy every line for each and sort the copies.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


def test_preview_takes_first_lines_once(spark):
    lines = spark.createDataFrame([line(1, n) for n in (5, 3, 1, 2, 2, 4, 9)], LINE_COLS)
    got = [r.line_no for r in uploads.preview_lines(lines, 3).orderBy("line_no").collect()]
    assert got == [1, 2, 3]


def test_repeated_files_group_exact_copies(spark):
    a = [line(1, 1), line(1, 2, bio="7")]
    copy = [line(2, 1), line(2, 2, bio="7"), line(2, 2, bio="7")]
    other = [line(3, 1), line(3, 2, bio="8")]
    shifted = [line(4, 2), line(4, 1, bio="7")]
    nulls = [line(5, 1, pin=None), line(5, 2, bio="7")]
    nulls_copy = [line(6, 1, pin=None), line(6, 2, bio="7")]
    lines = spark.createDataFrame(a + copy + other + shifted + nulls + nulls_copy, LINE_COLS)
    got = {r.file_id: (r.first_file_id, r.copies) for r in uploads.repeated_files(lines).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 5: (5, 2), 6: (5, 2)}


def test_ingest_outcomes(spark):
    import datetime as dt

    files = files_df(spark, [(1, FULL, "x"), (2, FULL, "x"), (3, FULL, "done"), (4, FULL, None), (5, None, None)])
    lines = spark.createDataFrame([line(1, 1), line(1, 2, date="2024-1-5"), line(2, 1), line(3, 1)], LINE_COLS)
    ledger = spark.createDataFrame(
        [("done", dt.datetime(2024, 1, 1), 3, None, "completed", None)],
        "batch_id string, upload_timestamp timestamp, record_count bigint, file_name string, status string, error_message string",
    )
    got = {r.file_id: (r.outcome, r.message, r.records_inserted) for r in ingest.ingest_outcomes(files, lines, ledger).collect()}
    assert got[1] == ("completed", "Successfully inserted 2 records", 2)
    assert got[2] == ("refused", "Batch id already used", 0)
    assert got[3] == ("refused", "Batch id already completed", 0)
    assert got[4] == ("refused", "Cannot insert empty DataFrame", 0)
    assert got[5] == ("invalid", "Read error", 0)


def test_audit_rows_are_numbered_without_one_task_for_all(spark):
    changes = spark.range(300).select(F.format_string("b%03d", "id").alias("batch_id"), F.col("id").alias("n"))
    rows = ingest.audit_rows(changes, 7, F.current_timestamp(), "INSERT_BATCH", "Batch %s: %d records", "n")
    assert {r.id: r.details for r in rows.collect()} == {8 + i: f"Batch b{i:03d}: {i} records" for i in range(300)}
    windows = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [" in line]
    # Only the totals of the partitions are summed in one place.
    assert windows and all("windowspecdefinition(_p#" in line for line in windows)


def test_prefix_offsets_match_a_running_sum(spark):
    import datetime as dt
    import random

    rnd = random.Random(3)
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 50)), rnd.randint(0, 9)) for i in range(1, 700)]
    df = spark.createDataFrame(rows, "file_id bigint, uploaded_at timestamp, size bigint")
    got = {r.file_id: r._offset for r in ingest.prefix_offsets(df, ("uploaded_at", "file_id"), "size").collect()}
    total = 0
    for file_id, _, size in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[file_id] == total
        total += size


def test_ingest_continues_after_a_stop(spark, sf0001, scratch):
    from centrewatch.plans import uploads as jobs

    out = f"{scratch}/ingest"
    first = {r["file_id"]: r["outcome"] for r in jobs.ingest_report_files(spark, sf0001, out).collect()}
    stored = spark.read.parquet(f"{out}/operations").count()
    quarantined = {r[0] for r in spark.read.parquet(f"{out}/quarantine/files").select("file_id").collect()}
    # As if the run had stopped once the facts were written.
    stopped = f"{scratch}/stopped"
    for name in ("operations", "accepted"):
        table = spark.read.parquet(f"{out}/{name}")
        (table.write.partitionBy("ingest_run") if name == "operations" else table.write).parquet(f"{stopped}/{name}")
    for folder in (stopped, out):
        jobs.ingest_report_files(spark, sf0001, folder)
        assert spark.read.parquet(f"{folder}/operations").count() == stored
        for name, key in (("batch_metadata", "batch_id"), ("audit_log", "details")):
            rows = spark.read.parquet(f"{folder}/{name}")
            assert rows.count() == rows.select(key).distinct().count() == sum(o == "completed" for o in first.values())
        assert {r[0] for r in spark.read.parquet(f"{folder}/quarantine/files").select("file_id").collect()} == quarantined


def test_fact_ids_are_told_without_reading_the_lines_again(spark, sf0001, monkeypatch):
    from centrewatch.session import materialize, run_timestamp
    from centrewatch.sources.tables import read_table

    files, ledger = read_table(spark, sf0001, "upload_files"), read_table(spark, sf0001, "batch_metadata").limit(0)
    lines = read_table(spark, sf0001, "report_lines")
    completed = materialize(ingest.ingest_outcomes(files, lines, ledger).where("outcome = 'completed'"))
    plans, offsets = [], ingest.prefix_offsets
    monkeypatch.setattr(ingest, "prefix_offsets", lambda df, *rest: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or offsets(df, *rest))
    facts = ingest.new_fact_rows(lines.union(lines), completed, 100, run_timestamp(), keep_source=True).collect()

    last = {}
    for r in facts:
        last[r.file_id] = max(last.get(r.file_id, 0), r.line_no)
    want, start = {}, 100
    for r in completed.orderBy("uploaded_at", "file_id").collect():
        want[r.file_id] = start
        start += last.get(r.file_id, 0)
    assert facts and all(r.id == want[r.file_id] + r.line_no for r in facts)
    assert len(plans) == 1 and "line_no" not in plans[0]
